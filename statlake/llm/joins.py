"""Joining a large table with one that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.session import cut_lineage

#: Rows of two numbers that may be sent to every task: 16 MB.
BROADCAST_ROWS = 1_000_000


def sent_if_small(pairs: DataFrame) -> DataFrame:
    """Mark rows of at most two numbers for a broadcast if they are few enough, by counting them.

    The other side of the join then need not move; larger tables are joined by a shuffle.
    """
    found = cut_lineage(pairs)
    return F.broadcast(found) if found.count() <= BROADCAST_ROWS else found
