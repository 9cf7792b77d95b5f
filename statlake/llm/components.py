"""Connected components of a graph of any size, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.session import cut_lineage


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or the smaller and own) neighbours of each node to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    met = both.join(least, "a")
    if larger:
        return met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    moved = met.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.where("a != low").select("a", F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """For each node of links (a, b), the smallest node that it is connected with: (node, component).

    Links have no direction; self links and repeated links change nothing, and
    nodes without links to others are left out.  Each round replaces a node's
    links by links to its smallest neighbour until every component is a star;
    the rounds needed grow with the logarithm of the number of nodes.  Rounds are
    checkpointed, so a lost executor never replays them, and only a checksum
    of each round reaches the driver.
    """
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    current, before = cut_lineage(current), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        current = cut_lineage(_stars(_stars(current, True).distinct(), False).distinct())
