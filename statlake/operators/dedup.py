"""Unique-key operators: first or last arrival wins, two-key resolution, dense ids.

Every operator here decides by an explicit arrival order, never by
``dropDuplicates`` (whose survivor depends on partitioning).  Winners are
picked with ``min_by``/``max_by`` inside a ``groupBy``, so Spark combines
rows map-side before the shuffle: a key that holds a third of all rows still
sends only one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def _order_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], last: bool, keys_not_null: bool) -> DataFrame:
    cols = df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    agg = F.max_by if last else F.min_by
    if keys_not_null:
        keyed = df
    else:
        keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    winners = keyed.groupBy(*keys).agg(agg(row, _order_struct(order)).alias("_w")).select("_w.*")
    winners = winners.select(*[F.col(f"`{c}`") for c in cols])
    if keys_not_null:
        return winners
    return winners.unionByName(df.where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], keys_not_null: bool = False) -> DataFrame:
    """Keep the earliest row per unique key, as ``INSERT ... ON CONFLICT DO NOTHING``.

    Rows whose key holds a NULL never conflict and all pass through.  Callers
    whose keys cannot be NULL say so with ``keys_not_null``, which spares the
    second scan that passes such rows through.
    """
    return _pick(df, keys, order, False, keys_not_null)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], keys_not_null: bool = False) -> DataFrame:
    """Keep the latest row per unique key: it replaces every other column, NULLs included."""
    return _pick(df, keys, order, True, keys_not_null)


def resolve_two_keys(df: DataFrame, order: str, key_a: str, key_b: str) -> DataFrame:
    """Rows accepted under two unique keys, the second nullable, by arrival order.

    The result equals the sequential rule: visit rows by ``order`` and accept
    one unless an accepted row shares its ``key_a`` or its non-null
    ``key_b``; a rejected row blocks nobody.  Rows with a NULL ``key_a`` are
    not candidates.

    Identical key pairs collapse to their first arrival first (only it can be
    accepted), map-side, so a hot key costs nothing extra.  A pair that shares
    neither key with another pair is accepted at once.  The contested rest is
    resolved in rounds over one state frame: each round accepts every pending
    row that is the earliest pending row on each of its keys and rejects the
    pending rows that share a key with one of those; a row so rejected
    collides with an earlier accepted one, exactly as in the sequential rule.
    Rounds repeat until nothing is pending, so chains of any length resolve.
    Each round's state is written to the shared checkpoint folder, so every
    round plans from a small table and a lost executor replays one round at most.

    Returns ``(order, key_a, key_b)`` of the accepted rows.
    """
    pairs = df.where(F.col(key_a).isNotNull()).groupBy(key_a, key_b).agg(F.min(order).alias(order))
    size_a = pairs.groupBy(key_a).agg(F.count(F.lit(1)).alias("_na"))
    size_b = pairs.where(F.col(key_b).isNotNull()).groupBy(key_b).agg(F.count(F.lit(1)).alias("_nb"))
    tagged = pairs.join(size_a, key_a).join(size_b, key_b, "left").select(
        order, key_a, key_b, ((F.col("_na") > 1) | (F.coalesce(F.col("_nb"), F.lit(0)) > 1)).alias("_contested"))
    tagged = cut_lineage(tagged)
    settled = tagged.where(~F.col("_contested")).select(order, key_a, key_b)
    state = tagged.where(F.col("_contested")).select(order, key_a, key_b, F.lit("pending").alias("_status"))
    pending = state.count()
    while pending:
        open_rows = state.where(F.col("_status") == "pending")
        first_a = open_rows.groupBy(key_a).agg(F.min(order).alias("_fa"))
        first_b = open_rows.where(F.col(key_b).isNotNull()).groupBy(key_b).agg(F.min(order).alias("_fb"))
        marked = state.join(first_a, key_a, "left").join(first_b, key_b, "left").withColumn(
            "_ready", (F.col("_status") == "pending") & (F.col(order) == F.col("_fa"))
            & (F.col(key_b).isNull() | (F.col(order) == F.col("_fb"))))
        hit_a = marked.where("_ready").select(key_a, F.lit(True).alias("_hit_a"))
        hit_b = marked.where(F.col("_ready") & F.col(key_b).isNotNull()).select(key_b, F.lit(True).alias("_hit_b"))
        status = (F.when(F.col("_ready"), F.lit("accepted"))
                  .when((F.col("_status") == "pending") & (F.col("_hit_a").isNotNull() | F.col("_hit_b").isNotNull()),
                        F.lit("rejected"))
                  .otherwise(F.col("_status")))
        nxt = marked.join(hit_a, key_a, "left").join(hit_b, key_b, "left").select(order, key_a, key_b, status.alias("_status"))
        state = cut_lineage(nxt.where(F.col("_status") != "rejected"))
        pending = state.where(F.col("_status") == "pending").count()
    accepted = state.where(F.col("_status") == "accepted").select(order, key_a, key_b)
    return settled.unionByName(accepted)


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], id_col: str = "rank",
                         partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3 ... within each group in ``order``, with no gaps and no hot task.

    A window partitioned by the group would sort a whole group in one task, and
    one group may hold a third of all rows.  Instead rows are range-partitioned
    on (group, order) and sorted; the sorted copy is materialised so that its
    partitioning is fixed.  Each (partition, group) run gets its starting offset
    from a running total over the per-(partition, group) counts, a table with at
    most one row per partition and group, and each row its position in the run.
    Order columns may be expressions (``F.desc_nulls_last(...)``) and must make
    the order total, so the numbering is deterministic.
    """
    keys = [F.col(g) for g in groups] + [F.col(c) if isinstance(c, str) else c for c in order]
    # Without an explicit count, adaptive execution may merge neighbouring ranges of small data.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys).withColumn("_mid", F.monotonically_increasing_id())
    ranged = cut_lineage(ranged)
    part = F.shiftright("_mid", 33)
    runs = ranged.groupBy(part.alias("_part"), *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_start"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1) if groups \
        else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    runs = runs.select(*[F.col(c).alias(f"_r_{c}") for c in runs.columns])
    cond = F.col("_part") == F.col("_r__part")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_r_{g}"))
    numbered = ranged.withColumn("_part", part).join(runs, cond).withColumnsRenamed(
        {"_r__offset": "_offset", "_r__start": "_start"}).drop(*[f"_r_{c}" for c in ["_part", *groups]])
    rank = F.col("_offset") + (F.col("_mid") - F.col("_start")) + 1
    return numbered.withColumn(id_col, rank.cast("bigint")).drop("_mid", "_part", "_offset", "_start")


def assign_dense_ids(df: DataFrame, order: Sequence[str], id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3 ... in ``order`` with no gaps, without a global window."""
    return number_within_groups(df, [], order, id_col, partitions)
