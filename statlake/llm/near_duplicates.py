"""Near duplicates by bottom-k sketches, with exact Jaccard similarity on the full sets.

A document is the set of its word windows.  One hash function orders all windows; the
k lowest of a set are its sketch.  The rarest values of a sketch key the inverted lists,
so many of them that two sketches alike enough always share one, while a passage that
unrelated documents have in common keys none that has enough words of its own.  Each list
compares its documents with a few of their own number; those that are like none of these
are compared with more, until none are left.  An estimate from the two sketches drops
chance links, and what stays together forms families.  Inside a family full sets are compared exactly, in
tiles of bounded size, and each tile returns links that connect what is similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.llm.components import components
from statlake.llm.joins import sent_if_small
from statlake.llm.words import in_chunks, split_words
from statlake.session import cut_lineage

#: Values in a sketch.
SKETCH = 32
#: Estimated similarity that keeps a pair: below the threshold by five standard errors of the estimate and more.
LEAST_ESTIMATE = 0.4
#: A set so similar to another leaves its list: what is similar to the one then keeps a link to the other.
SETTLED = 0.7
#: Sets in one side of a tile, and columns of windows compared at once.
TILE, COLUMNS = 512, 8192


def _window_lists(texts: pa.Array, size: int) -> pa.ListArray:
    """The sorted set of word windows of each text, as 64-bit keys."""
    words = split_words(texts, lower=True)
    at, key = words.windows(size, whole_if_shorter=True)
    owner, key = words.doc[at], key.view(np.int64)
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])
    ends = np.searchsorted(owner[new], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key[new], pa.int64()))


def window_sets(docs: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` by ``windows``, the sorted set of its ``size``-word windows as 64-bit keys.

    A-Z count as lower case.  A text with fewer words, but not none, is one
    window; a null text or one without words has an empty set.
    """
    kept = [c for c in docs.columns if c != "text"]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch):
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in kept), _window_lists(part["text"], size)], [*kept, "windows"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(kept).schema)
    return docs.mapInArrow(collect, f"{fields}windows array<long>")


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_windows, set_key, sketch) of every text; equal sets have equal keys, empty sets none."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch):
                windows = _window_lists(part["text"], size)
                values, ends = windows.values.to_numpy(), windows.offsets.to_numpy()
                sets = [values[a:b] for a, b in zip(ends, ends[1:], strict=False)]
                keys = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()),
                     pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_windows", "set_key", "sketch"])

    return docs.mapInArrow(reduce, "doc_id long, n_windows long, set_key binary, sketch array<long>")


def _lists(sketches: DataFrame, threshold: float) -> DataFrame:
    """(key, id): the inverted lists, each set in those of its rarest sketch values.

    Where m of n values must be shared, the rarest shared one is among the n - m + 1 rarest of both sets.  Small
    sets are their own sketches and must share what the threshold asks for.
    """
    values = sketches.where("size > 1").select("id", F.size("sketch").alias("n"), F.explode("sketch").alias("key"))
    return _rarest(values, F.when(F.col("n") <= threshold * SKETCH, threshold).otherwise(LEAST_ESTIMATE))


def _full_lists(docs: DataFrame, left: DataFrame, size: int, threshold: float) -> DataFrame:
    """(key, id, family): the inverted lists of the sets left, made anew from all of their windows.

    A sketch tells little of texts that have a long passage in common.  Full sets must share as much as the threshold
    asks for, so such a passage keys no text with enough words of its own.
    """
    members = sent_if_small(left.groupBy("id").agg(F.min("family").alias("family")))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(members.select("id"), "id").dropDuplicates(["id"])
    values = window_sets(texts, size).select("id", F.size("windows").alias("n"), F.explode("windows").alias("key"))
    return _rarest(values, F.lit(threshold)).join(members, "id").select("key", "id", "family")


def _rarest(values: DataFrame, least: Column) -> DataFrame:
    """(key, id): the rarest keys of each set, so many that sets which share ``least`` of their n keys have one in common."""
    times = values.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    # values of one set only come first in the order, but link nothing
    listed = F.col("n") - F.ceil(least * F.col("n") - 1e-6) + 1 - (F.col("n") - F.size("common"))
    return (values.join(times, "key").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("times", "key"))).alias("common"))
            .select("id", F.explode(F.slice("common", F.lit(1), F.greatest(listed, F.lit(0)).cast("int"))).alias("value"))
            .select("value.key", "id"))


def _estimates(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add ``alike``, the estimated similarity, to pairs (a, b)."""
    a = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"))
    b = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"))
    # the k lowest values of both sketches together are a sketch of the union
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    return pairs.join(a, "a").join(b, "b").select("a", "b", (shared / F.size(union)).alias("alike"))


def _families(docs: DataFrame, sketches: DataFrame, size: int, threshold: float) -> DataFrame:
    """Group sets that may be similar: (id, family), from (id, size, sketch).

    Every round compares the sets left in a list with some of them, eight times as many as the round before, but never two
    that are known to be in one family.  A set leaves when it was compared with all others of its list, or when those
    similar to it are sure to be linked as well; a list is done when what is left of it is one family.  What the first
    round leaves is listed anew by full sets.  Between rounds a
    family is known only by the smallest set found next to a member, which costs one join; whole families are put
    together once, at the end.
    """
    left = cut_lineage(_lists(sketches, threshold).withColumn("family", F.col("id")))
    links, heads = sketches.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0), 1
    while not left.isEmpty():
        chosen = cut_lineage(left.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(heads)).alias("part"))
                             .agg(F.min(F.struct("id", "family")).alias("head")).select("key", "head"))
        met = left.join(chosen, (left["key"] == chosen["key"]) & (left["family"] != chosen["head.family"])).select(
            left["key"], "id", "family", "head", F.least("id", "head.id").alias("a"), F.greatest("id", "head.id").alias("b"))
        found = cut_lineage(_estimates(met.select("a", "b").distinct(), sketches).where(F.col("alike") >= LEAST_ESTIMATE))
        links = links.unionByName(found.select("a", "b"))
        linked = cut_lineage(met.join(found, ["a", "b"]).select("key", "id", "family", "head", "alike"))
        gone = linked.where(F.col("alike") >= SETTLED).select("key", "id").unionByName(chosen.select("key", "head.id"))
        lower = linked.select(F.explode(F.array(
            F.struct("id", F.col("head.family").alias("other")), F.struct("head.id", F.col("family").alias("other")))).alias("x"))
        lower = cut_lineage(lower.groupBy("x.id").agg(F.min("x.other").alias("other")))
        further = lower.select(F.col("id").alias("other"), F.col("other").alias("further"))
        lower = lower.join(further, "other", "left").select("id", F.least("other", "further").alias("other"))
        left = cut_lineage(left.join(gone, ["key", "id"], "left_anti").join(lower, "id", "left")
                           .select("key", "id", F.least("family", "other").alias("family")))
        several = left.groupBy("key").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
        left = left.join(several.select("key"), "key", "left_semi")
        left, heads = cut_lineage(_full_lists(docs, left, size, threshold) if heads == 1 else left), 8 * heads
    return components(links).select(F.col("node").alias("id"), F.col("component").alias("family"))


def _connect(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what a square table of similar pairs connects, one for each member but the first."""
    left = np.ones(len(near), dtype=bool)
    for root in range(len(near)):
        if not left[root]:
            continue
        left[root] = False
        front = np.array([root])
        while len(front):
            reached = np.flatnonzero(near[front].any(axis=0) & left)
            left[reached] = False
            yield from ((root, i) for i in reached.tolist())
            front = reached


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """A square table that tells which sets have at least this Jaccard similarity, by exact counts."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # a window of one set only adds to no intersection
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, column[b - 1] + 1 - first)), dtype=np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        both += has @ has.T
    union = sizes[:, None] + sizes[None, :] - both
    return both >= threshold * union - 1e-6


def _similar_links(docs: DataFrame, families: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links (a, b) that connect all similar sets of each family, from exact comparisons in tiles.

    A family of n sets is dealt into n / TILE parts, and every two parts meet in a task of their own.
    """
    parts = families.groupBy("family").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    members = families.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    texts = docs.select(F.col("doc_id").alias("id"), "text").dropDuplicates(["id"]).join(members, "id")
    tiled = window_sets(texts, size).select("id", "family", "windows", F.explode(F.expr(
        "transform(sequence(0, parts - 1), i -> struct(least(i, part) as x, greatest(i, part) as y))")).alias("tile"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        near = similar_pairs([x.values.to_numpy() for x in table["windows"].combine_chunks()], threshold)
        links = np.array(list(_connect(near)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(ids[links[:, 0]], pa.int64()), "b": pa.array(ids[links[:, 1]], pa.int64())})

    return (tiled.select("id", "windows", "family", "tile.x", "tile.y")
            .groupBy("family", "x", "y").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups of near duplicates: (doc_id, n_windows, component_id), one row per document.

    Documents whose sets of ``size``-word windows have at least ``threshold``
    (0.7 or more) Jaccard similarity are linked; component_id is the smallest
    doc_id that a document is connected with, itself included.  Documents
    without words are linked with nothing.  doc_id is a whole number and names
    one document; a null one gets a null component.
    """
    if threshold < 0.7:
        raise ValueError("the inverted lists find pairs of a similarity of 0.7 or more")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = cut_lineage(_sketches(docs, size))
    # equal sets are one set from here on, named by their smallest doc_id
    sets = (found.where("set_key is not null and doc_id is not null").groupBy("set_key")
            .agg(F.min("doc_id").alias("id"), F.min_by("sketch", "doc_id").alias("sketch"),
                 F.min("n_windows").alias("size")))
    sets = cut_lineage(sets)
    links = _similar_links(docs, _families(docs, sets, size, threshold), size, threshold)
    groups = components(links).select(F.col("node").alias("id"), "component")
    named = sets.select("set_key", "id").join(groups, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    return found.join(named, "set_key", "left").select(
        "doc_id", "n_windows", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
