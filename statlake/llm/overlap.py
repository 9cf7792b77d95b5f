"""Benchmark passages inside documents, found by winnowed fingerprints.

Of every few neighbouring word k-grams only the one with the lowest hash is kept as a
fingerprint.  Two texts that share a span of ``SPAN`` words keep the same fingerprint in
it, so the join of documents and benchmark items on fingerprints misses nothing.  The
items that a document may contain are then compared with it word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.words import ALPHANUMERIC, Words, in_chunks, per_document, split_words

#: Words of the shortest shared span that counts, words of a k-gram, and k-grams of which one is kept.
SPAN, GRAM = 10, 5
WINDOW = SPAN - GRAM + 1


def _winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the k-grams that are lowest among some ``WINDOW`` neighbours in a text."""
    at, key = words.windows(GRAM)
    if len(at) < WINDOW:
        return at[:0], key[:0]
    near = np.lib.stride_tricks.sliding_window_view(key, WINDOW)
    whole = at[WINDOW - 1:] - at[:len(near)] == WINDOW - 1  # k-grams of one text, without a gap
    doc = words.doc[at]
    whole &= doc[WINDOW - 1:] == doc[:len(near)]
    chosen = np.unique((np.argmin(near, axis=1) + np.arange(len(near)))[whole])
    return at[chosen], key[chosen]


def _fingerprints(texts: DataFrame, name: str, short: list[int]) -> DataFrame:
    """(name, fingerprint) rows; for the word counts in ``short`` all windows of so many words as well."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch):
                words = split_words(part["text"], ALPHANUMERIC, lower=True)
                at, key = _winnow(words)
                for n in short:
                    more, keys = words.windows(n)
                    at, key = np.concatenate([at, more]), np.concatenate([key, keys + np.uint64(n)])
                rows = np.unique(np.stack([words.doc[at].astype(np.uint64), key]), axis=1) if short else np.stack(
                    [words.doc[at].astype(np.uint64), key])
                yield pa.RecordBatch.from_arrays(
                    [part[name].take(pa.array(rows[0].astype(np.int64))), pa.array(rows[1].view(np.int64), pa.int64())],
                    [name, "fingerprint"])

    kind = dict(texts.dtypes)[name]
    return texts.select(name, "text").mapInArrow(select, f"{name} {kind}, fingerprint long")


def _short_lengths(items: DataFrame) -> list[int]:
    """The word counts under ``SPAN`` that items have: at most nine numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(split_words(batch["text"], ALPHANUMERIC, lower=True).counts)
            yield pa.RecordBatch.from_arrays([pa.array(found[(found > 0) & (found < SPAN)], pa.int32())], ["n"])

    return sorted(r.n for r in items.select("text").mapInArrow(count, "n int").distinct().collect())


def _mark(text: str | None, items: list[dict]) -> tuple[np.ndarray, list[str]]:
    """Which words of a text lie in an item's windows, and the ids of items with such windows."""
    both = split_words(pa.array([text, *(i["text"] for i in items)], pa.string()), ALPHANUMERIC, lower=True)
    own = np.arange(both.first[1])
    hit, found = np.zeros(len(own), dtype=bool), set()
    windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i, item in enumerate(items, 1):
        size = min(SPAN, int(both.counts[i]))
        if size not in windows:
            windows[size] = both.windows(size)
        at, key = windows[size]
        inside = at < both.first[1]
        a, b = np.searchsorted(at, [both.first[i], both.first[i + 1]])
        starts = at[inside][np.isin(key[inside], key[a:b])]
        if len(starts):
            found.add(item["item_id"])
            for j in range(size):
                hit[starts + j] = True
    return hit, sorted(x for x in found if x is not None)


def find_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark item.

    Returns one row per document: (doc_id, n_words, spans, items), where spans
    are the hit runs of words (first, after the last; counted from 0) and items
    the ids, as sorted strings, of the items found.  A passage is ``SPAN``
    consecutive words of an item, or a whole item of fewer words; case and signs
    between words are ignored.  Null and empty texts, and items without words,
    match nothing.  doc_id names one document; rows without one match nothing.
    """
    docs = docs.select("doc_id", "text")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    short = _short_lengths(items)
    keyed = items.withColumn("item", F.struct("item_id", "text"))
    prints = _fingerprints(keyed.withColumn("item_key", F.xxhash64("item_id", "text")), "item_key", short).distinct()
    shared = (_fingerprints(docs, "doc_id", short).join(prints, "fingerprint").select("doc_id", "item_key").distinct()
              .join(keyed.select(F.xxhash64("item_id", "text").alias("item_key"), "item"), "item_key"))
    candidates = shared.groupBy("doc_id").agg(F.collect_list("item").alias("items"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch):
                counts = split_words(part["text"], ALPHANUMERIC, lower=True).counts
                spans, found = [[] for _ in counts], [[] for _ in counts]
                for i in np.flatnonzero(part["items"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                    hit, found[i] = _mark(part["text"][i].as_py(), part["items"][i].as_py())
                    ends = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                    spans[i] = [{"first": a, "after": b} for a, b in zip(ends[::2].tolist(), ends[1::2].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct({"first": pa.int64(), "after": pa.int64()}))),
                     pa.array(found, pa.list_(pa.string()))],
                    ["doc_id", "n_words", "spans", "items"])

    return docs.join(candidates, "doc_id", "left").mapInArrow(
        compare, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, "
                 "spans array<struct<first: long, after: long>>, items array<string>")
