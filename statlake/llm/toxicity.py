"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over words and word beginnings whose frequency differs
between the labels.  Labelled examples lie in an inverted index cut into blocks, and
each block knows the largest weight of every term in it.  That bounds the cosine any
of its examples can reach, so blocks are visited from the highest bound down until
none can improve the nearest ones: the result is exact.  Neighbours vote with their
cosine as weight, and votes become probabilities by how often they were right when each
example was judged by all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.words import ALPHANUMERIC, in_chunks, split_words

#: Labelled texts of each label that the index holds at most (those with the lowest hash of their id).
EXAMPLES_PER_LABEL = 2500
#: Examples in a block, blocks scored together, neighbours that vote, and bytes of the word beginnings used as terms.
BLOCK, BLOCKS_AT_ONCE, NEIGHBOURS, BEGINNINGS = 64, 12, 7, (4, 5, 6)
#: A term needs so many examples, and this chi-squared statistic between its presence and the label.
LEAST_EXAMPLES, LEAST_CHI2 = 4, 15.0


def _terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, times) rows, sorted; only terms from the sorted array ``wanted``, if given."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    doc = words.doc
    found = [(doc, words.key)] + [(doc[at], key) for at, key in map(words.beginnings, BEGINNINGS)]
    if wanted is not None:
        flags = np.zeros(1 << 20, dtype=bool)
        flags[wanted >> np.uint64(44)] = True
        found = [(d[m], k[m]) for d, k in found for m in [flags[k >> np.uint64(44)]]]
    doc, key = (np.concatenate(x) for x in zip(*found, strict=True))
    if wanted is not None:
        place = np.minimum(np.searchsorted(wanted, key), max(len(wanted) - 1, 0))
        known = wanted[place] == key if len(wanted) else np.zeros(len(key), dtype=bool)
        doc, key = doc[known], place[known]
    order = np.lexsort((key, doc))
    doc, key = doc[order], key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])
    at = np.flatnonzero(new)
    return doc[at], key[at], np.diff(np.append(at, len(key)))


@dataclass
class Examples:
    """Labelled examples in blocks, each block with postings and the largest weight of every term."""

    ids: np.ndarray
    labels: np.ndarray
    vocabulary: np.ndarray
    idf: np.ndarray
    example: np.ndarray  # postings, sorted by term and example
    weight: np.ndarray
    first: np.ndarray  # [term, block] -> its first posting; the last column is the end
    largest: np.ndarray  # [term, block]
    votes: np.ndarray  # calibration: share of votes ...
    chances: np.ndarray  # ... and how often the label was 1 then

    def vector(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(times)) * self.idf[terms]
        return weights / np.sqrt(np.sum(weights ** 2))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The examples of the highest cosine above 0, exactly, and their cosines."""
        bounds = weights @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        best, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for at in range(0, len(order), BLOCKS_AT_ONCE):
            least = cosines[-1] if len(cosines) == NEIGHBOURS else 0
            blocks = order[at:at + BLOCKS_AT_ONCE]
            blocks = blocks[bounds[blocks] > least]
            if not len(blocks):
                break
            begin = self.first[terms[:, None], blocks].ravel()
            sizes = self.first[terms[:, None], blocks + 1].ravel() - begin
            done = np.cumsum(sizes)
            postings = np.arange(done[-1]) + np.repeat(begin - done + sizes, sizes)
            factors = np.repeat(np.repeat(weights, len(blocks)), sizes)
            scores = np.bincount(self.example[postings], factors * self.weight[postings], len(self.ids))
            if leave_out >= 0:
                scores[leave_out] = 0
            own = np.flatnonzero(scores > least)
            best, cosines = np.concatenate([best, own]), np.concatenate([cosines, scores[own]])
            top = np.lexsort((best, -cosines))[:NEIGHBOURS]
            best, cosines = best[top], cosines[top]
        return best, cosines

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        return float(cosines @ self.labels[near] / cosines.sum()) if len(near) else 0.0

    def chance(self, vote: float) -> float:
        return float(np.interp(vote, self.votes, self.chances))


def learn(docs: DataFrame, labels: DataFrame) -> Examples:
    """Build the index from the texts of docs (doc_id, text) and labels (doc_id, label).

    Labels other than 0 and 1 are ignored.  At most ``EXAMPLES_PER_LABEL`` texts
    of each label are used; only the keys of their terms reach the driver.
    Without examples every score is one half.
    """
    labels = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    totals = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    ids = [labels.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_LABEL) for y in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id")  # a bounded sample

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch):
                doc, key, times = _terms(part["text"])
                ends = pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["label"], pa.ListArray.from_arrays(ends, pa.array(key.view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["doc_id", "label", "terms", "times"])

    rows = chosen.mapInArrow(
        collect, f"doc_id {dict(docs.dtypes)['doc_id']}, label int, terms array<long>, times array<int>").toArrow()
    return _index(rows.sort_by("doc_id"), totals)


def _index(rows: pa.Table, totals: dict[int, int]) -> Examples:
    ids, labels = rows["doc_id"].to_numpy(), rows["label"].to_numpy().astype(np.int64)
    lists = rows["terms"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
    keys, term = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    times = rows["times"].combine_chunks().flatten().to_numpy()
    # chi-squared of each term's presence against the label
    n, toxic = len(ids), labels.sum()
    has = np.bincount(term, minlength=len(keys)).astype(float)
    both = np.bincount(term, weights=labels[owner], minlength=len(keys))
    spread = has * (n - has) * toxic * (n - toxic)
    chi2 = np.divide(n * (both * n - has * toxic) ** 2, spread, out=np.zeros(len(keys)), where=spread > 0)
    chosen = (chi2 >= LEAST_CHI2) & (has >= LEAST_EXAMPLES)
    place = np.cumsum(chosen) - 1
    use = chosen[term]
    owner, term, times = owner[use], place[term[use]], times[use]
    idf = np.log((1 + n) / (1 + has[chosen])) + 1
    weight = (1 + np.log(times)) * idf[term]
    norm = np.sqrt(np.bincount(owner, weights=weight ** 2, minlength=n))
    weight = weight / norm[owner]
    # examples of one label and leading term lie together, so that bounds differ between blocks
    lead = np.full(n, -1)
    by_weight = np.argsort(weight, kind="stable")
    lead[owner[by_weight]] = term[by_weight]
    order = np.lexsort((lead, labels))
    new = np.empty(n, dtype=np.int64)
    new[order] = np.arange(n)
    example = new[owner]
    sort = np.lexsort((example, term))
    example, term, weight, times = example[sort], term[sort], weight[sort], times[sort]
    blocks = -(-n // BLOCK)
    cell = term * blocks + example // BLOCK
    first = np.searchsorted(cell, np.arange(chosen.sum() * blocks + 1))
    largest = np.zeros(chosen.sum() * blocks)
    np.maximum.at(largest, cell, weight)
    rows_of = np.arange(chosen.sum())[:, None] * blocks + np.arange(blocks + 1)[None, :]
    index = Examples(ids[order], labels[order], keys[chosen], idf, example, weight,
                     first[rows_of], largest.reshape(chosen.sum(), blocks), np.array([0.0]), np.array([0.5]))
    if not n:
        return index
    # judge each example by the others, and count each label as often as it occurs among all labelled texts
    by_example = np.argsort(example, kind="stable")
    cut = np.searchsorted(example[by_example], np.arange(n + 1))
    votes = np.array([index.vote(*index.nearest(term[own], weight[own], leave_out=i)) if len(own) else 0.0
                      for i in range(n) for own in [by_example[cut[i]:cut[i + 1]]]])
    counts = np.bincount(index.labels, minlength=2)
    share = np.array([totals.get(y, 0) / max(counts[y], 1) for y in (0, 1)])[index.labels]
    step = np.minimum((votes * 10).astype(int), 9)
    total = np.bincount(step, weights=share, minlength=10)
    right = np.bincount(step, weights=share * index.labels, minlength=10)
    middle = np.arange(10) / 9
    chances = (right + 2 * middle) / (total + 2)  # steps with few examples lean to the vote itself
    return Examples(**(index.__dict__ | {"votes": middle, "chances": np.maximum.accumulate(chances)}))


def score(docs: DataFrame, examples: Examples) -> DataFrame:
    """(doc_id, score, evidence) for every text: the chance of label 1, and the nearest examples with their cosines.

    A null or empty text, or one without any term of the vocabulary, has no
    neighbours and gets the chance that such texts had.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)  # bounded by EXAMPLES_PER_LABEL

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in in_chunks(batch):
                doc, term, times = _terms(part["text"], known.vocabulary)
                cut = np.searchsorted(doc, np.arange(part.num_rows + 1))
                scores, evidence = np.full(part.num_rows, known.chance(0.0)), [[] for _ in range(part.num_rows)]
                for i in np.flatnonzero(np.diff(cut)).tolist():
                    own = slice(cut[i], cut[i + 1])
                    near, cosines = known.nearest(term[own], known.vector(term[own], times[own]))
                    scores[i] = known.chance(known.vote(near, cosines))
                    evidence[i] = [{"doc_id": a, "cosine": b}
                                   for a, b in zip(known.ids[near].tolist(), cosines.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(scores),
                     pa.array(evidence, pa.list_(pa.struct({"doc_id": part["doc_id"].type, "cosine": pa.float64()})))],
                    ["doc_id", "score", "evidence"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, score double, evidence array<struct<doc_id: {kind}, cosine: double>>")
