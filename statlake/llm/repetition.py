"""Finding stretches of text that repeat themselves with a fixed period.

A run is a stretch of words in which words ``q`` apart are identical, at least three
periods long, that no neighbouring word extends.  At every dyadic scale L the text is cut
into blocks of L words.  A run with a period of L up to 2L holds a whole block and the
block's next occurrence, so comparing each block with the window after it finds every run.
All distances are compared at once: the sum of squared differences of word numbers is a
convolution, taken exactly by number-theoretic transforms, and is zero where nothing
mismatches.  Such distances are seeds that are then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.words import Words, in_chunks, split_words

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Blocks of the first scale; with runs of 24 words they serve all shorter periods too.
FIRST_BLOCK = LEAST_WORDS // 3
#: A prime of the form k * 2^23 + 1 with a generator of its multiplicative group.
PRIME, GENERATOR = 998244353, 3
#: Numbers transformed at once.
TRANSFORMED = 1 << 19


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The powers of a root of unity that one step of a transform multiplies by."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = [1]
    for _ in range(size // 2 - 1):
        powers.append(powers[-1] * root % PRIME)
    return np.array(powers, dtype=np.int64)


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the row length is a power of two."""
    count, size = rows.shape
    # (rows, positions left to split, transformed length) grows from 1 to the whole length
    done = rows.reshape(count, size, 1)
    while done.shape[1] > 1:
        half = done.shape[1] // 2
        even, odd = done[:, :half], done[:, half:]
        odd = odd * _roots(2 * done.shape[2], inverse) % PRIME
        done = np.concatenate([even + odd, even - odd], axis=2) % PRIME
    result = done.reshape(count, size)
    return result * pow(size, -1, PRIME) % PRIME if inverse else result


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Squared differences, modulo the prime, of each block and its window at every offset where it fits."""
    length, fits = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    size = 1 << (windows.shape[1] - 1).bit_length()
    padded = np.zeros((2, len(blocks), size), dtype=np.int64)
    padded[0, :, :length] = blocks[:, ::-1]
    padded[1, :, :windows.shape[1]] = windows
    both = transform(padded[0]) * transform(padded[1]) % PRIME
    products = transform(both, inverse=True)[:, length - 1:length - 1 + fits]
    squares = np.zeros((len(windows), windows.shape[1] + 1), dtype=np.int64)
    np.cumsum(windows * windows % PRIME, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % PRIME).sum(axis=1)
    return (own[:, None] + squares[:, length:] - squares[:, :fits] - 2 * products) % PRIME


def _agreeing(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, forward or backward, equal the word ``distance`` after them."""
    done, size = 0, 16
    while True:
        i = at + step * done
        first, end = (i, min(i + size, len(words) - distance)) if step > 0 else (max(i + 1 - size, 0), i + 1)
        differ = (words[first:end] != words[first + distance:end + distance])[::step]
        found = int(differ.argmax()) if len(differ) else 0
        if len(differ) and differ[found]:
            return done + found
        done += len(differ)
        if len(differ) < size:
            return done
        size *= 4


def _seeds(words: np.ndarray, near: np.ndarray, length: int, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of one scale with the distances at which they occur again: (first word, distance).

    ``near`` is how far each word is from its next occurrence, and ``covered`` where the run
    around each word ends; a block whose window lies in one known run has nothing new to tell.
    """
    shortest = 1 if length == FIRST_BLOCK else length
    count = len(words) // length
    starts = np.arange(count) * length
    farthest = near[:count * length].reshape(count, length).max(axis=1)
    starts = starts[(farthest < 2 * length) & (covered[starts] < np.minimum(starts + 3 * length - 1, len(words)))]
    padded = np.concatenate([words, -np.arange(1, 3 * length + 1)])  # what follows the text equals nothing
    found = []
    width = 3 * length - 1 - shortest
    for i in range(0, len(starts), max(TRANSFORMED // (4 * length), 1)):
        some = starts[i:i + max(TRANSFORMED // (4 * length), 1)]
        blocks = padded[some[:, None] + np.arange(length)]
        windows = padded[some[:, None] + shortest + np.arange(width)]
        which, offset = np.nonzero(mismatches(blocks, windows) == 0)
        found.append((some[which], offset + shortest))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, distance = (np.concatenate(x) for x in zip(*found, strict=True))
    new = covered[at] < at + distance + length
    at, distance = at[new], distance[new]
    order = np.lexsort((at, distance))
    return at[order], distance[order]


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers, as sorted (start, length, period).

    ``longest`` bounds the length of a run, for sequences of several texts with a unique number between them.
    """
    order = np.argsort(words, kind="stable")
    near = np.full(len(words), np.iinfo(np.int64).max)
    again = words[order[1:]] == words[order[:-1]]
    near[order[:-1][again]] = (order[1:] - order[:-1])[again]
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    runs: dict[tuple[int, int], int] = {}
    length = FIRST_BLOCK
    while LEAST_PERIODS * (1 if length == FIRST_BLOCK else length) <= longest and len(words) >= length:
        fresh, last, reach = [], 0, 0
        for at, distance in zip(*(x.tolist() for x in _seeds(words, near, length, covered)), strict=True):
            if distance == last and at < reach:
                continue  # inside the stretch that the seed before it was extended to
            right = at + _agreeing(words, at, distance, 1)
            last, reach = distance, right
            if right < at + length:
                continue  # the sum was a multiple of the prime, not zero
            start = at - _agreeing(words, at - 1, distance, -1) if at else 0
            end = right + distance
            # a multiple of a run's period gives the same stretch; shorter distances come first
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * distance) and (start, end) not in runs:
                runs[start, end] = distance
                fresh.append((start, end))
        for start, end in fresh:
            np.maximum(covered[start:end], end, out=covered[start:end])
        length *= 2
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def _runs_by_text(found: Words, texts: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each of several texts."""
    numbers = np.unique(found.key, return_inverse=True)[1]
    # one sequence for all texts, with a number of its own after each
    words = np.empty(len(numbers) + texts, dtype=np.int64)
    first = found.first[:-1] + np.arange(texts)
    words[np.arange(len(numbers)) + found.doc] = numbers
    words[found.first[1:] + np.arange(texts)] = len(numbers) + np.arange(texts)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(texts)]
    if len(numbers) >= LEAST_WORDS:
        for start, length, period in find_runs(words, int(found.counts.max())):
            owner = int(np.searchsorted(first, start, side="right")) - 1
            runs[owner].append((start - int(first[owner]), length, period))
    return runs


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with one period left of each run, its words joined by single spaces."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every text, and the text without their repetition: (doc_id, runs, collapsed).

    ``runs`` holds (start, length, period), counted in words, by start and then period.
    ``collapsed`` keeps the first period of each run.  Words are separated by ASCII white
    space; a null or empty text has no runs and collapses to the empty text.  Repeated rows
    are judged one by one, columns other than doc_id and text are not read, and no row moves
    between tasks.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            for part in in_chunks(batch):
                words = split_words(part["text"])
                runs = _runs_by_text(words, part.num_rows)
                data, bounds = words.data.tobytes(), words.bounds.tolist()
                collapsed = [_collapse(data[a:b].split(), r) for a, b, r in zip(bounds, bounds[1:], runs, strict=False)]
                named = [[dict(zip(kind.value_type.names, r, strict=True)) for r in some] for some in runs]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(named, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    doc_id = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {doc_id}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One line per text about its runs: their number, the one with the most periods, and digests.

    The strongest run has the greatest length / period; of equal ones the first, then the one of the
    shortest period.  ``runs_sha256`` digests all runs as lines of start, length and period, and
    ``collapsed_sha256`` the collapsed text.
    """
    # cross-multiplied lengths compare the fractions exactly; runs are sorted, so earlier ones win ties
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
