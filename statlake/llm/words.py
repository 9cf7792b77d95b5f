"""Splitting whole columns of text into words, with a 64-bit key per word.

The operators on word windows (quality measures, near duplicates, repeated
passages, benchmark overlap) work on arrays over many documents at once.
Words are runs of bytes of one class; since every byte of a non-ASCII character
is 0x80 or above, byte classes describe the same words as character classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once (work arrays take some forty times as much); a longer document is handled on its own.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_class(keep) -> np.ndarray:
    """The bytes for which ``keep`` holds, as a table of 256 flags."""
    return np.array([bool(keep(b)) for b in range(256)])


def per_document(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the flags between each two neighbours of ``first``."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[first])


#: Words separated by ASCII white space.
SPACED = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_class(lambda b: b >= 0x80 or chr(b).isalnum())

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that their order and low bits look random."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_powers: dict[str, np.ndarray] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for positions up to ``n``."""
    if len(_powers.get("up", ())) <= n:
        size = max(n, CHUNK_BYTES) + 1
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of consecutive documents; those of document ``i`` are ``first[i]:first[i + 1]``."""

    data: np.ndarray  # the documents' bytes, one after another
    bounds: np.ndarray  # byte offset of each document in data, and the end
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    key: np.ndarray
    total: np.ndarray  # running sum that keys are taken from

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Words of at least ``size`` bytes, and a key of their first ``size`` bytes."""
        at = np.flatnonzero(self.end - self.start >= size)
        start = self.start[at]
        key = (self.total[start + size] - self.total[start]) * power_tables(len(self.data))[1][start]
        return at, mix(key + np.uint64(size))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def bytes_in(self, byte_class: np.ndarray) -> np.ndarray:
        """How many bytes of a class each document has."""
        return per_document(byte_class[self.data], self.bounds)

    def windows(self, size: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First word and key of every run of ``size`` consecutive words inside one document.

        With ``whole_if_shorter`` a document of fewer words, but not none,
        gives one window of all its words.
        """
        n = len(self.key)
        at = np.arange(n)
        last = np.repeat(self.first[1:], self.counts)
        at = at[at + size <= last]
        key = np.zeros(len(at), dtype=np.uint64)
        for j in range(size):
            key = (key + self.key[at + j]) * _MULTIPLIER
        if whole_if_shorter:
            short = np.flatnonzero((self.counts > 0) & (self.counts < size))
            keys = np.zeros(len(short), dtype=np.uint64)
            for j in range(size - 1):
                has = self.counts[short] > j
                keys[has] = (keys[has] + self.key[self.first[short[has]] + j]) * _MULTIPLIER
            at = np.concatenate([at, self.first[short]])
            key = np.concatenate([key, keys + np.uint64(size)])
            order = np.argsort(at, kind="stable")
            at, key = at[order], key[order]
        return at, mix(key)


def split_words(texts: pa.Array, letters: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Split the texts of an Arrow column into words; a null text has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    up, down = power_tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_KEYS[data] * up[:len(data)], out=total[1:])
    key = mix((total[end] - total[start]) * down[start])
    return Words(data, bounds, start, end, np.searchsorted(start, bounds), key, total)


def in_chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch of documents into slices of about ``limit`` bytes of text, never inside a document."""
    sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield batch.slice(at, upto - at)
        at = upto
