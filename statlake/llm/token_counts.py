"""Counting the tokens of texts without building them.

Byte-pair merging turns n symbols into n - m tokens after m merges, so a count
needs only the number of merges.  Adjacent pairs wait in a heap by rank, symbols
form a linked list, and the lowest pair is merged until none is left.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from statlake.llm.pieces import cut_pieces, special_tokens
from statlake.llm.words import in_chunks, per_document

#: Counts of pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def merges_in(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many pairs of a symbol list get merged; ``merges`` gives a pair's rank and the merged symbol."""
    n = len(symbols)
    after, before = [*range(1, n), -1], [-1, *range(n - 1)]
    heap = [(*found, i) for i in range(n - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
    heapq.heapify(heap)
    done = 0
    while heap:
        rank, merged, left = heapq.heappop(heap)
        right = after[left]
        # an entry is out of date when one of its symbols has been merged meanwhile
        if right < 0 or symbols[left] < 0 or merges.get((symbols[left], symbols[right])) != (rank, merged):
            continue
        symbols[left], symbols[right] = merged, -1
        done += 1
        after[left] = beyond = after[right]
        if beyond >= 0:
            before[beyond] = left
            if found := merges.get((merged, symbols[beyond])):
                heapq.heappush(heap, (*found, left))
        if (previous := before[left]) >= 0 and (found := merges.get((symbols[previous], merged))):
            heapq.heappush(heap, (*found, previous))
    return done


class _Counts(dict):
    """Tokens of each piece seen so far."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        self.symbols = [vocabulary[c] for c in byte_letters()]
        self.merges = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            self.merges[vocabulary[a], vocabulary[b]] = (rank, vocabulary[a + b])
        self.special = {x["content"]: 1 for x in spec["added_tokens"]}
        self.update(self.special)

    def __missing__(self, piece: str) -> int:
        data = piece.encode()
        count = len(data)
        if count > 1:
            count -= merges_in([self.symbols[b] for b in data], self.merges)
        self[piece] = count
        return count

    def of(self, pieces: list[str]) -> list[int]:
        if len(self) > REMEMBERED:
            self.clear()
            self.update(self.special)
        return list(map(self.__getitem__, pieces))


@lru_cache(maxsize=1)
def _counts(definition: str) -> _Counts:
    return _Counts(definition)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Bytes and tokens of every text: (doc_id, n_bytes, n_tokens); a null text has none of either.

    ``definition`` is the text of a byte-level BPE tokenizer's .json file.  One
    row comes out for each row that goes in; no row moves between tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, special = _counts(definition), special_tokens(definition)
        for batch in batches:
            for part in in_chunks(batch):
                pieces = cut_pieces(part["text"], special)
                distinct, which = pieces.distinct()
                tokens = np.array(counts.of(distinct), dtype=np.int64)[which]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pc.binary_length(part["text"]).fill_null(0).cast(pa.int64()),
                     pa.array(per_document(tokens, pieces.first), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
