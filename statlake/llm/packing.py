"""Packing documents into training sequences without mixing them or padding them.

The token count of a document is cut along its binary digits: as many pieces of the longest
length as fit, then at most one of every smaller power of two.  Each piece is a sequence of
its own, and pieces of equal length form a bucket from which batches are drawn.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statlake.llm.words import in_chunks

#: Words whose tokens a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def binary_lengths(n: int, longest: int) -> list[int]:
    """Cut ``n`` into powers of two, the longest first; ``longest`` is a power of two itself."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for, and lists those that are new."""

    def __init__(self):
        super().__init__({b"": 0})
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class _WordTokens:
    """Tokens of whole words.

    The tokenizer drops white space and never joins what it separates, so a text's tokens are those of
    its words, and each different word needs the library only once.  The empty word is the end of a document.
    """

    def __init__(self, definition: str, end_token: int):
        self.library, self.end_token = Tokenizer.from_str(definition), end_token
        self.library.no_truncation()
        self.library.no_padding()
        self.clear()

    def clear(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.ends = np.array([self.end_token], dtype=np.uint32), np.array([0, 1], dtype=np.int64)

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of a sequence of words, and how many there are before each word and in all."""
        if len(self.numbers) > REMEMBERED:
            self.clear()
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            new = [w.decode() for w in self.numbers.new]
            self.numbers.new.clear()
            found = [x.ids for x in self.library.encode_batch_fast(new, add_special_tokens=False)]
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in found])])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        first, size = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        before = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(first - before[:-1], size) + np.arange(before[-1])], before


@lru_cache(maxsize=1)
def _word_tokens(definition: str, end_token: int) -> _WordTokens:
    return _WordTokens(definition, end_token)


def pack(docs: DataFrame, definition: str, end_token: int, longest: int = 2048, tokens: bool = True) -> DataFrame:
    """Cut every document into sequences of a power of two tokens, at most ``longest``.

    Returns one row for each sequence: (doc_id, start, length, doc_tokens, ids_crc32, tokens, sequence_id).
    ``start`` counts the document's tokens before it, and ``doc_tokens`` all of them.  Each document ends with
    ``end_token``, so an empty or null text is one sequence of that token.  ``ids_crc32`` is the checksum of the
    tokens as little-endian 32-bit numbers; ``tokens`` can be left out.  Sequences of equal ``length`` form a
    bucket, by which the result can be written (``partitionBy("length")``).  Repeated rows are packed one by
    one, and no row moves between tasks.  ``definition`` is the text of the .json file of a tokenizer that drops
    white space.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_tokens(definition, end_token)
        for batch in batches:
            for part in in_chunks(batch):
                texts = [[*(t or "").encode().split(), b""] for t in part["text"].to_pylist()]
                ids, before = known.of([w for words in texts for w in words])
                bounds = before[np.cumsum([0, *map(len, texts)])]
                sizes = np.diff(bounds)
                lengths = [binary_lengths(n, longest) for n in sizes.tolist()]
                pieces = np.array([len(x) for x in lengths])
                length = np.array([n for x in lengths for n in x], dtype=np.int64)
                ends = np.cumsum(length)
                which, raw = np.repeat(np.arange(len(texts)), pieces), memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), length.tolist(), strict=True)]
                columns = [part["doc_id"].take(pa.array(which)), pa.array(ends - length - bounds[which]), pa.array(length),
                           pa.array(sizes[which]), pa.array(sums, pa.int64())]
                if tokens:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", *(["tokens"] if tokens else [])]
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, start long, length long, doc_tokens long, ids_crc32 long"
    packed = docs.select("doc_id", "text").mapInArrow(cut, schema + (", tokens array<int>" if tokens else ""))
    return packed.withColumn("sequence_id", F.monotonically_increasing_id())
