"""Encoding texts with a byte-pair tokenizer, each different word once, and decoding them.

Texts are cut into words; a document becomes the numbers of its words in the word
list of its block (the documents of one stretch of a task's input).  The word lists
of all blocks meet by word, so each different word is encoded once however often it
occurs, and the ids go back to the blocks and into the positions.  What moves grows
with the different words of each block, and a frequent word is sent once per block,
so no key is hot.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from statlake.llm.pieces import cut_pieces, special_tokens
from statlake.llm.token_counts import byte_letters
from statlake.llm.words import in_chunks

#: Text of one block: large enough that words repeat, small enough for a worker's memory.
BLOCK_BYTES = 8 << 20
#: Texts decoded at once.
ROWS_AT_ONCE = 512


class _Block:
    """Documents as numbers of words in a word list."""

    def __init__(self):
        self.docs, self.counts, self.positions, self.words, self.size = [], [], [], {}, 0

    def add(self, part: pa.RecordBatch, special: dict[str, int]) -> None:
        pieces = cut_pieces(part["text"], special)
        distinct, which = pieces.distinct()
        number = np.array([self.words.setdefault(w, len(self.words)) for w in distinct], dtype=np.int32)
        self.positions.append(number[which])
        self.counts.append(np.diff(pieces.first).astype(np.int32))
        self.docs.append(part["doc_id"])
        self.size += part["text"].nbytes


def _blocks(batches: Iterator[pa.RecordBatch], special: dict[str, int]) -> Iterator[tuple[str, _Block]]:
    """Blocks with names that also tell their content, so that parts of different blocks never meet."""
    task, made, block = TaskContext.get().partitionId(), 0, _Block()

    def named() -> tuple[str, _Block]:
        content = 0
        for positions in block.positions:
            content = zlib.crc32(positions.tobytes(), content)
        return f"{task}-{made}-{content}", block

    for batch in batches:
        for part in in_chunks(batch):
            block.add(part, special)
            if block.size >= BLOCK_BYTES:
                yield named()
                made, block = made + 1, _Block()
    if block.docs:
        yield named()


def _order(words: dict[str, int], buckets: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words sorted by bucket, their buckets, and the new place of each old number."""
    listed = list(words)
    bucket = np.array([zlib.crc32(w.encode()) % buckets for w in listed], dtype=np.int32)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return [listed[i] for i in order.tolist()], bucket[order], place


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers as compressed bytes, the bytes of equal weight together since high ones are mostly 0."""
    planes = np.asarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], 4 * n, "zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _pack_words(words: list[str]) -> tuple[bytes, bytes]:
    """Lengths of the words, and the words one after another as compressed text."""
    text = "".join(words).encode()
    return _pack(np.array([len(w) for w in words])), len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)


def _unpack_words(lengths: bytes, text: bytes) -> list[str]:
    size = int.from_bytes(text[:8], "little")
    text = pa.decompress(text[8:], size, "zstd", asbytes=True).decode() if size else ""
    ends = np.cumsum(_unpack(lengths)).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(values, pa.int32()))


@dataclass(frozen=True)
class Step:
    """Work on encoded rows: a function of Arrow batches, and the columns it returns after doc_id."""

    apply: Callable[[pa.RecordBatch], pa.RecordBatch]
    columns: str


def encode(docs: DataFrame, definition: str, then: Step | None = None, buckets: int | None = None) -> DataFrame:
    """Token ids of every text: (doc_id, tokens array<int>), one row for each row that goes in.

    With ``then`` that step gets these rows in the tasks that make them, and
    its rows come out instead: tokens that only it needs move nowhere.

    ``definition`` is the text of a byte-level BPE tokenizer's .json file; ids
    are those of the tokenizers library without added special tokens.  A null
    or empty text has no tokens.  Words are dealt into ``buckets`` for encoding,
    four times as many as shuffle partitions unless given.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    special = special_tokens(definition)
    kind = dict(docs.dtypes)["doc_id"]

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, block in _blocks(batches, special):
            place = _order(block.words, buckets)[2]
            numbers = np.concatenate(block.positions)
            ids = pa.concat_arrays(block.docs)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.ListArray.from_arrays([0, len(ids)], ids),
                 _lists(np.concatenate(block.counts), np.array([len(ids)])),
                 pa.array([_pack(place[numbers] if len(place) else numbers)], pa.binary())],
                ["block", "doc_ids", "counts", "positions"])

    def word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, block in _blocks(batches, special):
            words, bucket, _ = _order(block.words, buckets)
            used, first = np.unique(bucket, return_index=True)
            edges = [*first.tolist(), len(words)]
            packed = [_pack_words(words[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()),
                 *(pa.array([p[i] for p in packed], pa.binary()) for i in (0, 1))],
                ["block", "bucket", "lengths", "words"])

    def encode_words(table: pa.Table) -> pa.Table:
        lists = [_unpack_words(a, b) for a, b in zip(table["lengths"].to_pylist(), table["words"].to_pylist(), strict=True)]
        number: dict[str, int] = {}
        numbers = [np.array([number.setdefault(w, len(number)) for w in words]) for words in lists]
        distinct, ids = list(number), []
        for at in range(0, len(distinct), 4096):
            ids += [x.ids for x in _tokenizer(definition).encode_batch_fast(distinct[at:at + 4096], add_special_tokens=False)]
        each = _lists(np.concatenate([np.asarray(x, dtype=np.int32) for x in ids]), np.array([len(x) for x in ids]))
        answers = [each.take(pa.array(own)) for own in numbers]
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            "sizes": pa.array([_pack(x.value_lengths().to_numpy()) for x in answers], pa.binary()),
            "ids": pa.array([_pack(x.flatten().to_numpy()) for x in answers], pa.binary())})

    def fill_in(texts: pa.Table, lists: pa.Table) -> pa.Table:
        if texts.num_rows != 1:
            raise RuntimeError("the documents changed while they were encoded: a block has words but no texts")
        lists = lists.sort_by("bucket")
        counts = texts["counts"].combine_chunks().flatten().to_numpy()
        at = pa.array(_unpack(texts["positions"][0].as_py()))
        ids, sizes = (np.concatenate([np.zeros(0, np.int32), *map(_unpack, lists[c].to_pylist())]) for c in ("ids", "sizes"))
        words = _lists(ids, sizes).take(at)
        token_bounds = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
        docs_end = np.concatenate([[0], np.cumsum(counts)])
        rows = pa.RecordBatch.from_arrays(
            [texts["doc_ids"].combine_chunks().flatten(),
             pa.ListArray.from_arrays(pa.array(token_bounds[docs_end], pa.int32()), words.flatten())], ["doc_id", "tokens"])
        return pa.Table.from_batches(_in_parts([rows], then.apply) if then else [rows])

    source = docs.select("doc_id", "text")
    blocks = source.mapInArrow(
        positions, f"block string, doc_ids array<{kind}>, counts array<int>, positions binary")
    ids = (source.mapInArrow(word_lists, "block string, bucket int, lengths binary, words binary")
           .groupBy("bucket").applyInArrow(encode_words, "block string, bucket int, sizes binary, ids binary"))
    return (blocks.groupBy("block").cogroup(ids.groupBy("block"))
            .applyInArrow(fill_in, f"doc_id {kind}, {then.columns if then else 'tokens array<int>'}"))


@lru_cache(maxsize=1)
def _token_bytes(definition: str) -> pa.Array:
    """The bytes of every token, by id."""
    spec = json.loads(definition)
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
    pieces |= {i: text.encode() for text, i in special_tokens(definition).items()}
    return pa.array([pieces.get(i) for i in range(max(pieces) + 1)], pa.large_binary())


def _texts(tokens: pa.ListArray, table: pa.Array) -> list[bytes]:
    """The bytes that the tokens of each row stand for."""
    found = table.take(tokens.flatten())
    if found.null_count:
        raise ValueError("an id is not in the vocabulary")
    _, offsets, data = found.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[:len(found) + 1] if len(found) else np.zeros(1, np.int64)
    ends = np.concatenate([[0], np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    data, cut = memoryview(data) if data else b"", bounds[ends.astype(np.int64)].tolist()
    return [bytes(data[a:b]) for a, b in zip(cut, cut[1:], strict=False)]


def _in_parts(batches: Iterable[pa.RecordBatch], work: Callable) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, max(batch.num_rows, 1), ROWS_AT_ONCE):
            yield work(batch.slice(at, ROWS_AT_ONCE))


def decoded(definition: str) -> Step:
    """A step that adds ``text``, decoded from ``tokens``."""

    def add_text(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [x.decode("utf-8", "replace") for x in _texts(rows["tokens"], _token_bytes(definition))]
        return rows.append_column("text", pa.array(texts, pa.string()))

    return Step(add_text, "tokens array<int>, text string")


def digested(definition: str) -> Step:
    """A step that gives fingerprints of encoded texts, for comparing corpora without their texts.

    These are n_tokens, ids_sha256 and decoded_sha256: digests of the ids as
    little-endian unsigned 32-bit integers, and of the decoded text in UTF-8.
    """

    def digest(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [x.decode("utf-8", "replace").encode() for x in _texts(rows["tokens"], _token_bytes(definition))]
        sizes = rows["tokens"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends, ids = np.cumsum(sizes).tolist(), rows["tokens"].flatten().to_numpy().astype("<u4")
        tokens = [ids[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False)]
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(sizes, pa.int64()),
             *(pa.array([sha256(x).hexdigest() for x in column], pa.string()) for column in (tokens, texts))],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return Step(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """(doc_id, tokens, text) for (doc_id, tokens) rows, the text decoded from the tokens.

    Ids are looked up in the table of pieces, whose size is the vocabulary's.
    Null tokens give an empty text, bytes that are no UTF-8 the replacement
    character; an unknown id fails.
    """
    step = decoded(definition)
    return encoded.select("doc_id", "tokens").mapInArrow(
        lambda batches: _in_parts(batches, step.apply), f"doc_id {dict(encoded.dtypes)['doc_id']}, {step.columns}")
