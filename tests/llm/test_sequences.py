"""Periodic runs, packed sequences and repaired conversations; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from statlake.llm import conversations, packing, queries, repetition
from statlake.llm.pieces import read_definition


def runs_by_comparison(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_transform_gives_exact_squared_differences():
    rng = np.random.default_rng(1)
    blocks, windows = rng.integers(0, 9, (5, 8)), rng.integers(0, 9, (5, 23))
    expected = [[((b - w[i:i + 8]) ** 2).sum() for i in range(16)] for b, w in zip(blocks, windows, strict=True)]
    assert (repetition.mismatches(blocks, windows) == expected).all()
    assert (repetition.transform(repetition.transform(blocks), inverse=True) == blocks).all()


def test_runs_equal_comparison_of_all_periods():
    rng = random.Random(2)
    for _ in range(400):
        n, letters = rng.randint(1, 260), rng.choice([1, 2, 3, 5, 50])
        words = [rng.randrange(letters) for _ in range(n)]
        for _ in range(rng.randint(0, 3)):
            a, p, length = rng.randrange(n), rng.randint(1, 60), rng.randint(1, n)
            for i in range(a + p, min(n, a + length)):
                words[i] = words[i - p]
        assert repetition.find_runs(np.array(words), n) == runs_by_comparison(words)


def test_runs_of_odd_documents(spark):
    texts = [None, "", " \n ", "one", "go " * 23, "go " * 24, "go " * 40000, "intro " + "a b  c\n" * 9 + "end"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs long")
    found = {r["doc_id"]: r for r in repetition.periodic_runs(docs.unionByName(docs.where("doc_id = 5"))).collect()}
    assert [[tuple(x) for x in found[i]["runs"]] for i in range(8)] == [
        [], [], [], [], [], [(0, 24, 1)], [(0, 40000, 1)], [(1, 27, 3)]]
    assert [found[i]["collapsed"] for i in (0, 2, 5, 7)] == ["", "", "go", "intro a b c end"]
    line = repetition.run_digests(repetition.periodic_runs(docs)).where("doc_id = 7").first()
    assert (line["n_runs"], line["start"], line["length"], line["period"], line["exponent_milli"]) == (1, 1, 27, 3, 9000)
    assert repetition.run_digests(repetition.periodic_runs(docs.limit(0))).count() == 0


@pytest.fixture(scope="module")
def definition() -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_packed_pieces_hold_the_library_tokens(spark, definition):
    rng = random.Random(3)
    odd = ["Σίσυφος ΟΔΟΣ İstanbul", "é ́x", "it's<|endoftext|>we'll", "a\x1cb\xa0c d", "漢字😀", "x" * 5000]
    texts = [None, "", " \t", *odd, " ".join(rng.choice(odd[:5]) for _ in range(900))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    library = Tokenizer.from_str(definition)
    found = {}
    for r in packing.pack(docs, definition, 1, longest=256).orderBy("doc_id", "start").collect():
        found.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [t for r in found[i] for t in r["tokens"]] == ids
        assert [r["length"] for r in found[i]] == packing.binary_lengths(len(ids), 256)
        for r in found[i]:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert r["doc_tokens"] == len(ids) and r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
    sequences = [r["sequence_id"] for some in found.values() for r in some]
    assert len(set(sequences)) == len(sequences)
    assert packing.pack(docs.limit(0), definition, 1).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(docs, definition, 1, longest=1000)


def test_packed_documents_cover_every_token_once(spark, sf0001):
    packed = queries.packed_documents(spark, sf0001).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert packed.where("`sum(length)` != `max(doc_tokens)`").count() == 0
    assert packed.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()


def turns_of(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, chunk string")


def test_repairs_of_small_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),  # sound
        (2, 0, "user", "Hi."), (2, 1, "user", "Are you there?"), (2, 4, "assistant", "Yes."),  # a turn is missing
        (3, 0, "user", "Hi."), (3, 1, "assistant", "Hi."), (3, 1, "assistant", "Hi."), (3, 2, "assistant", " "),
        (4, None, None, None), (4, None, "user", "What now"),
        (None, 7, "assistant", "Well?"),
    ]
    found = {r["conv_id"]: r for r in conversations.repair_report(turns_of(spark, rows)).collect()}
    assert [found[i]["audit"] for i in (1, 2, 3, 4, None)] == ["KKK", "KIKK", "KKDD", "DD", "IK"]
    assert (found[2]["gaps"], found[2]["illegal"], found[2]["cost"]) == (2, 1, 3)
    assert (found[3]["duplicate"], found[3]["blank"], found[3]["illegal"], found[3]["cost"]) == (1, 1, 2, 8)
    turns = conversations.repair(turns_of(spark, rows)).orderBy("conv_id", "turn").collect()
    assert [(r["turn"], r["role"]) for r in turns if r["conv_id"] == 2] == [
        (0, "user"), (1, "assistant"), (2, "user"), (3, "assistant")]
    assert conversations.repair_report(turns_of(spark, [])).count() == 0


@pytest.mark.parametrize("kind", ["damaged", "alternating"])
def test_a_long_conversation_is_repaired_alike_in_many_chunks(spark, kind):
    """Chunks that never meet the guess, as in a sound conversation one turn out of step, must agree as well."""
    rng = random.Random(4)
    roles = [("user", "assistant")[i % 2] for i in range(1, 600)] if kind == "alternating" else [
        rng.choice(["user", "assistant", "system", "tool"]) for _ in range(600)]
    rows = [(1, i, role, f"{rng.randrange(200 if kind == 'damaged' else 10**9)}{rng.choice('.,')}") for i, role in enumerate(roles)]
    rows += [(2, 0, "user", "Hi.")] * 50
    whole = conversations.repair_report(turns_of(spark, rows), partitions=1).orderBy("conv_id").collect()
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        cut = conversations.repair_report(turns_of(spark, rows), partitions=5).orderBy("conv_id").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert cut == whole and whole[1]["duplicate"] == 49 and len(whole[0]["audit"]) >= len(roles)
