"""The corpus operators applied to whole tables, one function for each.

Each takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm import (
    archive,
    encoding,
    near_duplicates,
    overlap,
    packing,
    quality,
    token_counts,
    toxicity,
    urls,
)
from statlake.llm.joins import sent_if_small
from statlake.llm.pieces import read_definition
from statlake.session import cut_lineage, work_folder

#: Documents of more tokens do not fit a training sequence.
SEQUENCE_TOKENS = 512
#: Tokens of a packed sequence, and the token that ends each document.
PACKED_TOKENS, END_TOKEN = 2048, 1
#: Hosts and paths with a fixed verdict; the longest that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A document is reported as toxic from this score on.
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(folder: str | None, name: str = "byte_bpe_50k.json") -> str:
    return read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, the rules it fails, and what the strict policy keeps."""
    entries = quality.ledger(_table(spark, folder, "documents"))
    return entries.withColumn("base_failed", ~quality.passes(quality.BASE)).withColumn(
        "kept", quality.passes(quality.BASE) & quality.passes(quality.STRICT))


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    definition = _tokenizer(tokenizers)
    return encoding.encode(_table(spark, folder, "documents"), definition, encoding.digested(definition))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is too long for a training sequence."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer(tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = overlap.find_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word windows; the first of each is kept."""
    groups = near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=4)
    return groups.select("doc_id", F.col("n_windows").alias("n_shingles"), "component_id",
                         (F.col("doc_id") == F.col("component_id")).alias("kept"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the address of every page.

    A page's path names the document that was taken from it, so the quality
    labels of documents tell which pages are bad.
    """
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    document = F.regexp_extract(urls.host_and_path(F.col("url"))[1], r"/(\d{1,18})(?:\D|$)", 1)
    labels = labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    known = pages.select("page_id", "url", document.try_cast("long").alias("doc_id"))
    return urls.judge_urls(known.join(labels, "doc_id", "left"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = labels.where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    examples = toxicity.learn(docs.select("doc_id", "text"), known)
    scores = toxicity.score(docs, examples)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, then read every record back through their index."""
    target = work_folder(spark, "archives")
    archive.write_archives(_table(spark, folder, "pages"), target)
    index = cut_lineage(archive.index_archives(spark, target))
    return archive.read_captures(index, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The training sequences that every document is cut into."""
    definition = _tokenizer(tokenizers, "word_bpe_49k.json")
    packed = packing.pack(_table(spark, folder, "documents"), definition, END_TOKEN, PACKED_TOKENS, tokens=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
