"""Quality rules as a ledger: every rule is evaluated once, policies are applied afterwards.

``ledger`` measures each document in one pass and stores which rules it fails as
bits of one number.  A policy is a set of those bits, so a new version of a policy,
or the question what one rule alone removes, needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.llm.words import byte_class, in_chunks, per_document, split_words

_SYMBOLS = byte_class(lambda b: chr(b) in "#*$%&|<>")
_CAPITALS = byte_class(lambda b: 65 <= b <= 90)
_LETTERS = byte_class(lambda b: b < 0x80 and chr(b).isalpha())
_WORD_STARTS = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D and b & 0xC0 != 0x80)

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals"]

#: Rules in the order of their bits, each true for a document that fails.  A new rule is added at the end.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "shouting": "n_letters >= 50 and 2 * n_capitals > n_letters",
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars > 15 * n_words or word_chars < 2 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of what a corpus accepts: documents failing none of the named rules are kept."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(name) for name in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STRICT = Policy("strict-1", tuple(RULES))


def _repeated_lines(text: str | None) -> tuple[int, int]:
    """Lines with a word, and those of them equal to an earlier one."""
    lines = (text or "").split("\n")
    if len(lines) == 1:
        return int(bool(lines[0].strip(" \t\r\x0b\x0c"))), 0
    lines = [x for x in lines if x.strip(" \t\r\x0b\x0c")]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_chunks(batch):
            words = split_words(part["text"])
            at, key = words.windows(3)
            # the same window in two documents is no repetition: make keys differ by document
            key = key + words.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            _, which, times = np.unique(key, return_inverse=True, return_counts=True)
            again = at[times[which] > 1]
            repeated = np.zeros(len(words.key), dtype=bool)
            for j in range(3):
                repeated[again + j] = True
            lines = np.array([_repeated_lines(x) for x in part["text"].to_pylist()]).reshape(-1, 2)
            measures = {
                "n_words": words.counts,
                "word_chars": words.bytes_in(_WORD_STARTS),
                "n_symbols": words.bytes_in(_SYMBOLS),
                "n_dup_lines": lines[:, 1],
                "n_repeat_words": per_document(repeated, words.first),
                "n_lines": lines[:, 0],
                "n_letters": words.bytes_in(_LETTERS),
                "n_capitals": words.bytes_in(_CAPITALS),
            }
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(measures[m], pa.int64()) for m in MEASURES)], ["doc_id", *MEASURES])


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, and ``failures`` with a bit for each rule it fails.

    A null or empty text has no words and fails ``few_words``.  Repeated rows
    give repeated ledger rows; other columns of the documents are ignored.
    """
    fields = ", ".join(f"{m} long" for m in MEASURES)
    kind = dict(docs.dtypes)["doc_id"]
    measured = docs.select("doc_id", "text").mapInArrow(_measure, f"doc_id {kind}, {fields}")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failures", total.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it removes.

    The second number is what the policy would keep in addition without the rule.
    An empty ledger gives null counts.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    counts = []
    for name in policy.rules:
        bit = 1 << list(RULES).index(name)
        counts.append(F.struct(
            F.lit(policy.version).alias("policy"), F.lit(name).alias("rule"),
            F.sum((failed.bitwiseAND(F.lit(bit)) != 0).cast("long")).alias("fails"),
            F.sum((failed == bit).cast("long")).alias("only_this_rule")))
    return entries.agg(F.array(*counts).alias("x")).select(F.inline("x"))
