"""Reading files that each hold one large JSON array, many tasks to a file.

Spark's text reader cuts files at any byte it is told to separate lines by; here that is the
closing brace, so parts of one file are read side by side wherever it has objects.  A part
does not know whether it begins inside a string or how deeply it is nested.  A first pass
therefore reports what each part changes in either case.  Summed up in file order, this
gives every part its true beginning, and a second pass cuts the elements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_QUOTE, _BACKSLASH, _COMMA, _LINE_FEED, _CLOSE = b'"\\,\n]'
#: How each byte changes the nesting depth.
_STEP = np.zeros(256, dtype=np.int64)
_STEP[list(b"[{")], _STEP[list(b"]}")] = 1, -1
#: Bytes that can begin, end or separate elements.
_SIGN = _STEP != 0
_SIGN[[_COMMA, _LINE_FEED]] = True
_SPACE = b" \t\r\n"


def _signs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions of brackets and separators, how many quotes come before each, and the number of quotes."""
    quotes, slashes = np.flatnonzero(data == _QUOTE), np.flatnonzero(data == _BACKSLASH)
    if len(slashes):
        first = slashes[np.diff(slashes, prepend=-2) > 1]
        last = slashes[np.diff(slashes, append=len(data) + 1) > 1]
        escaped = last[(last - first) % 2 == 0] + 1  # after an odd number of backslashes
        quotes = np.setdiff1d(quotes, escaped, assume_unique=True)
    at = np.flatnonzero(_SIGN[data])
    return at, np.searchsorted(quotes, at), len(quotes)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
    """Stretches of text that lie in one part of a file, with the columns that describe the part."""
    for batch in batches:
        if not batch.num_rows:
            continue
        names = [n for n in batch.schema.names if n != "value"]
        start, path = batch["part_start"].to_numpy(), batch["file_path"]
        cuts = np.flatnonzero(np.diff(start)) + 1
        if path[0].as_py() != path[-1].as_py() or not len(cuts):
            paths = path.dictionary_encode().indices.to_numpy()
            cuts = np.union1d(cuts, np.flatnonzero(np.diff(paths)) + 1)
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            texts = batch["value"].slice(a, b - a).to_pylist()
            yield {n: batch[n][a].as_py() for n in names}, b"}".join([*texts, b""])


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part: its size, first sign, and changes if it begins outside or inside a string."""
    now, found = None, None
    numbers = ["part_start", "modified", "file_size", "size", "quotes", "outside", "inside"]
    schema = pa.schema([("file_path", pa.string()), ("file_name", pa.string()), *((n, pa.int64()) for n in numbers),
                        ("opens", pa.bool_())])
    for part, text in _parts(batches):
        if now != part:
            if now:
                yield pa.RecordBatch.from_pylist([now | found], schema)
            now, found = part, {"size": 0, "quotes": 0, "outside": 0, "inside": 0, "opens": None}
        data = np.frombuffer(text, dtype=np.uint8)
        at, before, quotes = _signs(data)
        steps, odd = _STEP[data[at]], (before + found["quotes"]) % 2 == 1
        found["outside"] += int(steps[~odd].sum())
        found["inside"] += int(steps[odd].sum())
        found["quotes"] += quotes
        found["size"] += len(text)
        if found["opens"] is None and (rest := text.lstrip(_SPACE)):
            found["opens"] = rest.startswith(b"[")
    if now:
        yield pa.RecordBatch.from_pylist([now | found], schema)


def _cut(text: bytes, part: dict) -> Iterator[tuple[bytes, bool]]:
    """Cut a stretch of text at the separators of elements: (text, whether a separator follows).

    Updates the nesting of ``part``, whose array ends where its depth returns to zero.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    at, before, quotes = _signs(data)
    at = at[(before + part["in_string"]) % 2 == 0]
    depth = part["depth"] + np.cumsum(_STEP[data[at]])
    sign, begin = data[at], 0
    if part["is_array"]:
        if part["depth"] == 0 and not part["closed"] and len(at):
            begin = int(at[0]) + 1  # the array's own bracket
            at, depth, sign = at[1:], depth[1:], sign[1:]
        ends = at[(depth == 0) & (sign == _CLOSE)]
        cuts = at[(depth == 1) & (sign == _COMMA)]
        if part["closed"] or len(ends):
            end = begin if part["closed"] else int(ends[0])
            if text[end + (not part["closed"]):].strip(_SPACE) not in (b"", b"}"):
                raise ValueError(f"{part['file_path']} has text after its array")
            part["closed"], text = True, text[:end]
            cuts = cuts[cuts < end]
    else:
        cuts = at[(depth == 0) & (sign == _LINE_FEED)]
    part["in_string"] = (part["in_string"] + quotes) % 2
    part["depth"] = int(depth[-1]) if len(depth) else part["depth"]
    for cut in cuts.tolist():
        yield text[begin:cut], True
        begin = cut + 1
    yield text[begin:], False


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of each part; its first and last may continue in the parts around it."""
    names = ["file_path", "part_start", "number", "whole", "doc"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    now, held, number, rows = None, [], 0, []

    def end_part() -> None:
        last = b"".join(held)
        if now["added_brace"] and not now["is_array"]:
            last = last[:-1]
        rows.append((now["file_path"], now["part_start"], number, False, last))

    for part, text in _parts(batches):
        if now is None or (now["file_path"], now["part_start"]) != (part["file_path"], part["part_start"]):
            if now:
                end_part()
            now, held, number = part | {"closed": False}, [], 0
        first_part = now["part_start"] == 0
        for piece, separated in _cut(text, now):
            held.append(piece)
            if not separated:
                continue
            doc = b"".join(held)
            held = []
            # later parts begin after a brace, so only what follows their first separator can be empty
            if (number or first_part) and not doc.strip(_SPACE):
                if now["is_array"]:
                    raise ValueError(f"{now['file_path']} has an empty element")
                continue
            rows.append((now["file_path"], now["part_start"], number, number > 0 or first_part, doc))
            number += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
            rows = []
    if now:
        end_part()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _beginnings(pieces: DataFrame) -> DataFrame:
    """Where each part of each file begins: inside a string or not, and how deeply nested."""
    changes = cut_lineage(pieces.mapInArrow(
        _changes, "file_path string, file_name string, part_start long, modified long, file_size long, size long, "
                  "quotes long, outside long, inside long, opens boolean"))
    before = Window.partitionBy("file_path").orderBy("part_start").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_path")
    parts = changes.withColumn("in_string", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    parts = parts.withColumn("change", F.when(F.col("in_string") == 1, F.col("inside")).otherwise(F.col("outside")))
    first = F.min_by("opens", F.when(F.col("opens").isNotNull(), F.col("part_start"))).over(whole)
    parts = cut_lineage(parts.select(
        "file_path", "part_start", "file_name", "modified", "in_string",
        F.coalesce(F.sum("change").over(before), F.lit(0)).alias("depth"), F.sum("change").over(whole).alias("end"),
        (F.sum("quotes").over(whole) % 2 == 1).alias("open_string"), F.coalesce(first, F.lit(False)).alias("is_array"),
        (F.sum("size").over(whole) > F.col("file_size")).alias("longer"),
        (F.max("part_start").over(whole) == F.col("part_start")).alias("is_last")))
    # the end of a file counts as a brace: one too many, unless the file does end in one
    complete = F.when(F.col("is_array"), F.col("end") == -1).otherwise(
        (F.col("end") == -1) | (F.col("end") == 0) & ~F.col("longer"))
    if early := parts.where(F.col("open_string") | ~complete).select("file_path").first():
        raise ValueError(f"{early['file_path']} ends before its last element or its array does")
    return parts.withColumn("added_brace", F.col("is_last") & (F.col("end") == -1)).drop("end", "open_string", "longer", "is_last")


def read_json_elements(spark: SparkSession, path: str) -> DataFrame:
    """Every element of the JSON arrays in the files that ``path`` names.

    Returns (file_path, file_name, modified, position, doc): ``position`` counts the elements of a file from
    0, and ``doc`` is an element's own text without the white space around it.  A file with one element per
    line and no array around them reads the same.  An empty file or array has no elements.  A file that ends
    before its array does raises.  How much of a file one task reads follows
    ``spark.sql.files.maxPartitionBytes``, and changes nothing about the result.

    All tasks are sent where the parts begin: some hundred bytes for each part of a file.
    """
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("part_start"),
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("file_size"),
        F.unix_micros("_metadata.file_modification_time").alias("modified"), F.col("value").cast("binary").alias("value"))
    parts, key = _beginnings(pieces), ["file_path", "part_start"]
    begun = pieces.select(*key, "value").join(F.broadcast(parts.drop("file_name", "modified")), key)
    found = cut_lineage(begun.mapInArrow(_elements, "file_path string, part_start long, number long, whole boolean, doc binary"))
    # the elements that began before a part
    earlier = Window.partitionBy("file_path").orderBy("part_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = found.groupBy(*key).agg(F.max("number").alias("separators")).select(
        *key, F.coalesce(F.sum("separators").over(earlier), F.lit(0)).alias("offset"))
    placed = found.join(F.broadcast(offsets.join(parts.select(*key, "file_name", "modified"), key)), key).withColumn(
        "position", F.col("offset") + F.col("number"))
    columns = ["file_path", "file_name", "modified", "position"]
    cut = placed.where(~F.col("whole")).groupBy(*columns).agg(
        F.array_sort(F.collect_list(F.struct("part_start", "doc"))).alias("pieces"))
    joined = cut.select(*columns, F.aggregate("pieces.doc", F.lit(b""), lambda a, b: F.concat(a, b)).alias("doc"))
    text = F.btrim(F.col("doc").cast("string"), F.lit(_SPACE.decode()))
    return placed.where("whole").select(*columns, "doc").unionByName(joined).select(
        "file_path", "file_name", F.timestamp_micros("modified").alias("modified"), "position", text.alias("doc")).where("doc != ''")
