"""WARC archives of web pages, with an index for reading single records.

Pages are written as uncompressed WARC files.  A page whose payload another page
already has is a revisit record that names it.  The index is sorted by address with
the host name reversed and cut into compressed blocks; a directory keeps the first
address of each block.  Finding a page is a binary search in the directory, one block to
unpack and one range of one archive file to read.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.joins import sent_if_small
from statlake.sources.storage import open_storage

#: Payloads of fewer bytes are always stored, since a reference would not be smaller.
LEAST_SHARED_BYTES = 100
#: Records in one archive file, and captures in one index block.
RECORDS_PER_FILE, CAPTURES_PER_BLOCK = 2000, 3000
_END = "\r\n\r\n"

_CAPTURE = "address string, page_id long, file string, offset long, length long"


def _revisits(pages: DataFrame) -> DataFrame:
    """(page_id, first) for pages whose payload the page ``first`` has as well.

    Few pages are, as a rule; then they are sent to all tasks and the payloads
    of the others need not move.
    """
    shared = pages.where(F.col("n_bytes") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    firsts = shared.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return sent_if_small(shared.join(firsts, "digest").where("page_id != first").select("page_id", "first"))


def _records(pages: DataFrame) -> DataFrame:
    """One WARC record as text for each page, without the end of the record."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        payload.alias("payload"), F.octet_length(payload).cast("long").alias("n_bytes"), F.sha2(payload, 256).alias("digest"))
    pages = pages.join(_revisits(pages), "page_id", "left")
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"), F.lit(_END))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), "n_bytes"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))),
    ]
    return pages.select(F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), http,
                                 F.when(revisit, "").otherwise(F.col("payload"))).alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write (page_id, url, html) as WARC files in a new folder of shared storage.

    A null html is an empty payload, a null url an empty address.  page_id is a
    whole number that names one page.  Of equal payloads of at least
    ``LEAST_SHARED_BYTES`` bytes the page with the smallest id is stored.
    """
    (_records(pages.where("page_id is not null")).write.option("lineSep", _END)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def address_key(url: str) -> str:
    """An address with the host name reversed, so that pages of a domain lie together."""
    rest = url.partition("://")[2] or url
    end = min((i for c in "/?#" if (i := rest.find(c)) >= 0), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def _parse(data: bytes, at: int) -> tuple[dict[str, str], int, int]:
    """Header fields of the record at an offset, where its block begins and where it ends."""
    begin = data.index(b"\r\n\r\n", at) + 4
    lines = data[at:begin - 4].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    return fields, begin, begin + int(fields["Content-Length"])


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The index of all archives in a folder: (first_key, n, captures), blocks in the order of their keys.

    ``captures`` holds compressed lines of address key, page id, file, offset and length.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = open_storage(path)
                with store.open_input_stream(name) as f:
                    data = f.read()
                rows, at = [], 0
                while at < len(data):
                    fields, _, end = _parse(data, at)
                    rows.append((address_key(fields["WARC-Target-URI"]), int(fields["WARC-Record-ID"][10:-1]), path, at, end - at))
                    at = end + len(_END)
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if i in (0, 2) else pa.int64()) for i, c in enumerate(columns)],
                    ["address", "page_id", "file", "offset", "length"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CAPTURES_PER_BLOCK):
                rows = batch.slice(at, CAPTURES_PER_BLOCK).to_pylist()
                lines = "\n".join(json.dumps(list(r.values()), ensure_ascii=False) for r in rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows[0]["address"]]), pa.array([len(rows)], pa.int64()),
                     pa.array([zlib.compress(lines.encode())], pa.binary())], ["first_key", "n", "captures"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path")
    return (files.repartition(max(1, spark.sparkContext.defaultParallelism)).mapInArrow(scan, _CAPTURE)
            .orderBy("address", "page_id").mapInArrow(pack, "first_key string, n long, captures binary"))


def _unpack(block: bytes) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(block).decode().split("\n")]


def _read(file, offset: int, length: int) -> dict:
    """The record in one range of an archive file."""
    file.seek(offset)
    data = file.read(length)
    fields, begin, _ = _parse(data, 0)
    payload = data[data.index(b"\r\n\r\n", begin) + 4:]
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": int(fields["WARC-Record-ID"][10:-1]), "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "refers_to": int(fields["WARC-Refers-To"][10:-1]) if revisit else None,
        "payload": None if revisit else payload,
    }


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_captures(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read every record that the index lists, each by its range of its file.

    Sizes and digests are those of the payload read, or for a revisit those that
    its record states for the payload of the page it refers to.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["captures"].to_pylist():
                _, pages, files, offsets, lengths = zip(*_unpack(block), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(files), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())], ["file", "offset", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for capture in batch.slice(at, 256).to_pylist():
                    if capture["file"] != name:
                        name = capture["file"]
                        store, path = open_storage(name)
                        file = store.open_input_file(path)
                    rows.append(_read(file, capture["offset"], capture["length"]))
                    if not payloads:
                        rows[-1]["payload"] = None
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    ranges = index.select("captures").mapInArrow(expand, "file string, offset long, length long")
    return (ranges.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, payload binary"))


class Directory:
    """The first key of every index block, for looking up single pages.

    It holds one key for ``CAPTURES_PER_BLOCK`` captures.
    """

    def __init__(self, index: DataFrame):
        self.index = index
        self.keys = sorted(r.first_key for r in index.select("first_key").collect())

    def find(self, url: str) -> list[dict]:
        """The records of one address, in the order of their page ids; none if it was not captured."""
        key = address_key(url)
        low = max(bisect.bisect_left(self.keys, key) - 1, 0)
        blocks = self.keys[low:bisect.bisect_right(self.keys, key)]
        if not blocks:
            return []
        found = []
        for block in self.index.where(F.col("first_key").between(blocks[0], blocks[-1])).select("captures").toLocalIterator():
            for address, page, name, offset, length in _unpack(block.captures):
                if address == key:
                    store, path = open_storage(name)
                    with store.open_input_file(path) as file:
                        found.append(_read(file, offset, length))
        return sorted(found, key=lambda r: r["page_id"])
