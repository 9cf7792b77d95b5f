"""Typed Parquet export, object publishing with a manifest, and artifact verification.

Export writes each table to a fresh run folder and publishes the run by
writing a small pointer file last, so readers see the previous export or the
new one, never a partial one.  Publishing copies the run's files to the
object store from the executors, digests them on the way, and
records one manifest row per file.  Manifest versions are written the same
way: a new folder, then the pointer.

Verification, totals and cleanup listings work on a manifest log (one row
per recorded upload) and an object store listing (one row per object with
its bytes), both as DataFrames.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import finite, to_decimal
from ..session import cut_lineage, run_concurrently
from ..sources.storage import open_storage
from ..spec import MANIFEST, TABLES, TableSpec
from . import summary as S
from . import vocab

POINTER = "CURRENT"


# ---------------------------------------------------------------- file system helpers (driver, metadata only)

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_pointer(spark: SparkSession, folder: str, value: str) -> None:
    """Publish ``value`` as the folder's current version.

    Each publish adds a new pointer file under ``folder/CURRENT/``, named so
    that names sort by time; it is written under a hidden temporary name and
    renamed into place, so a reader sees a whole pointer or none.  The newest
    pointer wins and no earlier pointer is ever removed.
    """
    fs, base = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    pointers = jvm.org.apache.hadoop.fs.Path(base, POINTER)
    fs.mkdirs(pointers)
    name = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    tmp = jvm.org.apache.hadoop.fs.Path(pointers, f".{name}.tmp")
    final = jvm.org.apache.hadoop.fs.Path(pointers, name)
    out = fs.create(tmp, False)
    out.write(bytearray(value.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise IOError(f"could not publish pointer in {folder}")


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """The newest published value in ``folder``, or None when nothing was published yet."""
    fs, base = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    pointers = jvm.org.apache.hadoop.fs.Path(base, POINTER)
    if not fs.exists(pointers):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(pointers) if not st.getPath().getName().startswith("."))
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(pointers, names[-1]))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    value = reader.readLine()
    reader.close()
    return value


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


# ---------------------------------------------------------------- typed export

def _export_type(type_name: str) -> str | None:
    t = type_name.lower()
    if t in ("double", "float") or t.startswith("decimal"):
        return "decimal(18,3)"
    return None


def _fitting_decimal(name: str) -> Column:
    value, exact = F.col(f"`{name}`"), to_decimal(F.col(f"`{name}`"), 18, 3)
    too_large = finite(value.cast("double")).isNotNull() & exact.isNull()
    return F.when(too_large, F.raise_error(F.concat(F.lit(f"{name} does not fit decimal(18,3): "), value.cast("string")))
                  .cast("decimal(18,3)")).otherwise(exact)


def export_frame(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns cast to their export types: non-integer numbers as decimal(18,3).

    NaN and ±Infinity become NULL, a finite number that does not fit fails the
    table, and decimals round half away from zero, so
    ``win_percentage`` (held at four places) rounds again to three.  JSON
    columns are already text; the position summary's measures map is
    flattened into one column per measure.
    """
    if "measures" in df.columns:
        df = S.flatten_measures(df)
    types = dict(spec.columns)
    cols = []
    for c in df.columns:
        declared = types.get(c, "double" if c in vocab.SUMMARY_COLUMNS else None)
        target = _export_type(declared) if declared else None
        cols.append(_fitting_decimal(c).alias(c) if target else F.col(f"`{c}`"))
    return df.select(*cols)


def export_typed_parquet(tables: dict[str, DataFrame], export_root: str, run_id: str | None = None,
                         max_records_per_file: int = 1_000_000) -> DataFrame:
    """Write each table as zstd Parquet under ``export_root/run_id/table`` and publish the run.

    Tables are written as concurrent jobs; any failure stops the export
    before the pointer moves, so readers keep the previous run.
    Files are capped at ``max_records_per_file`` rows so that verification can
    read them whole.  Returns (table_name,
    row_count, location).
    """
    spark = next(iter(tables.values())).sparkSession
    run_id = run_id or new_run_id()
    root = export_root.rstrip("/")

    def write(name: str, df: DataFrame):
        def task():
            location = f"{root}/{run_id}/{name}"
            export_frame(df, TABLES[name]).write.mode("errorifexists").option("compression", "zstd") \
                .option("maxRecordsPerFile", max_records_per_file).parquet(location)
            return name, spark.read.parquet(location).count(), location
        return task

    rows = run_concurrently([write(n, df) for n, df in tables.items()])
    write_pointer(spark, root, run_id)
    return spark.createDataFrame(rows, "table_name string, row_count bigint, location string")


def current_export(spark: SparkSession, export_root: str) -> str:
    """Folder of the currently published export run."""
    run_id = read_pointer(spark, export_root)
    if run_id is None:
        raise FileNotFoundError(f"no export published under {export_root}")
    return f"{export_root.rstrip('/')}/{run_id}"


# ---------------------------------------------------------------- publishing to the object store

#: Bytes of a file that a copy holds at once.
COPY_BYTES = 8 << 20


def _copy_files(store_root: str):
    """A task that copies files to the store piece by piece and digests them on the way."""
    root = store_root.rstrip("/")

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_storage(root)
        for batch in batches:
            digests = []
            for source, key, size in zip(*(batch[c].to_pylist() for c in ("path", "object_key", "size_bytes")), strict=True):
                origin, path = open_storage(source)
                target, digest = f"{base}/{key}", hashlib.sha256()
                if isinstance(store, LocalFileSystem):  # object stores have no folders
                    store.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with origin.open_input_stream(path) as data, store.open_output_stream(target) as out:
                    while piece := data.read(COPY_BYTES):
                        digest.update(piece)
                        out.write(piece)
                if (stored := store.get_file_info(target).size) != size:
                    raise IOError(f"{target} has {stored} bytes instead of {size}")
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], [*batch.schema.names, "sha256"])

    return copy


def _file_row_counts(spark: SparkSession, run_dir: str, names: list[str]) -> DataFrame:
    parts = []
    for name in names:
        df = spark.read.parquet(f"{run_dir}/{name}")
        parts.append(df.select(F.col("_metadata.file_path").alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def publish_with_manifest(spark: SparkSession, run_dir: str, tables: list[str], store_root: str, bucket: str,
                          endpoint: str, manifest_root: str, key_prefix: str = "",
                          uploaded_at: datetime | None = None) -> DataFrame:
    """Copy every exported file to the store and record one manifest row per file.

    Tasks get paths only: they copy and digest the files in pieces, so their
    memory does not grow with the files, and check the stored size.  Row
    counts come from each file's own rows.  A table with no exported files is an error.  The new manifest
    replaces earlier rows of the published tables and keeps the others; it is
    written as a new version and published by the pointer last.
    """
    uploaded_at = uploaded_at or datetime.now(timezone.utc).replace(tzinfo=None)
    run_dir = run_dir.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.parquet").load(run_dir)
    rel = F.regexp_extract("path", r"([^/]+/[^/]+\.parquet)$", 1)
    files = files.select("path", "length", rel.alias("rel"),
                         F.split(rel, "/").getItem(0).alias("table_name")).where(F.col("table_name").isin(*tables))
    present = {r["table_name"] for r in files.select("table_name").distinct().collect()}
    missing = [t for t in tables if t not in present]
    if missing:
        raise FileNotFoundError(f"tables without exported files: {missing}")
    files = files.withColumn("object_key", F.concat(F.lit(key_prefix), F.col("rel")))
    stored = files.select("path", "table_name", "object_key", F.col("length").alias("size_bytes")).mapInArrow(
        _copy_files(store_root), "path string, table_name string, object_key string, size_bytes long, sha256 string")
    counts = _file_row_counts(spark, run_dir, tables)
    rows = stored.join(counts, "path", "left").select(
        "table_name", "object_key", F.lit(bucket).alias("bucket"), F.lit(endpoint).alias("endpoint"), "sha256",
        F.lit(None).cast("string").alias("etag"), "size_bytes", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(uploaded_at).cast("timestamp").alias("uploaded_at"))
    rows = cut_lineage(rows)  # copies once, before a manifest names the objects
    previous = read_manifest(spark, manifest_root)
    if previous is not None:
        rows = previous.join(rows.select("bucket", "table_name").distinct(), ["bucket", "table_name"], "left_anti").unionByName(rows)
    version = new_run_id()
    rows.write.mode("errorifexists").parquet(f"{manifest_root.rstrip('/')}/{version}")
    write_pointer(spark, manifest_root, version)
    return read_manifest(spark, manifest_root)


def read_manifest(spark: SparkSession, manifest_root: str) -> DataFrame | None:
    """The current manifest version, or None before the first publish."""
    version = read_pointer(spark, manifest_root)
    if version is None:
        return None
    return spark.read.schema(MANIFEST.ddl()).parquet(f"{manifest_root.rstrip('/')}/{version}")


def read_published_table(spark: SparkSession, manifest: DataFrame, table: str, store_root: str) -> DataFrame:
    """Read a table only from the objects its current manifest rows name."""
    keys = [r["object_key"] for r in manifest.where(F.col("table_name") == table).select("object_key").collect()]
    if not keys:
        raise FileNotFoundError(f"no manifest rows for {table}")
    root = store_root.rstrip("/")
    return spark.read.parquet(*[f"{root}/{k}" for k in keys])


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether both frames hold the same rows, each as often; columns are compared by position."""
    counted = left.withColumn("_n", F.lit(1)).union(right.withColumn("_n", F.lit(-1)))
    sums = counted.groupBy(*[F.col(f"`{c}`") for c in left.columns]).agg(F.sum("_n").alias("_n"))
    return sums.where(F.col("_n") != 0).isEmpty()


# ---------------------------------------------------------------- manifest log: current entries, verification, cleanup

MANIFEST_COLUMNS = ["entry_id", "object_key", "endpoint", "sha256", "etag", "size_bytes", "row_count", "uploaded_at"]


def current_manifest(manifest_log: DataFrame) -> DataFrame:
    """The last recorded entry per (bucket, table): it replaces all earlier ones, nulls included."""
    entry = F.struct(*[F.col(c) for c in MANIFEST_COLUMNS])
    cur = manifest_log.groupBy("bucket", "table_name").agg(
        F.max_by(entry, F.col("entry_id")).alias("e"), F.count(F.lit(1)).alias("versions"))
    return cur.select("bucket", "table_name", *[F.col(f"e.{c}").alias(c) for c in MANIFEST_COLUMNS], "versions")


def object_digests(stored_objects: DataFrame) -> DataFrame:
    """Length, SHA-256 and leading magic of each stored object, computed where the bytes are."""
    return stored_objects.select(
        "object_uri", "bucket", "object_key",
        F.length("content").cast("bigint").alias("content_size"),
        F.sha2("content", 256).alias("actual_sha256"),
        (F.substring("content", 1, 4) == F.lit(bytearray(b"PAR1"))).alias("has_magic"),
    )


def verify_artifacts(manifest_log: DataFrame, stored_objects: DataFrame, expected_tables: list[str] | None = None) -> DataFrame:
    """First failing check per (bucket, table): no_manifest, unreadable, size_mismatch, bad_magic, digest_mismatch, ok."""
    expected = vocab.LOAD_TABLES if expected_tables is None else expected_tables
    cur = current_manifest(manifest_log)
    buckets = manifest_log.select("bucket").distinct()
    wanted = buckets.select("bucket", F.explode(F.array(*[F.lit(t) for t in expected]) if expected
                                                else F.array().cast("array<string>")).alias("table_name"))
    names = wanted.unionByName(cur.select("bucket", "table_name")).distinct()
    entries = names.join(cur, ["bucket", "table_name"], "left")
    objs = object_digests(stored_objects).select("bucket", "object_key", "content_size", "actual_sha256", "has_magic")
    checked = entries.join(objs, ["bucket", "object_key"], "left")
    status = (
        F.when(F.col("entry_id").isNull(), F.lit("no_manifest"))
        .when(F.col("content_size").isNull(), F.lit("unreadable"))
        .when(F.col("content_size") != F.col("size_bytes"), F.lit("size_mismatch"))
        .when(~F.col("has_magic"), F.lit("bad_magic"))
        .when(F.lower("sha256") != F.col("actual_sha256"), F.lit("digest_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return checked.select("bucket", "table_name", "object_key", status.alias("status"),
                          F.col("sha256").alias("expected_sha256"), "actual_sha256")


def verify_objects(manifest: DataFrame, stored_objects: DataFrame) -> DataFrame:
    """The same checks per manifest row (one per published file): unreadable, size, magic, digest."""
    objs = object_digests(stored_objects).select("bucket", "object_key", "content_size", "actual_sha256", "has_magic")
    checked = manifest.join(objs, ["bucket", "object_key"], "left")
    status = (
        F.when(F.col("content_size").isNull(), F.lit("unreadable"))
        .when(F.col("content_size") != F.col("size_bytes"), F.lit("size_mismatch"))
        .when(~F.col("has_magic"), F.lit("bad_magic"))
        .when(F.lower("sha256") != F.col("actual_sha256"), F.lit("digest_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return checked.select("bucket", "table_name", "object_key", status.alias("status"),
                          F.col("sha256").alias("expected_sha256"), "actual_sha256")


def store_listing(spark: SparkSession, store_root: str, bucket: str) -> DataFrame:
    """Objects under a store folder as (object_uri, bucket, object_key, content), read on the executors."""
    root = store_root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    key = F.regexp_extract("path", r"^(?:file:)?/*" + root.lstrip("/").replace(".", r"\.") + r"/(.*)$", 1)
    return files.select(F.col("path").alias("object_uri"), F.lit(bucket).alias("bucket"), key.alias("object_key"), "content")


def raise_on_failed(verification: DataFrame) -> None:
    """Exit with failure when any artifact check is not ok."""
    bad = verification.where(F.col("status") != "ok").limit(5).collect()
    if bad:
        raise RuntimeError(f"artifact verification failed: {[(r['bucket'], r['table_name'], r['status']) for r in bad]}")


def artifact_totals(manifest_log: DataFrame, stored_objects: DataFrame, verification: DataFrame | None = None) -> DataFrame:
    """Files, bytes and rows of the current manifest per bucket, with verification passes and failures."""
    cur = current_manifest(manifest_log)
    verification = verify_artifacts(manifest_log, stored_objects) if verification is None else verification
    totals = cur.groupBy("bucket").agg(F.count(F.lit(1)).alias("files"),
                                       F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
                                       F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_rows"))
    checks = verification.groupBy("bucket").agg(F.count_if(F.col("status") == "ok").alias("passed"),
                                                F.count_if(F.col("status") != "ok").alias("failed"))
    buckets = manifest_log.select("bucket").distinct()
    out = buckets.join(totals, "bucket", "left").join(checks, "bucket", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("bucket", *[F.coalesce(F.col(c), zero).alias(c) for c in ["files", "total_bytes", "total_rows", "passed", "failed"]])


def unreferenced_objects(manifest_log: DataFrame, stored_objects: DataFrame) -> DataFrame:
    """Stored objects no current entry names: temporary leftovers, superseded snapshots or unlisted."""
    cur = current_manifest(manifest_log).select("bucket", "object_key")
    loose = stored_objects.select("object_uri", "bucket", "object_key", F.length("content").cast("bigint").alias("size")) \
        .join(cur, ["bucket", "object_key"], "left_anti")
    named = manifest_log.select("bucket", "object_key").distinct().withColumn("_named", F.lit(True))
    loose = loose.join(named, ["bucket", "object_key"], "left")
    kind = (F.when(F.col("object_key").startswith("tmp/"), F.lit("temporary"))
            .when(F.col("_named").isNotNull(), F.lit("superseded")).otherwise(F.lit("unlisted")))
    return loose.select("object_uri", "bucket", "object_key", kind.alias("kind"), "size")


# ---------------------------------------------------------------- replication

def replicate_tables(tables: dict[str, DataFrame], jdbc_url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Overwrite each target table with the source rows, then count them back.

    Load tables are sent with their declared export types (decimals, NaN and
    Infinity as NULL, the measures map as columns), since relational targets
    have neither map types nor non-finite numbers.  Each table is written to a
    staging table first; only when that write succeeded is the target
    replaced, so a failing write leaves the target table unchanged.
    """
    props = dict(properties or {})
    spark = next(iter(tables.values())).sparkSession
    def replicate(name: str, df: DataFrame):
        def task():
            if name in TABLES:
                df2 = export_frame(df, TABLES[name])
            else:
                df2 = df
            df2 = df2.select(*[F.col(f"`{c}`").alias(c.replace("/", "_per_")) for c in df2.columns])
            staging = f"{name}_staging"
            df2.write.jdbc(jdbc_url, staging, mode="overwrite", properties=props)
            spark.read.jdbc(jdbc_url, staging, properties=props).write.jdbc(jdbc_url, name, mode="overwrite", properties=props)
            return name, df2.count(), spark.read.jdbc(jdbc_url, name, properties=props).count()
        return task

    rows = run_concurrently([replicate(n, df) for n, df in tables.items()], max_workers=4)
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, target_rows bigint")


def stamp_audit_columns(df: DataFrame, spec: TableSpec, run_ts: datetime) -> DataFrame:
    """Fill the table's audit columns with one run time."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return df.select("*", *[ts.alias(c) for c in spec.audit_columns if c not in df.columns])


# ---------------------------------------------------------------- reference SQL (DuckDB) over the raw tables

_CURRENT_ENTRIES_SQL = """
SELECT bucket, table_name, entry_id, object_key, endpoint, sha256, etag, size_bytes, row_count, uploaded_at, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket, table_name ORDER BY entry_id DESC) AS rn,
         count(*) OVER (PARTITION BY bucket, table_name) AS versions
  FROM manifest_log) ranked
WHERE rn = 1
"""

CURRENT_MANIFEST_SQL = _CURRENT_ENTRIES_SQL.strip()

_EXPECTED_NAMES = ", ".join(f"('{t}')" for t in vocab.LOAD_TABLES)

VERIFY_ARTIFACTS_SQL = f"""
WITH cur AS ({_CURRENT_ENTRIES_SQL}),
names AS (
  SELECT b.bucket, t.table_name
  FROM (SELECT DISTINCT bucket FROM manifest_log) b, (VALUES {_EXPECTED_NAMES}) t(table_name)
  UNION
  SELECT bucket, table_name FROM cur)
SELECT n.bucket, n.table_name, c.object_key,
  CASE WHEN c.entry_id IS NULL THEN 'no_manifest'
       WHEN o.object_key IS NULL THEN 'unreadable'
       WHEN octet_length(o.content) <> c.size_bytes THEN 'size_mismatch'
       WHEN left(hex(o.content), 8) <> '50415231' THEN 'bad_magic'
       WHEN lower(c.sha256) <> sha256(o.content) THEN 'digest_mismatch'
       ELSE 'ok' END AS status,
  c.sha256 AS expected_sha256,
  CASE WHEN o.object_key IS NOT NULL THEN sha256(o.content) END AS actual_sha256
FROM names n
LEFT JOIN cur c ON c.bucket = n.bucket AND c.table_name = n.table_name
LEFT JOIN stored_objects o ON o.bucket = c.bucket AND o.object_key = c.object_key
""".strip()

ARTIFACT_TOTALS_SQL = f"""
WITH cur AS ({_CURRENT_ENTRIES_SQL}),
ver AS ({VERIFY_ARTIFACTS_SQL}),
totals AS (SELECT bucket, count(*) AS files, sum(size_bytes) AS total_bytes, sum(row_count) AS total_rows
           FROM cur GROUP BY bucket),
checks AS (SELECT bucket, count(*) FILTER (WHERE status = 'ok') AS passed,
                  count(*) FILTER (WHERE status <> 'ok') AS failed FROM ver GROUP BY bucket)
SELECT b.bucket, coalesce(t.files, 0) AS files, coalesce(t.total_bytes, 0) AS total_bytes,
       coalesce(t.total_rows, 0) AS total_rows, coalesce(c.passed, 0) AS passed, coalesce(c.failed, 0) AS failed
FROM (SELECT DISTINCT bucket FROM manifest_log) b
LEFT JOIN totals t ON t.bucket = b.bucket
LEFT JOIN checks c ON c.bucket = b.bucket
""".strip()

UNREFERENCED_OBJECTS_SQL = f"""
WITH cur AS ({_CURRENT_ENTRIES_SQL})
SELECT o.object_uri, o.bucket, o.object_key,
  CASE WHEN starts_with(o.object_key, 'tmp/') THEN 'temporary'
       WHEN EXISTS (SELECT 1 FROM manifest_log m WHERE m.bucket = o.bucket AND m.object_key = o.object_key) THEN 'superseded'
       ELSE 'unlisted' END AS kind,
  octet_length(o.content) AS size
FROM stored_objects o
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.bucket = o.bucket AND c.object_key = o.object_key)
""".strip()
