"""Readers for raw feed files: JSON array files, one-document JSON files and CSV scenario folders.

Each reader returns the same shape as the corresponding feed table, so the
load plans work on either.  JSON arrays of any size are shared among tasks;
files of one document, and CSV files, are read whole.  Arrival order is kept as
(file order, position in file), and a path that matches nothing gives a typed
empty frame instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import assign_dense_ids
from .json_arrays import read_json_elements

PLAYER_FEED = ("record_id bigint, id_espn bigint, feed string, file_name string, file_pos int, "
               "pulled_at timestamp, doc string")
DOC_FEED = "{id} bigint, file_name string, pulled_at timestamp, doc string"
CSV_LINES = "line_id bigint, scenario string, file_name string, line_no int, line string"


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _exists(spark: SparkSession, path: str) -> bool:
    p = _hadoop_path(spark, path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(p)
    return statuses is not None and len(statuses) > 0


def _whole_files(spark: SparkSession, path: str) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("pulled_at"), "value")


def read_json_array_files(spark: SparkSession, feeds: Sequence[tuple[str, str]]) -> DataFrame:
    """Player records from files that hold one JSON array or one record per line, as a player feed.

    ``feeds`` lists (feed name, path or glob) in arrival order, such as
    hitters before pitchers.  Records arrive by feed, then file path, then
    position in the file; ``record_id`` numbers them 1, 2, 3 ... in that
    order.  A missing path contributes nothing.
    """
    parts = []
    for rank, (feed, path) in enumerate(feeds):
        if _exists(spark, path):
            parts.append(read_json_elements(spark, path).select(
                F.lit(rank).alias("_rank"), F.lit(feed).alias("feed"), "file_path", "file_name",
                F.col("modified").alias("pulled_at"), F.col("position").alias("file_pos"), "doc"))
    if not parts:
        return spark.createDataFrame([], PLAYER_FEED)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    numbered = assign_dense_ids(rows, ["_rank", "file_path", "file_pos"], "record_id")
    ident = F.from_json("doc", "struct<id_espn:bigint>")["id_espn"]
    return numbered.select("record_id", ident.alias("id_espn"), "feed", "file_name",
                           F.col("file_pos").cast("int").alias("file_pos"), "pulled_at", "doc")


def read_json_documents(spark: SparkSession, path: str, id_col: str) -> DataFrame:
    """One JSON document per file (league summaries, rosters, schedules) as a document feed.

    Documents arrive in file-path order; ``id_col`` numbers them from 1.
    """
    files = _whole_files(spark, path)
    if files is None:
        return spark.createDataFrame([], DOC_FEED.format(id=id_col))
    numbered = assign_dense_ids(files, ["file_path"], id_col)
    return numbered.select(id_col, "file_name", "pulled_at", F.col("value").alias("doc"))


# A CSV record up to its line feed; quoted cells may hold line feeds, and a quote left open ends with the file.
_CSV_RECORD = r'((?:[^"\n]++|"[^"]*+(?:"|\z))*+)(?:\n|\z)'


def read_scenario_csv_lines(spark: SparkSession, root: str, scenarios: Sequence[str]) -> DataFrame:
    """Lines of all CSV files below ``root`` that lie in a folder named after a scenario.

    A file is named by its path below ``root``; its line 0 is the header.  A line
    feed inside quotes belongs to its cell.  The result has the shape the
    position-summary reader takes.
    """
    if not _exists(spark, root):
        return spark.createDataFrame([], CSV_LINES)
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(root, wholetext=True)
    base = _hadoop_path(spark, root).toUri().getPath().rstrip("/")
    path = F.try_url_decode(F.replace(F.regexp_replace("_metadata.file_path", "^[a-zA-Z0-9]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    files = files.select(F.substring(path, len(base) + 2, 1 << 20).alias("file_name"), "value")
    files = files.withColumn("scenario", F.regexp_extract("file_name", "([^/]+)/[^/]+$", 1)).where(F.col("scenario").isin(*scenarios))
    lines = F.regexp_extract_all(F.regexp_replace("value", "\r\n", "\n"), F.lit(_CSV_RECORD), 1)
    rows = files.select("scenario", "file_name", F.posexplode(lines).alias("line_no", "line"))
    numbered = assign_dense_ids(rows, ["file_name", "line_no"], "line_id")
    return numbered.select("line_id", "scenario", "file_name", F.col("line_no").cast("int").alias("line_no"), "line")
