"""Readers for the raw feed tables and the object store listing.

Each feed is a Parquet data set named after the feed inside one data
folder.  Reads are plain ``spark.read.parquet`` so filters and column
selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_NAMES = ["player_feed", "league_feed", "roster_feed", "schedule_feed", "summary_csv_lines",
              "manifest_log", "stored_objects", "enrichment_feed"]


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table from ``data_dir``."""
    return spark.read.parquet(feed_path(data_dir, name))


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has cores.

    A feed stored as one large file arrives as a single partition, which
    would leave all JSON parsing to one task.  Such input is hash-partitioned
    across the default parallelism; input that already has enough partitions
    (the normal case for large data) is left as it is, with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)


def scan_table(spark: SparkSession, name: str, jdbc_url: str | None = None, partition_column: str | None = None,
               lower_bound: int = 0, upper_bound: int = 0, num_partitions: int = 1,
               properties: dict[str, str] | None = None) -> DataFrame:
    """A whole table with its declared types: from the catalog, or over JDBC.

    Over JDBC, a numeric ``partition_column`` with bounds splits the read
    into ``num_partitions`` parallel range queries.  An unknown table raises.
    """
    if jdbc_url is None:
        return spark.table(name)
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(jdbc_url, name, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(jdbc_url, name, properties=props)
