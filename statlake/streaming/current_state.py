"""Structured Streaming jobs that keep current-state tables from the feeds.

Feeds are read as file streams (new Parquet files in a folder are new data).
Each job merges every micro-batch into a current-state table with
``foreachBatch``.  A merge is idempotent (the same batch merged twice gives
the same table) and rewrites only the hash buckets that the batch touches, the
pointer to them moves last, and the query's checkpoint holds its progress and state, so a stopped
job restarts where it left off with the same final result.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import text_fields
from ..operators.dedup import keep_first, keep_last
from ..plans import league as L
from ..plans import players as P
from ..plans import publish as W
from ..plans import vocab
from ..session import cut_lineage
from ..sources.feeds import feed_path


#: New files that one batch takes in.
FILES_PER_BATCH = 1000


#: Parts of a current-state table.  A batch rewrites only those that hold its keys.
BUCKETS = 64


class BucketedTable:
    """A table in hash buckets of immutable files; a pointer names the folder of every bucket."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: list[str]):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.bucket = F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in key]), F.lit(BUCKETS)).cast("int").alias("bucket")

    def folders(self) -> dict[int, str]:
        """The folder of every bucket that has rows."""
        value = W.read_pointer(self.spark, self.root)
        return {int(b): folder for b, folder in json.loads(value).items()} if value else {}

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        paths = [f"{self.root}/{folder}/bucket={b}" for b, folder in self.folders().items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, keys: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the buckets of ``keys`` by what ``combine`` makes of their present rows."""
        touched = {r["bucket"] for r in keys.select(self.bucket).distinct().collect()}  # BUCKETS numbers at most
        if not touched:
            return
        version = uuid.uuid4().hex
        rows = combine(self.read(touched)).select("*", self.bucket).hint("rebalance", F.col("bucket"))
        rows.write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.root}/{version}")
        written = self.spark.read.schema(f"{self.schema}, bucket int").parquet(f"{self.root}/{version}")
        kept = {b: folder for b, folder in self.folders().items() if b not in touched}
        kept |= {r["bucket"]: version for r in written.select("bucket").distinct().collect()}
        W.write_pointer(self.spark, self.root, json.dumps(kept))


def feed_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A feed read as a stream from its own path: one Parquet file, or a folder where parts arrive."""
    path = feed_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    either = f"{path[:-1]}[{path[-1]}]"  # a pattern may match a file or a folder, a plain path must be a folder
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(either)


def _run(stream: DataFrame, merge: Callable[[DataFrame, int], None], checkpoint: str, mode: str) -> None:
    query = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(merge).trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- newest document per player

LATEST_SCHEMA = "id_espn bigint, record_id bigint, pulled_at timestamp, feed string, versions bigint"


def stream_latest_player_docs(spark: SparkSession, data_dir: str, state_root: str) -> DataFrame:
    """Keep the newest pulled record per player: greatest pulled_at, then greatest record_id.

    The streaming aggregation keeps one winner and a count per player in its
    state store; each batch emits only the players it changed, and those rows
    replace theirs in the current-player table.  A record that arrives late
    with an older ``pulled_at`` never replaces a newer one.
    """
    table = BucketedTable(spark, f"{state_root}/table", LATEST_SCHEMA, ["id_espn"])
    stream = feed_stream(spark, data_dir, "player_feed").where(F.col("id_espn").isNotNull())
    agg = stream.groupBy("id_espn").agg(
        F.max_by(F.struct("record_id", "pulled_at", "feed"), F.struct("pulled_at", "record_id")).alias("c"),
        F.count(F.lit(1)).alias("versions"))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        # stored, as it is read several times and its stateful aggregation must run once
        changed = cut_lineage(batch.select("id_espn", "c.record_id", "c.pulled_at", "c.feed", "versions"))
        table.merge(changed, lambda current: current.join(
            changed.select("id_espn"), "id_espn", "left_anti").unionByName(changed))

    _run(agg, merge, f"{state_root}/checkpoint", "update")
    return table.read()


# ---------------------------------------------------------------- newest roster per team

SNAPSHOT_SCHEMA = ("league_id bigint, season_id int, team_id int, player_id bigint, lineup_slot string, "
                   "roster_doc_id bigint, pulled_at timestamp")
TEAM = ["league_id", "season_id", "team_id"]


def stream_roster_snapshots(spark: SparkSession, data_dir: str, state_root: str) -> DataFrame:
    """Keep each team's newest roster document and its slot rows.

    The newest document per team (greatest pulled_at, then greatest
    roster_doc_id) lives in the state store.  When a batch changes a team's
    document, all of that team's slot rows are replaced by the rows read from
    the new document; a late, older pull changes nothing.
    """
    table = BucketedTable(spark, f"{state_root}/table", SNAPSHOT_SCHEMA, TEAM)
    stream = feed_stream(spark, data_dir, "roster_feed")
    keyed = stream.select("roster_doc_id", "file_name", "pulled_at", "doc",
                          F.from_json("doc", "struct<league_id:bigint,season_id:int,team_id:int>").alias("t"))
    keyed = keyed.where(F.col("t.league_id").isNotNull() & F.col("t.season_id").isNotNull() & F.col("t.team_id").isNotNull())
    agg = keyed.groupBy(F.col("t.league_id").alias("league_id"), F.col("t.season_id").alias("season_id"),
                        F.col("t.team_id").alias("team_id")).agg(
        F.max_by(F.struct("roster_doc_id", "file_name", "pulled_at", "doc"), F.struct("pulled_at", "roster_doc_id")).alias("c"))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        batch = cut_lineage(batch)
        docs = batch.select("c.roster_doc_id", "c.file_name", "c.pulled_at", "c.doc")
        slots = L.slot_candidates(docs).join(docs.select("roster_doc_id", "pulled_at"), "roster_doc_id")
        slots = keep_first(slots, ["league_id", "season_id", "team_id", "player_id"], ["field_pos", "entry_pos"],
                           keys_not_null=True)
        fresh = slots.select("league_id", "season_id", "team_id", "player_id", "lineup_slot", "roster_doc_id", "pulled_at")
        table.merge(batch, lambda current: current.join(
            batch.select(*TEAM), TEAM, "left_anti").unionByName(fresh))

    _run(agg, merge, f"{state_root}/checkpoint", "update")
    return table.read()


# ---------------------------------------------------------------- stat tables

STAT_STATE_SCHEMA = ("stat_table string, player_id bigint, season_id int, stat_period string, "
                     "source_record_id bigint, period_text string")
STAT_KEY = ["stat_table", "player_id", "season_id", "stat_period"]


def stream_stat_upserts(spark: SparkSession, data_dir: str, state_root: str,
                        season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """Maintain both stat tables from the player feed stream, latest arrival winning.

    Each batch's records are parsed and stored, their period rows routed to
    batting or pitching, and merged with the table: per key the row of the greatest
    record_id wins, so replaying a batch changes nothing and batch order does
    not matter.  Returns every kept row with its source record and HR.
    """
    table = BucketedTable(spark, f"{state_root}/table", STAT_STATE_SCHEMA, ["player_id"])
    stream = feed_stream(spark, data_dir, "player_feed")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        # stored, as Spark would otherwise parse a record again for each condition on its parsed values
        records = cut_lineage(P.parse_player_feed(batch).select(
            "record_id", F.struct("player.id_espn").alias("player"), "player_type", "periods"))
        rows = P.period_rows(records, season_id).select(
            F.when(F.col("player_type") == "batter", F.lit("batting")).otherwise(F.lit("pitching")).alias("stat_table"),
            "player_id", "season_id", "stat_period", F.col("record_id").alias("source_record_id"), "period_text")
        rows = keep_last(rows, STAT_KEY, ["source_record_id"], keys_not_null=True).persist()
        table.merge(rows, lambda current: keep_last(
            current.unionByName(rows), STAT_KEY, ["source_record_id"], keys_not_null=True))
        rows.unpersist()

    _run(stream, merge, f"{state_root}/checkpoint", "append")
    return table.read()


def stat_upsert_rows(state: DataFrame, players: DataFrame) -> DataFrame:
    """The streamed stat rows of players in the players table, with their HR."""
    kept = state.join(players.select(F.col("id_espn").alias("player_id")), "player_id", "left_semi")
    period = text_fields("period_text", ["HR", "P_HR"])
    hr = F.coalesce(period["HR"], F.when(F.col("stat_table") == "pitching", period["P_HR"]))
    return kept.select(*STAT_KEY, "source_record_id", hr.try_cast("double").alias("hr"))
