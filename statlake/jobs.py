"""Runnable jobs: one function per load table, report, check and publishing step.

Every job takes a session and the folder holding the feed tables
(``player_feed.parquet``, ``league_feed.parquet`` ...) plus keyword
parameters, and returns a DataFrame.  Jobs that write (exports, publishing,
replication) write below a fresh folder in the session's shared checkpoint
folder unless told where.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import analysis as A
from .plans import cleaning as C
from .plans import increments as I
from .plans import keys as K
from .plans import league as L
from .plans import players as P
from .plans import publish as W
from .plans import quality as Q
from .plans import reports as R
from .plans import vocab
from .plans.model import Feeds, LoadTables
from .session import configure, run_concurrently, work_folder
from .sources.feeds import read_feed
from .spec import TABLES
from .streaming import current_state as ST

LOG = logging.getLogger("statlake")

DEFAULT_BUCKET = "statlake-exports"
DEFAULT_ENDPOINT = "file://local-store"


# Record payloads that a job's tables read.
PERIODS, PROJECTIONS, VALUATIONS = ("player_type", "periods"), ("player_type", "projections"), ("valuations",)


def _tables(spark: SparkSession, data_dir: str, season_id: int = vocab.DEFAULT_SEASON,
            reads: tuple[str, ...] = P.PAYLOADS) -> LoadTables:
    return LoadTables.from_dir(spark, data_dir, season_id, reads)


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_feed(spark, data_dir, name)


# ---------------------------------------------------------------- load tables

def build_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir, reads=()).players


def build_batting_stats(spark: SparkSession, data_dir: str, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    return _tables(spark, data_dir, season_id, reads=PERIODS).batting


def build_pitching_stats(spark: SparkSession, data_dir: str, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    return _tables(spark, data_dir, season_id, reads=PERIODS).pitching


def build_projections(spark: SparkSession, data_dir: str, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    return _tables(spark, data_dir, season_id, reads=PROJECTIONS).projections


def build_valuations(spark: SparkSession, data_dir: str, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    return _tables(spark, data_dir, season_id, reads=VALUATIONS).valuations


def build_valuation_details(spark: SparkSession, data_dir: str, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    return _tables(spark, data_dir, season_id, reads=VALUATIONS).valuation_details


def build_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).leagues


def build_scoring_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).scoring_categories


def build_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).teams


def build_roster_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir, reads=()).roster_slots


def build_fantasy_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir, reads=()).assignments


def build_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).matchups


def build_matchup_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).matchup_categories


def build_position_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).position_summary


# ---------------------------------------------------------------- player records

def classify_player_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.classify_player_types(_tables(spark, data_dir, reads=("player_type",)).records)


def resolve_two_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.resolve_two_key_conflicts(_tables(spark, data_dir, reads=()).records)


def check_constraints(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    violations = P.check_constraints(_tables(spark, data_dir, reads=()).records)
    if fail_fast:
        P.raise_on_violations(violations, "player records")
    return violations


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, reads=())
    return P.feed_conflicts(t.records, t.players)


def canonicalize_player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _ = C.canonicalize_player_records(_feed(spark, data_dir, "player_feed"))
    return kept


def canonicalize_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejected = C.canonicalize_player_records(_feed(spark, data_dir, "player_feed"))
    return rejected


def name_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.name_consistency(canonicalize_player_records(spark, data_dir))


def sparse_player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sparse_player_records(canonicalize_player_records(spark, data_dir))


def reject_retired(spark: SparkSession, data_dir: str, target_root: str | None = None) -> DataFrame:
    """Flag retired players; with ``target_root``, also write kept and rejected players apart."""
    players = _tables(spark, data_dir, reads=()).players
    if target_root:
        kept, rejected = C.split_retired(players)
        run_concurrently([lambda: kept.write.mode("errorifexists").parquet(f"{target_root.rstrip('/')}/kept"),
                          lambda: rejected.write.mode("errorifexists").parquet(f"{target_root.rstrip('/')}/rejected")])
    return C.reject_retired(players)


def merge_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, reads=())
    return C.merge_enrichment(t.players, read_feed(spark, data_dir, "enrichment_feed"))


def player_age(spark: SparkSession, data_dir: str, as_of: str = "2026-04-01") -> DataFrame:
    return R.player_age(_tables(spark, data_dir, reads=()).players, as_of)


def projection_field_values(spark: SparkSession, data_dir: str, path: str = "$.value") -> DataFrame:
    return R.projection_field_values(_tables(spark, data_dir, reads=PROJECTIONS).projections, path)


# ---------------------------------------------------------------- reports

def top_hitters(spark: SparkSession, data_dir: str, stat_period: str = R.CURRENT) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS)
    return R.top_hitters(t.batting, t.players, stat_period)


def top_pitchers(spark: SparkSession, data_dir: str, stat_period: str = R.CURRENT) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS)
    return R.top_pitchers(t.pitching, t.players, stat_period)


def top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_teams(_tables(spark, data_dir).teams)


def hitters_over_threshold(spark: SparkSession, data_dir: str, stat_period: str = R.CURRENT,
                           threshold: float = 30, limit: int | None = None) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS)
    return R.hitters_over_threshold(t.batting, t.players, stat_period, threshold, limit)


def top_home_run_hitters_nested(spark: SparkSession, data_dir: str, stat_period: str = R.CURRENT,
                                threshold: float = 30) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS)
    return R.top_home_run_hitters_nested(t.batting, t.players, stat_period, threshold)


def league_standings(spark: SparkSession, data_dir: str, league_id: int | None = None,
                     season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """One league's standings; without a league id, the league with the smallest id."""
    t = _tables(spark, data_dir)
    if league_id is None:
        first = t.leagues.agg(F.min("league_id")).first()[0]
        league_id = -1 if first is None else int(first)
    return R.league_standings(t.teams, league_id, season_id)


def players_by_pro_team(spark: SparkSession, data_dir: str, pro_team: str | None = None,
                        stat_period: str = R.CURRENT) -> DataFrame:
    """Ten players of one professional team; without a team, the alphabetically first one."""
    t = _tables(spark, data_dir, reads=PERIODS + VALUATIONS)
    if pro_team is None:
        pro_team = t.players.where(F.col("pro_team").isNotNull()).agg(F.min("pro_team")).first()[0] or ""
    return R.players_by_pro_team(t.players, t.batting, t.pitching, t.valuations, pro_team, stat_period)


def player_current_stats(spark: SparkSession, data_dir: str, stat_period: str = R.CURRENT) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS + VALUATIONS)
    return R.player_current_stats(t.players, t.batting, t.valuations, stat_period)


def player_profile(spark: SparkSession, data_dir: str, stat_period: str = R.CURRENT) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS + VALUATIONS)
    return R.player_profile(t.players, t.batting, t.pitching, t.valuations, t.assignments, t.teams, stat_period)


def team_roster_view(spark: SparkSession, data_dir: str, stat_period: str = R.CURRENT) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS)
    return R.team_roster_view(t.teams, t.roster_slots, t.players, t.batting, t.pitching, stat_period)


def stat_leaders(spark: SparkSession, data_dir: str, stat_period: str = R.CURRENT, n: int = 10) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS)
    return R.stat_leaders(t.batting, t.pitching, stat_period, n)


def positional_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.positional_rankings(_tables(spark, data_dir, reads=VALUATIONS).valuations)


def team_category_totals(spark: SparkSession, data_dir: str, stat_period: str = R.CURRENT) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS)
    return R.team_category_totals(t.teams, t.roster_slots, t.batting, t.pitching, stat_period)


def position_averages(spark: SparkSession, data_dir: str, stat_period: str = R.CURRENT) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS)
    return R.position_averages(t.players, t.batting, t.pitching, stat_period)


def stat_quantiles_by_position(spark: SparkSession, data_dir: str, stat_period: str = R.CURRENT) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS)
    return R.stat_quantiles_by_position(t.players, t.batting, t.pitching, stat_period)


def fantasy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS)
    return R.fantasy_points(t.batting, t.pitching)


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.head_to_head_records(_tables(spark, data_dir).matchups)


def all_play_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return A.all_play_standings(t.matchup_categories, t.matchups, t.scoring_categories)


def free_agents(spark: SparkSession, data_dir: str, valuation_type: str = "current",
                season_id: int = vocab.DEFAULT_SEASON, n: int = 10) -> DataFrame:
    t = _tables(spark, data_dir, season_id, reads=VALUATIONS)
    return A.free_agents(t.leagues, t.valuations, t.assignments, t.players, valuation_type, season_id, n)


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.player_history(_feed(spark, data_dir, "player_feed"))


def roster_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.roster_moves(_feed(spark, data_dir, "roster_feed"))


def projection_accuracy(spark: SparkSession, data_dir: str, actual_period: str = R.CURRENT) -> DataFrame:
    t = _tables(spark, data_dir, reads=PERIODS + PROJECTIONS)
    return A.projection_accuracy(t.batting, t.pitching, t.projections, actual_period)


def explain_dollar_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, reads=VALUATIONS)
    return A.explain_dollar_values(t.valuation_details, t.valuations, t.feeds.summary_csv_lines)


def match_unpaired_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.match_unpaired_ids(read_feed(spark, data_dir, "enrichment_feed"), _tables(spark, data_dir, reads=()).players)


# ---------------------------------------------------------------- checks

def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.load_rejects(_tables(spark, data_dir, reads=VALUATIONS))


def detect_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds.read(spark, data_dir)
    configure(spark)
    return L.detect_key_drift(f.league_feed, f.schedule_feed, f.roster_feed)


def check_schema(spark: SparkSession, data_dir: str, targets: dict[str, list[str]] | None = None) -> DataFrame:
    return Q.check_schema(_tables(spark, data_dir).feeds, targets)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.find_orphans(_tables(spark, data_dir).prepare())


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_counts(_tables(spark, data_dir, reads=PERIODS))


def check_coverage(spark: SparkSession, data_dir: str, column: str = "valuation_type",
                   expected: list[str] | None = None) -> DataFrame:
    t = _tables(spark, data_dir, reads=VALUATIONS)
    return Q.check_coverage(t.valuations, column, vocab.SCENARIOS if expected is None else expected)


def check_load_constraints(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Count the rows that break each declared constraint of the load tables; they stay in their tables.

    The violating rows are listed apart, with their keys, in a fresh folder or ``quarantine_root``.
    """
    t, path = _tables(spark, data_dir).prepare(), quarantine_root or work_folder(spark, "constraint-violations")
    Q.constraint_violations({name: t.table(name) for name in vocab.LOAD_TABLES}).write.parquet(path)
    return Q.constraint_counts(spark.read.parquet(path))


def deletion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.deletion_impact(_tables(spark, data_dir).prepare())


def cascade_delete(spark: SparkSession, data_dir: str, deleted_players: DataFrame | None = None,
                   deleted_leagues: DataFrame | None = None, deleted_teams: DataFrame | None = None,
                   deleted_valuations: DataFrame | None = None) -> DataFrame:
    return K.cascade_delete(_tables(spark, data_dir).prepare(), deleted_players, deleted_leagues,
                            deleted_teams, deleted_valuations)[1]


def table_row_counts(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Rows per load table; logs the total and, with ``fail``, raises when every table is empty."""
    counts = Q.table_row_counts(_tables(spark, data_dir).prepare().all()).persist()  # also read for the verdict
    ok, total = Q.load_verdict(counts)
    LOG.info("load tables hold %d rows in total", total)
    if fail and not ok:
        raise RuntimeError("every load table is empty")
    return counts


def smoke_check(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    failures = Q.smoke_check(_tables(spark, data_dir).prepare())
    if fail and not failures.isEmpty():
        raise RuntimeError("smoke check failed")
    return failures


# ---------------------------------------------------------------- manifest and object store

def current_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.current_manifest(_feed(spark, data_dir, "manifest_log"))


def verify_artifacts(spark: SparkSession, data_dir: str, expected_tables: list[str] | None = None,
                     fail: bool = False) -> DataFrame:
    result = W.verify_artifacts(_feed(spark, data_dir, "manifest_log"), read_feed(spark, data_dir, "stored_objects"),
                                expected_tables)
    if fail:
        W.raise_on_failed(result)
    return result


def artifact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.artifact_totals(_feed(spark, data_dir, "manifest_log"), read_feed(spark, data_dir, "stored_objects"))


def unreferenced_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.unreferenced_objects(_feed(spark, data_dir, "manifest_log"), read_feed(spark, data_dir, "stored_objects"))


# ---------------------------------------------------------------- load, export, publish, replicate

def load_local(spark: SparkSession, data_dir: str, season_id: int = vocab.DEFAULT_SEASON,
               target_root: str | None = None) -> DataFrame:
    """Full refresh: check feeds and schemas, build and write all fourteen tables as one run.

    See :func:`load_feeds`.  Returns offered and kept rows per table.
    """
    return load_feeds(spark, _tables(spark, data_dir, season_id), (target_root or work_folder(spark, "load")).rstrip("/"))


def load_feeds(spark: SparkSession, t: LoadTables, root: str) -> DataFrame:
    """Write the load tables of given feeds as one run below ``root``.

    A loader column missing from its table stops the load before any table is
    built.  Tables are written with ``created_at``/``updated_at`` stamped with one
    run time into a fresh run folder, as concurrent jobs.  Next to them the run
    holds ``key_drift`` (feed keys the loader does not know) and ``rejects``
    (what was dropped as invalid, with reasons).  The run is published by its
    pointer only after everything was written.
    """
    Q.raise_on_fatal_schema(Q.check_schema(t.feeds))
    run_id = W.new_run_id()
    drift_path = f"{root}/{run_id}/key_drift"
    L.detect_key_drift(t.feeds.league_feed, t.feeds.schedule_feed, t.feeds.roster_feed).write.parquet(drift_path)
    unknown = spark.read.parquet(drift_path).count()
    if unknown:
        LOG.warning("%d feed files hold unknown keys, listed in %s", unknown, drift_path)
    t.prepare()
    run_ts = datetime.now(timezone.utc).replace(tzinfo=None)

    def write(name: str):
        def task():
            location = f"{root}/{run_id}/{name}"
            W.stamp_audit_columns(t.table(name), TABLES[name], run_ts).write.mode("errorifexists").parquet(location)
            return spark.read.parquet(location).count()
        return task

    *kept, offered, _ = run_concurrently([
        *[write(n) for n in vocab.LOAD_TABLES],
        lambda: {r["table_name"]: r["offered_rows"] for r in t.offered().collect()},  # one row per table
        lambda: Q.load_rejects(t).write.parquet(f"{root}/{run_id}/rejects")])
    W.write_pointer(spark, root, run_id)
    rows = [(n, offered[n], k) for n, k in zip(vocab.LOAD_TABLES, kept)]
    return spark.createDataFrame(rows, "table_name string, offered_rows bigint, kept_rows bigint")


def load_raw_files(spark: SparkSession, files_root: str, season_id: int = vocab.DEFAULT_SEASON,
                   target_root: str | None = None) -> DataFrame:
    """Load a folder of raw JSON and CSV files into the load tables, as :func:`load_feeds` does.

    See :meth:`Feeds.read_files` for the folder's layout.  Returns the rows of each table.
    """
    configure(spark)
    loaded = load_feeds(spark, LoadTables(Feeds.read_files(spark, files_root), season_id),
                        (target_root or work_folder(spark, "load")).rstrip("/"))
    return loaded.select("table_name", "kept_rows")


def load_increment(spark: SparkSession, feeds: Feeds, target_root: str, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """Take in what is new in the feeds and bring the load tables below ``target_root`` up to date.

    Each run writes its tables, its state and the last arrival numbers into a
    fresh folder and publishes them together by the pointer, so a run that was
    stopped is simply repeated, and one repeated on the same rows changes nothing.
    Returns the rows of each table.
    """
    configure(spark)
    root, run_id = target_root.rstrip("/"), W.new_run_id()
    before = W.read_pointer(spark, root)
    state, last = {}, {}
    if before:
        names = ["players", *I.FIRST_WINS, *I.LAST_WINS]
        state = {name: spark.read.parquet(f"{root}/{before}/state/{name}") for name in names}
        last = {r["feed"]: r["last"] for r in spark.read.parquet(f"{root}/{before}/state/arrivals").collect()}  # a row per feed
    new = I.new_rows(feeds, last, state)
    merged = I.merged_state(state, LoadTables(new, season_id))

    def write(df: DataFrame, folder: str):
        def task():
            df.write.mode("errorifexists").parquet(f"{root}/{run_id}/{folder}")
            return spark.read.parquet(f"{root}/{run_id}/{folder}")
        return task

    stored = run_concurrently([write(df, f"state/{name}") for name, df in merged.items()])
    tables = I.tables_of(dict(zip(merged, stored, strict=True)))
    arrivals = spark.createDataFrame(list(I.last_arrivals(new, last).items()), "feed string, last bigint")
    run_ts = datetime.now(timezone.utc).replace(tzinfo=None)
    *written, _ = run_concurrently([
        *[write(W.stamp_audit_columns(tables[n], TABLES[n], run_ts), n) for n in vocab.LOAD_TABLES],
        write(arrivals, "state/arrivals")])
    W.write_pointer(spark, root, run_id)
    rows = [(n, df.count()) for n, df in zip(vocab.LOAD_TABLES, written, strict=True)]
    return spark.createDataFrame(rows, "table_name string, kept_rows bigint")


def export_typed_parquet(spark: SparkSession, data_dir: str, export_root: str | None = None) -> DataFrame:
    t = _tables(spark, data_dir).prepare()
    return W.export_typed_parquet(t.all(), export_root or work_folder(spark, "export"))


def _publish(spark: SparkSession, t: LoadTables, base: str, bucket: str, endpoint: str, key_prefix: str):
    t.prepare()
    exported = W.export_typed_parquet(t.all(), f"{base}/export")
    run_dir = W.current_export(spark, f"{base}/export")
    manifest = W.publish_with_manifest(spark, run_dir, vocab.LOAD_TABLES, f"{base}/store/{bucket}", bucket, endpoint,
                                       f"{base}/manifest", key_prefix)
    return exported, manifest


def publish_with_manifest(spark: SparkSession, data_dir: str, bucket: str = DEFAULT_BUCKET,
                          endpoint: str = DEFAULT_ENDPOINT, key_prefix: str = "", base: str | None = None) -> DataFrame:
    base = base or work_folder(spark, "publish")
    _, manifest = _publish(spark, _tables(spark, data_dir), base, bucket, endpoint, key_prefix)
    return manifest


def export_and_publish(spark: SparkSession, data_dir: str, bucket: str = DEFAULT_BUCKET,
                       endpoint: str = DEFAULT_ENDPOINT, key_prefix: str = "", base: str | None = None) -> DataFrame:
    base = base or work_folder(spark, "export-publish")
    exported, manifest = _publish(spark, _tables(spark, data_dir), base, bucket, endpoint, key_prefix)
    per_table = manifest.groupBy("table_name").agg(F.count(F.lit(1)).alias("files"),
                                                   F.sum("row_count").alias("published_rows"))
    return exported.select("table_name", F.col("row_count").alias("exported_rows")).join(per_table, "table_name", "left") \
        .select("table_name", "exported_rows", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                F.coalesce("published_rows", F.lit(0)).cast("bigint").alias("published_rows"))


def read_published_table(spark: SparkSession, data_dir: str, tables: list[str] | None = None,
                         bucket: str = DEFAULT_BUCKET, base: str | None = None) -> DataFrame:
    """Publish the load tables, read each back only through the manifest and compare."""
    base = base or work_folder(spark, "read-back")
    t = _tables(spark, data_dir).store()
    _, manifest = _publish(spark, t, base, bucket, DEFAULT_ENDPOINT, "")
    manifest = manifest.cache()
    names = tables or vocab.LOAD_TABLES

    def check(name: str):
        def task():
            published = W.read_published_table(spark, manifest, name, f"{base}/store/{bucket}")
            expected = W.export_frame(t.table(name), TABLES[name])
            published = published.select(*[F.col(f"`{c}`") for c in expected.columns])
            return name, published.count(), W.same_rows(published, expected)
        return task

    rows = run_concurrently([check(n) for n in names])
    return spark.createDataFrame(rows, "table_name string, row_count bigint, matches boolean")


def derby_url(spark: SparkSession) -> str:
    """An embedded database in a fresh folder: seen only by this process."""
    folder = work_folder(spark, "replica")
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return f"jdbc:derby:{folder}/db;create=true"


def replicate_tables(spark: SparkSession, data_dir: str, jdbc_url: str | None = None) -> DataFrame:
    """Replace the remote tables (manifest included) with the load tables and current manifest."""
    t = _tables(spark, data_dir).prepare()
    tables = dict(t.all())
    tables["parquet_artifacts"] = W.current_manifest(read_feed(spark, data_dir, "manifest_log"))
    return W.replicate_tables(tables, jdbc_url or derby_url(spark))


def load_and_sync(spark: SparkSession, data_dir: str, bucket: str = DEFAULT_BUCKET, jdbc_url: str | None = None,
                  base: str | None = None) -> DataFrame:
    """Load, export, publish with a manifest, verify, replicate; the first failure stops the chain."""
    base = base or work_folder(spark, "sync")
    loaded = load_local(spark, data_dir, target_root=f"{base}/load")
    t = _tables(spark, data_dir)
    exported, manifest = _publish(spark, t, base, bucket, DEFAULT_ENDPOINT, "")
    listing = W.store_listing(spark, f"{base}/store/{bucket}", bucket)
    per_file = W.verify_objects(manifest, listing)
    verified = per_file.groupBy("table_name").agg(F.bool_and(F.col("status") == "ok").alias("verified"))
    if not verified.where(~F.col("verified")).isEmpty():
        raise RuntimeError("published objects failed verification")
    tables = dict(t.all())
    tables["parquet_artifacts"] = manifest
    replicated = W.replicate_tables(tables, jdbc_url or derby_url(spark))
    published = manifest.groupBy("table_name").agg(F.sum("row_count").alias("published_rows"))
    return loaded.select("table_name", F.col("kept_rows").alias("loaded_rows")) \
        .join(exported.select("table_name", F.col("row_count").alias("exported_rows")), "table_name") \
        .join(published, "table_name", "left").join(verified, "table_name", "left") \
        .join(replicated.select("table_name", F.col("target_rows").alias("replicated_rows")), "table_name", "left") \
        .select("table_name", "loaded_rows", "exported_rows",
                F.coalesce("published_rows", F.lit(0)).cast("bigint").alias("published_rows"),
                F.coalesce("verified", F.lit(False)).alias("verified"), "replicated_rows")


# ---------------------------------------------------------------- streaming

def stream_latest_player_docs(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    configure(spark)
    return ST.stream_latest_player_docs(spark, data_dir, state_root or work_folder(spark, "latest-players"))


def stream_roster_snapshots(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    configure(spark)
    return ST.stream_roster_snapshots(spark, data_dir, state_root or work_folder(spark, "roster-snapshots"))


def stream_stat_upserts(spark: SparkSession, data_dir: str, state_root: str | None = None,
                        season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """Stream the stat tables, then keep the rows of players the players table holds."""
    configure(spark)
    state = ST.stream_stat_upserts(spark, data_dir, state_root or work_folder(spark, "stat-upserts"), season_id)
    return ST.stat_upsert_rows(state, _tables(spark, data_dir, season_id, reads=()).players)
