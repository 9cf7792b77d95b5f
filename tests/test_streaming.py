"""Streaming jobs: final results equal the batch rules, across restarts and new files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

import sequential_model as M
from statlake.plans.model import LoadTables
from statlake.streaming import current_state as ST


def _latest_expected(data_dir: str) -> dict:
    out = {}
    for r in M.rows(data_dir, "player_feed"):
        if r["id_espn"] is None:
            continue
        cur = out.get(r["id_espn"])
        count = (cur[3] if cur else 0) + 1
        if cur is None or (r["pulled_at"], r["record_id"]) > (cur[1], cur[0]):
            cur = (r["record_id"], r["pulled_at"], r["feed"], count)
        out[r["id_espn"]] = (cur[0], cur[1], cur[2], count)
    return {k: (v[0], v[2], v[3]) for k, v in out.items()}


def test_latest_player_docs_matches_batch_rule(spark, sf001):
    root = tempfile.mkdtemp(prefix="latest-")
    got = {r["id_espn"]: (r["record_id"], r["feed"], r["versions"])
           for r in ST.stream_latest_player_docs(spark, sf001, root).collect()}
    assert got == _latest_expected(sf001)


def test_latest_player_docs_restart_with_new_file(spark, sf001):
    """Stop after the first file, restart from the checkpoint when a second arrives: same answer as one run."""
    src = tempfile.mkdtemp(prefix="feed-split-")
    os.mkdir(os.path.join(src, "player_feed.parquet"))
    table = pq.read_table(f"{sf001}/player_feed.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "player_feed.parquet", "part-0001.parquet"))
    root = tempfile.mkdtemp(prefix="latest-restart-")
    ST.stream_latest_player_docs(spark, src, root)
    pq.write_table(table.slice(half), os.path.join(src, "player_feed.parquet", "part-0002.parquet"))
    again = {r["id_espn"]: (r["record_id"], r["feed"], r["versions"])
             for r in ST.stream_latest_player_docs(spark, src, root).collect()}
    assert again == _latest_expected(sf001)


def test_roster_snapshots_keep_newest_doc(spark, sf001):
    root = tempfile.mkdtemp(prefix="rosters-")
    got = ST.stream_roster_snapshots(spark, sf001, root).collect()
    newest, with_players = {}, {(r["league_id"], r["season_id"], r["team_id"]) for r in got}
    for doc_id, d, r in M.docs(sf001, "roster_feed", "roster_doc_id"):
        if not isinstance(d, dict) or not all(M.is_int(d.get(k)) for k in ("team_id", "league_id", "season_id")):
            continue
        key = (d["league_id"], d["season_id"], d["team_id"])
        if key not in newest or (r["pulled_at"], doc_id) > (newest[key][0], newest[key][1]):
            newest[key] = (r["pulled_at"], doc_id)
    assert {(r["league_id"], r["season_id"], r["team_id"]): r["roster_doc_id"] for r in got} == \
        {k: v[1] for k, v in newest.items() if k in with_players}
    assert got and with_players
    assert len({(r["league_id"], r["season_id"], r["team_id"], r["player_id"]) for r in got}) == len(got)


def test_stat_upserts_equal_batch_tables_and_replay_is_harmless(spark, sf001):
    root = tempfile.mkdtemp(prefix="stats-")
    t = LoadTables.from_dir(spark, sf001)
    state = ST.stream_stat_upserts(spark, sf001, root)
    rows = ST.stat_upsert_rows(state, t.players).collect()
    got = {(r["stat_table"], r["player_id"], r["season_id"], r["stat_period"]): r["source_record_id"] for r in rows}
    expected = {("batting",) + k: v[0] for k, v in M.stats(sf001, "batting").items()}
    expected.update({("pitching",) + k: v[0] for k, v in M.stats(sf001, "pitching").items()})
    assert got == expected
    # Merging the same feed again (a replayed batch) changes nothing.
    table = ST.BucketedTable(spark, f"{root}/table", ST.STAT_STATE_SCHEMA, ["player_id"])
    before = sorted(tuple(r) for r in table.read().collect())
    replay = spark.read.parquet(f"{sf001}/player_feed.parquet")
    from statlake.operators.dedup import keep_last
    from statlake.plans import players as P
    from pyspark.sql import functions as F
    again = P.period_rows(replay).select(
        F.when(F.col("player_type") == "batter", F.lit("batting")).otherwise(F.lit("pitching")).alias("stat_table"),
        "player_id", "season_id", "stat_period", F.col("record_id").alias("source_record_id"), "period_text")
    merged = keep_last(table.read().unionByName(again), ST.STAT_KEY, ["source_record_id"])
    assert sorted(tuple(r) for r in merged.collect()) == before


def test_stat_rows_are_merged_without_parsing_again(spark, sf0001, tmp_path, monkeypatch):
    plans = []
    merge = ST.BucketedTable.merge

    def noted(table, keys, combine):
        plans.append(keys._jdf.queryExecution().executedPlan().toString())
        merge(table, keys, combine)

    monkeypatch.setattr(ST.BucketedTable, "merge", noted)
    assert ST.stream_stat_upserts(spark, sf0001, str(tmp_path)).count() > 0
    assert plans and not any("from_json" in plan for plan in plans)


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    table = ST.BucketedTable(spark, str(tmp_path), "id bigint, n int", ["id"])

    def put(rows):
        new = spark.createDataFrame(rows, table.schema)
        table.merge(new, lambda current: current.join(new, "id", "left_anti").unionByName(new))

    put([(i, 0) for i in range(500)])
    before = table.folders()
    put([(7, 1), (500, 1)])
    after = table.folders()
    assert before.keys() == after.keys() and 1 <= sum(after[b] != before[b] for b in after) <= 2
    assert dict(table.read().collect()) == {i: int(i in (7, 500)) for i in range(501)}
    put([])
    assert table.folders() == after
    table.merge(table.read(), lambda current: current.limit(0))
    assert table.folders() == {} and table.read().count() == 0
