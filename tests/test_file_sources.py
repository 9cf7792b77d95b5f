"""Raw file readers: JSON array files, one-document files and CSV scenario folders (invented contents)."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from statlake.plans import league as L
from statlake.plans import players as P
from statlake.plans import summary as S
from statlake.sources.files import read_json_array_files, read_json_documents, read_scenario_csv_lines


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_player_arrays_keep_feed_then_file_order(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    # Made-up players; 2 is in both feeds with different names.
    _write(f"{root}/hitters.json", json.dumps([{"id_espn": 1, "name": "Al"}, {"id_espn": 2, "name": "Bo Hit"}]))
    _write(f"{root}/pitchers.json", '[{"id_espn": 2, "name": "Bo Pitch", "stats": {"espn": {"current_season": {"ERA": Infinity}}}}]')
    feed = read_json_array_files(spark, [("hitters", f"{root}/hitters.json"), ("pitchers", f"{root}/pitchers.json"),
                                         ("extra", f"{root}/missing-*.json")])
    rows = [(r["record_id"], r["feed"], r["id_espn"]) for r in feed.orderBy("record_id").collect()]
    assert rows == [(1, "hitters", 1), (2, "hitters", 2), (3, "pitchers", 2)]
    names = {r["id_espn"]: r["name"] for r in P.build_players(feed).collect()}
    assert names == {1: "Al", 2: "Bo Hit"}
    era = P.build_stats(feed, "pitching").first()["ERA"]
    assert era == float("inf")


def test_documents_and_missing_paths(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    _write(f"{root}/league_7_summary.json", json.dumps({"league_id": 7, "season_id": 2026}))
    _write(f"{root}/team_1_roster.json", json.dumps({"team_id": 1, "league_id": 7, "season_id": 2026, "c": {"player_id": 5}}))
    _write(f"{root}/team_17_roster.json", json.dumps({"team_id": 17, "league_id": 7, "season_id": 2026}))
    leagues = read_json_documents(spark, f"{root}/league_*_summary.json", "league_doc_id")
    rosters = read_json_documents(spark, f"{root}/team_*_roster.json", "roster_doc_id")
    assert [r["file_name"] for r in rosters.orderBy("roster_doc_id").collect()] == ["team_17_roster.json", "team_1_roster.json"]
    teams = L.build_teams(rosters, L.build_leagues(leagues))
    assert sorted(r["team_id"] for r in teams.collect()) == [1, 17]
    assert read_json_documents(spark, f"{root}/nothing_*.json", "schedule_doc_id").count() == 0


def test_scenario_folders(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    _write(f"{root}/preseason/position_summary.csv", "position,role,total_budget\nC,HITTER,1.5\nSP,PITCHER,\n")
    _write(f"{root}/ros/position_summary.csv", "role,position\nHITTER,1B\n")
    lines = read_scenario_csv_lines(spark, root, ["preseason", "updated", "ros", "synthetic", "current"])
    rows = {(r["valuation_type"], r["position"]): r["total_budget"] for r in S.build_position_summary(lines).collect()}
    assert rows == {("preseason", "C"): 1.5, ("preseason", "SP"): None, ("ros", "1B"): None}


def test_quoted_cells_may_hold_line_feeds_and_commas(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    _write(f"{root}/ros/summary.csv", 'position,role,"no\ntes",total_budget\r\n'
           'C,"HIT\nTER","a ""b"", c",2.5\r\n\r\n"1B",,"",3\nSP,PITCHER,,')
    rows = {r["position"]: (r["role"], r["total_budget"]) for r in
            S.build_position_summary(read_scenario_csv_lines(spark, root, ["ros"])).collect()}
    assert rows == {"C": ("HIT\nTER", 2.5), "1B": (None, 3.0), "SP": ("PITCHER", None)}
    line = spark.createDataFrame([('a,"b,""c""",,"\n",d',)], "line string")
    cells = line.select(S.csv_cells(F.col("line"))).first()[0]
    assert cells == ["a", 'b,"c"', "", "\n", "d"]


def test_scan_table_reads_back_a_replica(spark, sf0001):
    from statlake.jobs import derby_url
    from statlake.plans import publish as W
    from statlake.plans.model import LoadTables
    from statlake.sources.feeds import scan_table

    url = derby_url(spark)
    t = LoadTables.from_dir(spark, sf0001)
    counts = {r["table_name"]: r["target_rows"] for r in W.replicate_tables({"teams": t.teams}, url).collect()}
    back = scan_table(spark, "teams", url, partition_column="team_id", lower_bound=0, upper_bound=100, num_partitions=3)
    assert back.count() == counts["teams"] == t.teams.count()
