"""Loading in deliveries and from raw files gives the tables of one full load."""

from __future__ import annotations

import json
import logging
import os
from dataclasses import fields

import pytest
from pyspark.sql import functions as F

from statlake import jobs
from statlake.plans import publish as W
from statlake.plans import vocab
from statlake.plans.increments import ARRIVAL
from statlake.plans.model import Feeds, LoadTables


def rows_of(df):
    """Rows as text, without run times and valuation ids."""
    df = df.drop("created_at", "updated_at", "id", "valuation_id")
    return sorted(json.dumps(r.asDict(recursive=True), default=str, sort_keys=True) for r in df.collect())


def parts(feeds: Feeds, cuts: list[float]):
    """The feeds cut at shares of their arrival numbers; all summary files come first."""
    ends = {n: getattr(feeds, n).agg(F.max(c)).first()[0] for n, c in ARRIVAL.items()}
    for low, high in zip([-1.0, *cuts], [*cuts, 1.0], strict=True):
        yield Feeds(**{n: getattr(feeds, n).where(((F.col(c) > low * ends[n]) | F.lit(low < 0)) & (F.col(c) <= high * ends[n]))
                       for n, c in ARRIVAL.items()}, summary_csv_lines=feeds.summary_csv_lines.where(F.lit(low < 0)))


def test_deliveries_end_with_the_tables_of_a_full_load(spark, sf0001, tmp_path):
    root, feeds = str(tmp_path), Feeds.read(spark, sf0001)
    first, second = parts(feeds, [0.35])
    # a run that stopped before it was published leaves no trace
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(W, "write_pointer", lambda *_: (_ for _ in ()).throw(IOError("stopped")))
        with pytest.raises(IOError, match="stopped"):
            jobs.load_increment(spark, first, root)
    assert W.read_pointer(spark, root) is None
    for delivery in (first, second, first):  # the first one comes again
        counts = {r["table_name"]: r["kept_rows"] for r in jobs.load_increment(spark, delivery, root).collect()}
    full, run = LoadTables.from_dir(spark, sf0001), W.read_pointer(spark, root)
    for name in vocab.LOAD_TABLES:
        expected = rows_of(full.table(name))
        assert rows_of(spark.read.parquet(f"{root}/{run}/{name}")) == expected, name
        assert counts[name] == len(expected)


def write(path, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_raw_files_load_and_missing_sources_are_warned_about(spark, tmp_path, caplog):
    root, target = str(tmp_path / "raw files"), str(tmp_path / "tables")
    # Made-up players and summaries; player 2 comes twice, in two files.
    write(f"{root}/players/0.json", '[{"id_espn": 1, "name": "Al"}, {"id_espn": 2, "name": "Bo"}]')
    write(f"{root}/players/1.json", '[{"id_espn": 2, "name": "Late Bo", "stats": {"espn": {"current_season": {"ERA": NaN}}}}]')
    write(f"{root}/leagues/7.json", '{"league_id": 7, "season_id": 2026}')
    write(f"{root}/rosters/1.json", '{"team_id": 3, "league_id": 7, "season_id": 2026, "c": {"player_id": 2}}')
    write(f"{root}/summaries/run+1/ros/summary.csv", "role,position\nHITTER,1B\n")
    write(f"{root}/summaries/run+1/current/summary.csv", "position,role\n1B,HITTER\n")
    write(f"{root}/summaries/run+1/archive/summary.csv", "position,role\nSS,HITTER\n")
    with caplog.at_level(logging.WARNING, "statlake"):
        found = {r["table_name"]: r["kept_rows"] for r in jobs.load_raw_files(spark, root, target_root=target).collect()}
    assert [m for m in caplog.messages if "no source files" in m] == [f"schedule_feed: no source files under {root}"]
    assert {n: k for n, k in found.items() if k} == {
        "players": 2, "player_stats_pitching": 1, "leagues": 1, "teams": 1, "roster_slots": 1,
        "player_fantasy_assignments": 1, "position_summary": 2}
    tables = f"{target}/{W.read_pointer(spark, target)}"
    assert {r["name"] for r in spark.read.parquet(f"{tables}/players").collect()} == {"Al", "Bo"}
    assert {(r["file_name"], r["valuation_type"]) for r in spark.read.parquet(f"{tables}/position_summary").collect()} == {
        ("run+1/ros/summary.csv", "ros"), ("run+1/current/summary.csv", "current")}
    assert {f.name for f in fields(Feeds)} == {*ARRIVAL, "summary_csv_lines"}
