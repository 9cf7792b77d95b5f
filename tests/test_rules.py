"""Edge cases of the load rules, on small invented documents.

All names, ids and values below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from statlake.functions.numbers import parse_iso_timestamp, to_decimal
from statlake.operators.dedup import assign_dense_ids, keep_first, keep_last, number_within_groups, resolve_two_keys
from statlake.plans import league as L
from statlake.plans import players as P
from statlake.plans import reports as R
from statlake.plans import summary as S

FEED_SCHEMA = "record_id bigint, id_espn bigint, feed string, file_name string, file_pos int, pulled_at timestamp, doc string"


def player_feed(spark, docs, feed="hitters"):
    rows = []
    for i, d in enumerate(docs):
        text = d if isinstance(d, str) else json.dumps(d)
        ident = d.get("id_espn") if isinstance(d, dict) and isinstance(d.get("id_espn"), int) else None
        rows.append((i, ident, feed if not isinstance(d, dict) else d.pop("_feed", feed) if "_feed" in d else feed,
                     "f.json", i, datetime(2026, 4, 1), text))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def doc_feed(spark, id_col, docs):
    return spark.createDataFrame([(i, "x.json", datetime(2026, 4, 1), json.dumps(d)) for i, d in enumerate(docs)],
                                 f"{id_col} bigint, file_name string, pulled_at timestamp, doc string")


def test_two_keys_rejected_rows_block_nobody(spark):
    df = spark.createDataFrame([(1, 1, 10), (2, 2, 10), (3, 2, 20), (4, 3, None), (5, 4, None)], "o long, a long, b long")
    got = sorted(tuple(r) for r in resolve_two_keys(df, "o", "a", "b").collect())
    assert got == [(1, 1, 10), (3, 2, 20), (4, 3, None), (5, 4, None)]


def test_two_keys_long_chain_and_partitioning(spark):
    # (1,10) (1,11) (2,11) (2,12) (3,12) ... alternating rejections along one chain.
    rows, o = [], 0
    for i in range(12):
        rows += [(o, i, 10 + i), (o + 1, i, 11 + i)]
        o += 2
    expected = []
    seen_a, seen_b = set(), set()
    for r in rows:
        if r[1] in seen_a or r[2] in seen_b:
            continue
        expected.append(r)
        seen_a.add(r[1])
        seen_b.add(r[2])
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, "o long, a long, b long").repartition(parts)
        assert sorted(tuple(r) for r in resolve_two_keys(df, "o", "a", "b").collect()) == expected


def test_keep_first_last_and_null_keys(spark):
    df = spark.createDataFrame([(1, "k", "a"), (2, "k", None), (3, None, "x"), (4, None, "y")], "o long, k string, v string")
    assert sorted((r["o"], r["v"]) for r in keep_first(df, ["k"], ["o"]).collect()) == [(1, "a"), (3, "x"), (4, "y")]
    # The latest row replaces every column, NULLs included.
    assert [(r["o"], r["v"]) for r in keep_last(df, ["k"], ["o"]).where("k = 'k'").collect()] == [(2, None)]


def test_dense_ids_and_group_numbering(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("o"), (F.col("id") % 3).alias("g"))
    ids = assign_dense_ids(df, ["o"], "id", partitions=5).collect()
    assert sorted((r["o"], r["id"]) for r in ids) == [(o, o + 1) for o in range(1000)]
    ranks = number_within_groups(df, ["g"], ["o"], "rank", partitions=4).collect()
    for g in range(3):
        got = sorted((r["o"], r["rank"]) for r in ranks if r["g"] == g)
        assert [rank for _, rank in got] == list(range(1, len(got) + 1))


def test_decimal_rounding_half_away_from_zero(spark):
    vals = [4.5675, -0.0005, 71.2345, 71.23449, -8.0015, 1e-9, float("inf"), float("-inf"), float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(to_decimal(F.col("v"), 18, 3)).collect()]
    assert got == [Decimal("4.568"), Decimal("-0.001"), Decimal("71.235"), Decimal("71.234"), Decimal("-8.002"),
                   Decimal("0.000"), None, None, None]
    # Held at four places first, then three: 0.312461 -> 0.3125 -> 0.313.
    twice = spark.createDataFrame([(0.312461,)], "v double").select(to_decimal(to_decimal(F.col("v"), 5, 4), 18, 3)).first()[0]
    assert twice == Decimal("0.313")


def test_iso_timestamps(spark):
    df = spark.createDataFrame([("2026-03-15T20:28:09+02:00",), ("2026-03-15T20:28:09.961000Z",), ("2026",),
                                ("not-a-date",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    assert got == [datetime(2026, 3, 15, 18, 28, 9), datetime(2026, 3, 15, 20, 28, 9, 961000), None, None, None, None]


def test_players_aliases_classification_and_periods(spark):
    docs = [
        {"id_espn": 1, "name": "Ana Bel", "stats": {"espn": {"current_season": {"SO": 0, "K": 9, "HR": 3}, "projections": {}}}},
        {"id_espn": 2, "name": "Cid Dor", "stats": {"espn": {"current_season": {"SO": None, "K": 9, "AB": 1}}}},
        {"id_espn": 3, "name": "Eva Fen", "stats": {"espn": {"current_season": {"AVG": None, "IP": 5}}}},
        {"id_espn": 4, "name": "Gus Hal", "stats": {"espn": {"current_season": {"HR": None}}}},
        {"id_espn": 5, "name": "Ida Jon", "player_type": "Hitter", "stats": {"espn": {"last_3_games": {"HR": 1}}}},
    ]
    feed = player_feed(spark, docs)
    types = {r["id_espn"]: r["player_type"] for r in P.classify_player_types(feed).collect()}
    assert types == {1: "pitcher", 2: "batter", 3: "batter", 4: "pitcher", 5: "batter"}
    bat = {r["player_id"]: r.asDict() for r in P.build_stats(feed, "batting").collect()}
    pit = {r["player_id"]: r.asDict() for r in P.build_stats(feed, "pitching").collect()}
    assert bat[2]["SO"] == 9.0 and bat[2]["stat_period"] == "espn_current"
    assert set(pit) == {1, 4} and pit[1]["K"] == 9.0 and pit[4]["HR"] is None
    assert 5 not in bat  # unlisted period gives no row


def test_batting_alias_zero_counts(spark):
    feed = player_feed(spark, [{"id_espn": 7, "name": "Kai Lo", "player_type": "batter",
                                "stats": {"espn": {"current_season": {"SO": 0, "K": 9}}}}])
    row = P.build_stats(feed, "batting").first()
    assert row["SO"] == 0.0


def test_stats_last_arrival_wins_nulls_included(spark):
    docs = [{"id_espn": 8, "name": "Mo", "player_type": "batter", "stats": {"espn": {"current_season": {"HR": 10, "R": 1}}}},
            {"id_espn": 8, "name": "Mo", "player_type": "batter", "stats": {"espn": {"current_season": {"HR": None, "RBI": 2}}}}]
    row = P.build_stats(player_feed(spark, docs), "batting").first()
    assert row["HR"] is None and row["R"] is None and row["RBI"] == 2.0


def test_duplicate_valuation_details_attach_to_survivor(spark):
    docs = [{"id_espn": 9, "name": "Ned", "valuations": {"preseason": {"primary_position": "C", "z_scores": {"R": 1}}}},
            {"id_espn": 9, "name": "Ned", "valuations": {"preseason": {"primary_position": "C", "z_scores": {"R": 2, "HR": 3},
                                                                       "dollar_values": {"HR": 4.5, "SB": 1}},
                                                         "current": {}, "odd": "text"}}]
    feed = player_feed(spark, docs)
    vals = P.build_valuations(feed).collect()
    assert [(r["id"], r["valuation_type"]) for r in vals] == [(1, "preseason")]
    details = {r["stat_category"]: (r["z_score"], r["dollar_value"]) for r in P.build_valuation_details(feed).collect()}
    assert details == {"R": (1.0, None), "HR": (3.0, 4.5)}


def test_players_constraints_and_jersey(spark):
    docs = [{"id_espn": 10, "name": "Ok", "jersey": ""}, {"id_espn": 11, "name": "Ok2", "jersey": "07"},
            {"id_espn": 12, "name": "Bad", "jersey": "7a"}, {"id_espn": "13", "name": "Str id"}, {"name": "No id"},
            {"id_espn": 14}, {"id_espn": 15, "name": "x" * 256, "weight": 10000.04}, "[1, 2]",
            {"id_espn": 16, "name": "Nan weight", "weight": float("nan")}]
    feed = player_feed(spark, docs)
    bad = {r["record_id"]: r["violations"] for r in P.check_constraints(feed).collect()}
    assert bad == {2: ["jersey:not_integer"], 3: ["id_espn:required"], 4: ["id_espn:required"], 5: ["name:required"],
                   6: ["name:too_long", "weight:out_of_range"], 7: ["id_espn:required", "name:required"]}
    players = {r["id_espn"]: r["jersey"] for r in P.build_players(feed).collect()}
    assert players == {10: None, 11: 7, 16: None}


def test_teams_defaults_only_for_absent_keys(spark):
    leagues = doc_feed(spark, "league_doc_id", [{"league_id": 1, "season_id": 2026}])
    rosters = doc_feed(spark, "roster_doc_id", [
        {"team_id": 1, "league_id": 1, "season_id": 2026, "record": {"percentage": 0.565476}},
        {"team_id": 2, "league_id": 1, "season_id": 2026, "record": {"wins": None}, "transactions": None},
        {"team_id": 3, "league_id": 99, "season_id": 2026},
    ])
    teams = {r["team_id"]: r.asDict() for r in L.build_teams(rosters, L.build_leagues(leagues)).collect()}
    assert set(teams) == {1, 2}
    assert teams[1]["wins"] == 0 and teams[1]["win_percentage"] == Decimal("0.5655")
    assert teams[2]["wins"] is None and teams[2]["losses"] == 0 and teams[2]["budget_remaining"] is None


def test_roster_entries_objects_lists_and_defaults(spark):
    rosters = doc_feed(spark, "roster_doc_id", [{
        "team_id": 1, "league_id": 1, "season_id": 2026,
        "c": {"player_id": 100, "acquisition_date": "2026-03-15T20:28:09+02:00"},
        "outfield": {"player_id": 101, "lineup_slot": "OF"},
        "bench": [{"player_id": 102, "acquisition_date": "not-a-date"}, None, {}],
        "sp": [], "rp": {}, "injured_list": [{"player_id": 103, "lineup_slot": None}],
    }])
    rows = {r["player_id"]: r.asDict() for r in L.slot_candidates(rosters).collect()}
    assert set(rows) == {100, 101, 102}
    assert rows[100]["lineup_slot"] == "C" and rows[100]["acquisition_date"] == datetime(2026, 3, 15, 18, 28, 9)
    assert rows[101]["lineup_slot"] == "OF" and rows[102]["acquisition_date"] is None


def test_matchup_categories_bye_and_unplayed(spark):
    sched = doc_feed(spark, "schedule_doc_id", [{"league_id": 1, "season_id": 2026, "matchups": [
        {"matchup_id": 1, "period_id": 1, "team1_id": 5, "team2_id": 6,
         "team1_categories": [{"category": "R", "value": 1}, {"category": "HR"}], "team2_categories": [{"category": "R"}]},
        {"matchup_id": 2, "period_id": 1, "team1_id": 7, "is_bye_week": True},
        {"matchup_id": 3, "period_id": 2, "team1_id": 5, "team2_id": 7},
        {"matchup_id": 4, "period_id": 2, "team1_id": 5, "team2_id": 7, "team1_categories": None},
    ]}])
    cats = sorted((r["matchup_id"], r["team_id"], r["category"]) for r in L.build_matchup_categories(sched).collect())
    assert cats == [(1, 5, "HR"), (1, 5, "R"), (1, 6, "R"), (2, 7, "BYE")]
    m = {r["matchup_id"]: r for r in L.build_matchups(sched).collect()}
    assert m[1]["is_playoff"] is False and m[1]["team1_gs_value"] is None


def test_position_summary_binds_by_header(spark):
    lines = [(0, "preseason", "a.csv", 0, 'role,"position",total_budget,notes,budget_K/9'),
             (1, "preseason", "a.csv", 1, 'HITTER, SS,12.5,hi,'),
             (2, "preseason", "a.csv", 2, 'PITCHER,SP, inf,,2e-3'),
             (3, "preseason", "a.csv", 3, ''),
             (4, "archive", "b.csv", 0, 'position,role'),
             (5, "archive", "b.csv", 1, 'C,HITTER')]
    df = spark.createDataFrame(lines, "line_id bigint, scenario string, file_name string, line_no int, line string")
    rows = {r["position"]: r for r in S.build_position_summary(df).collect()}
    assert set(rows) == {" SS", "SP"}
    assert rows[" SS"]["total_budget"] == 12.5 and rows[" SS"]["measures"]["budget_K/9"] is None
    assert rows["SP"]["total_budget"] == float("inf") and rows["SP"]["measures"]["budget_K/9"] == 0.002
    assert rows["SP"]["rostered_count"] is None and len(rows["SP"]["measures"]) == 48


def test_reports_use_the_stored_period_label(spark):
    docs = [{"id_espn": 20 + i, "name": f"P{i}", "player_type": "batter",
             "stats": {"espn": {"current_season": {"HR": float(i), "AVG": 0.2995}}}} for i in range(7)]
    docs.append({"id_espn": 40, "name": "Nan", "player_type": "batter", "stats": {"espn": {"current_season": {"HR": float("nan")}}}})
    feed = player_feed(spark, docs)
    players, bat = P.build_players(feed), P.build_stats(feed, "batting")
    top = R.top_hitters(bat, players).collect()
    assert [r["player_id"] for r in top] == [26, 25, 24, 23, 22] and top[0]["AVG"] == Decimal("0.300")
    assert R.top_hitters(bat, players, stat_period="current_season").count() == 0
    over = [r["player_id"] for r in R.hitters_over_threshold(bat, players, threshold=4).collect()]
    assert over == [26, 25]


def test_player_age_leap_day(spark):
    df = spark.createDataFrame([(1, datetime(2000, 2, 29).date()), (2, datetime(2000, 4, 1).date()), (3, None)],
                               "id_espn bigint, date_of_birth date")
    got = {r["id_espn"]: r["age"] for r in R.player_age(df, "2001-02-28").collect()}
    assert got == {1: 0, 2: 0, 3: None}
    got = {r["id_espn"]: r["age"] for r in R.player_age(df, "2001-03-01").collect()}
    assert got[1] == 1


@pytest.mark.parametrize("text,expected", [("null", False), ("false", False), ("0", False), ("0.0", False), ('""', False),
                                           ("{}", False), ("[]", False), ('"0"', True), ("1", True), ('{"a":1}', True)])
def test_json_truthiness(spark, text, expected):
    from statlake.functions.json import truthy_json
    assert spark.createDataFrame([(text,)], "t string").select(truthy_json(F.col("t"))).first()[0] is expected
