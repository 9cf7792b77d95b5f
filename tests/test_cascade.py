"""Cascading deletes follow the declared foreign-key actions."""

from __future__ import annotations

from statlake.plans import keys as K
from statlake.plans.model import LoadTables


def test_deleting_players_and_leagues(spark, sf0001):
    t = LoadTables.from_dir(spark, sf0001)
    some = t.players.orderBy("id_espn").limit(3).select("id_espn")
    ids = {r["id_espn"] for r in some.collect()}
    after, counts = K.cascade_delete(t, deleted_players=some, deleted_leagues=t.leagues.select("league_id"))
    rows = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in counts.collect()}
    assert rows["players"][1] == rows["players"][0] - len(ids)
    for name in ["leagues", "teams", "league_scoring_categories", "matchups", "matchup_categories", "roster_slots",
                 "player_fantasy_assignments"]:
        assert rows[name][1] == 0, name
    assert rows["position_summary"][0] == rows["position_summary"][1]
    for name in ["player_stats_batting", "player_stats_pitching", "player_projections", "player_valuations"]:
        assert after[name].where(after[name]["player_id"].isin(list(ids))).count() == 0, name
    kept_vals = {r["id"] for r in after["player_valuations"].collect()}
    assert {r["valuation_id"] for r in after["player_valuation_details"].collect()} <= kept_vals


def test_default_deletes_only_retired_players(spark, sf0001):
    t = LoadTables.from_dir(spark, sf0001)
    retired = t.players.where("status = 'retired'").count()
    _, counts = K.cascade_delete(t)
    rows = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in counts.collect()}
    assert rows["players"][0] - rows["players"][1] == retired
    assert rows["leagues"][0] == rows["leagues"][1]
