"""Load tables built on Spark against the sequential model, on whole feed tables."""

from __future__ import annotations

import json
import math

import pytest

import sequential_model as M
from conftest import data_dirs
from statlake.plans import vocab
from statlake.plans.model import LoadTables

DIRS = data_dirs()


@pytest.fixture(scope="module", params=DIRS, ids=[d.rsplit("/", 1)[-1] for d in DIRS])
def loaded(request, spark):
    return request.param, LoadTables.from_dir(spark, request.param)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_players(loaded):
    data_dir, t = loaded
    expected = M.players(data_dir)
    got = {r["id_espn"]: r.asDict() for r in t.players.collect()}
    assert set(got) == set(expected)
    for pid, row in expected.items():
        g = got[pid]
        for c in M.TEXT + ["id_xmlbam", "height", "debut_year", "injured", "active", "jersey", "date_of_birth"]:
            assert g[c] == row[c], (pid, c)
        assert _same(g["weight"], row["weight"]), pid
        assert (json.loads(g["eligible_slots"]) if g["eligible_slots"] else None) == row["eligible_slots"]
        assert (json.loads(g["birth_place"]) if g["birth_place"] else None) == row["birth_place"]


def test_check_constraints(loaded):
    data_dir, t = loaded
    from statlake.plans import players as P

    got = {r["record_id"]: r["violations"] for r in P.check_constraints(t.records).collect()}
    expected = {r["record_id"]: M.violations(r["d"]) for r in M.feed(data_dir) if M.violations(r["d"])}
    assert got == expected


def test_two_key_resolution(loaded):
    data_dir, t = loaded
    from statlake.plans import players as P

    keys = [(r["record_id"], r["d"]["id_espn"], r["d"].get("id_xmlbam") if M.is_int(r["d"].get("id_xmlbam")) else None)
            for r in M.loaded_records(data_dir)]
    expected = set(M.two_key(keys))
    got = {(r["record_id"], r["id_espn"], r["id_xmlbam"]) for r in P.resolve_two_key_conflicts(t.records).collect()}
    assert got == expected


def test_classify(loaded):
    data_dir, t = loaded
    from statlake.plans import players as P

    got = {r["record_id"]: r["player_type"] for r in P.classify_player_types(t.records).collect()}
    expected = {r["record_id"]: M.player_type(r["d"]) for r in M.loaded_records(data_dir)}
    assert got == expected


@pytest.mark.parametrize("kind", ["batting", "pitching"])
def test_stats(loaded, kind):
    data_dir, t = loaded
    table = t.batting if kind == "batting" else t.pitching
    stats = vocab.BATTING_STATS if kind == "batting" else vocab.PITCHING_STATS
    aliases = vocab.BATTING_ALIASES if kind == "batting" else vocab.PITCHING_ALIASES
    ints = vocab.BATTING_INTEGER_STATS if kind == "batting" else vocab.PITCHING_INTEGER_STATS
    expected = M.stats(data_dir, kind)
    got = {(r["player_id"], r["season_id"], r["stat_period"]): r.asDict() for r in table.collect()}
    assert set(got) == set(expected)
    for key, (_, period) in expected.items():
        for name in stats:
            value = M.stat_value(period, aliases.get(name, [name]))
            if name in ints:
                value = None if value is None or math.isnan(value) or math.isinf(value) else int(M.half_up(value, 0))
            assert _same(got[key][name], value), (key, name)


def test_projections(loaded):
    data_dir, t = loaded
    expected = M.projections(data_dir)
    got = {(r["player_id"], r["season_id"], r["projection_source"], r["projection_period"], r["player_type"]):
           json.loads(r["projections"]) for r in t.projections.collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert json.dumps(got[k], sort_keys=True) == json.dumps(v, sort_keys=True), k


def test_valuations_and_ids(loaded):
    data_dir, t = loaded
    expected = M.valuations(data_dir)
    got = {(r["player_id"], r["season_id"], r["primary_position"], r["valuation_type"]): r.asDict()
           for r in t.valuations.collect()}
    assert set(got) == set(expected)
    assert sorted(r["id"] for r in got.values()) == list(range(1, len(got) + 1))
    for k, v in expected.items():
        assert got[k]["id"] == v["id"]
        assert got[k]["tier"] == v["tier"]
        assert _same(got[k]["total_z"], v["total_z"]) and _same(got[k]["total_dollars"], v["total_dollars"])


def test_valuation_details(loaded):
    data_dir, t = loaded
    expected = M.valuation_details(data_dir)
    got = {(r["valuation_id"], r["stat_category"]): (r["z_score"], r["dollar_value"]) for r in t.valuation_details.collect()}
    assert set(got) == set(expected)
    for k, (z, d) in expected.items():
        assert _same(got[k][0], z) and _same(got[k][1], d), k


def test_leagues_and_categories(loaded):
    data_dir, t = loaded
    exp = M.leagues(data_dir)
    got = {r["league_id"]: r.asDict() for r in t.leagues.collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k]["league_name"] == v["league_name"]
        assert got[k]["gsl_stat_id"] == v["gsl_stat_id"]
        assert (json.loads(got[k]["roster_settings"]) if got[k]["roster_settings"] else None) == v["roster_settings"]
    cats = {(r["league_id"], r["stat_type"], r["stat_id"]): (r["season_id"], r["name"], r["is_reverse"], r["sort_order"])
            for r in t.scoring_categories.collect()}
    assert cats == M.scoring_categories(data_dir)


def test_teams(loaded):
    data_dir, t = loaded
    exp = M.teams(data_dir)
    got = {(r["league_id"], r["season_id"], r["team_id"]): r.asDict() for r in t.teams.collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        for c in ["team_name", "wins", "losses", "ties", "win_percentage", "budget_spent", "budget_remaining",
                  "acquisitions", "drops", "trades", "waiver_rank"]:
            assert got[k][c] == v[c], (k, c)
        assert (json.loads(got[k]["owners"]) if got[k]["owners"] else None) == v["owners"]


def test_roster_slots_and_assignments(loaded):
    data_dir, t = loaded
    exp = M.roster_slots(data_dir)
    got = {(r["league_id"], r["team_id"], r["player_id"], r["season_id"]): r.asDict() for r in t.roster_slots.collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k]["lineup_slot"] == v["lineup_slot"]
        assert got[k]["acquisition_date"] == v["acquisition_date"], k
        assert got[k]["keeper_value"] == v["keeper_value"]
    asg = {(r["player_id"], r["league_id"], r["season_id"]): (r["team_id"], r["draft_value"]) for r in t.assignments.collect()}
    assert asg == M.assignments(data_dir)


def test_matchups_and_categories(loaded):
    data_dir, t = loaded
    exp = M.matchups(data_dir)
    got = {(r["league_id"], r["season_id"], r["matchup_id"]): r.asDict() for r in t.matchups.collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        for c, val in v.items():
            assert got[k][c] == val, (k, c)
    exp_c = {k: v for k, v in M.matchup_categories(data_dir).items() if k[3] is not None}
    got_c = {(r["league_id"], r["season_id"], r["matchup_id"], r["team_id"], r["category"]): (r["value"], r["result"])
             for r in t.matchup_categories.collect() if r["team_id"] is not None}
    assert got_c == exp_c


def test_offered_rows_count_every_candidate(loaded):
    data_dir, t = loaded
    offered = {r["table_name"]: r["offered_rows"] for r in t.offered().collect()}
    assert set(offered) == set(vocab.LOAD_TABLES)
    for name in vocab.LOAD_TABLES:
        assert t.table(name).count() <= offered[name], name
    teams, players = M.teams(data_dir), M.players(data_dir)
    slots = list(M.slot_candidates(data_dir))
    assert offered["roster_slots"] == len(slots)
    assert offered["player_fantasy_assignments"] == sum(
        (d["league_id"], d["season_id"], d["team_id"]) in teams and e["player_id"] in players for _, d, e, _ in slots)
    assert offered["player_valuations"] == sum(1 for _ in M.valuation_candidates(data_dir))
    assert offered["matchups"] == sum(1 for _ in M.matchup_candidates(data_dir))
