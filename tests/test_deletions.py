"""Deletion from any parent table, and what it would do, against plain Python over the load tables."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import data_dirs
from statlake import jobs
from statlake.plans import keys as K
from statlake.plans import vocab
from statlake.plans.model import LoadTables


def collected(spark, data_dir):
    t = LoadTables.from_dir(spark, data_dir).prepare()
    return t, {name: [r.asDict() for r in t.table(name).collect()] for name in vocab.LOAD_TABLES}


def expected_impact(rows):
    removed, cleared, blocking = Counter(), Counter(), Counter()
    team = lambda r, c="team_id": ("teams", r["league_id"], r["season_id"], r[c])
    for name in ("roster_slots", "player_fantasy_assignments", "player_stats_batting", "player_stats_pitching",
                 "player_projections", "player_valuations"):
        for r in rows[name]:
            removed["players", None, None, r["player_id"]] += 1
    owner = {r["id"]: r["player_id"] for r in rows["player_valuations"]}
    for r in rows["player_valuation_details"]:
        removed["players", None, None, owner[r["valuation_id"]]] += 1
        removed["player_valuations", None, None, r["valuation_id"]] += 1
    for name in ("league_scoring_categories", "teams", "matchups", "matchup_categories", "roster_slots", "player_fantasy_assignments"):
        for r in rows[name]:
            removed["leagues", None, None, r["league_id"]] += 1
    for r in rows["roster_slots"]:
        removed[team(r)] += 1
    for r in rows["player_fantasy_assignments"]:
        cleared[team(r)] += 1
    for r in rows["matchups"]:
        for key in {team(r, c) for c in ("team1_id", "team2_id", "winner_id")}:
            blocking[key] += 1
    for r in rows["matchup_categories"]:
        blocking[team(r)] += 1
    parents = [("players", None, None, r["id_espn"]) for r in rows["players"]]
    parents += [("leagues", None, None, r["league_id"]) for r in rows["leagues"]]
    parents += [team(r) for r in rows["teams"]]
    parents += [("player_valuations", None, None, r["id"]) for r in rows["player_valuations"]]
    return {p: (removed[p], cleared[p], blocking[p]) for p in parents}


DIRS = data_dirs()


@pytest.mark.parametrize("data_dir", DIRS, ids=[d.rsplit("/", 1)[-1] for d in DIRS])
def test_deletion_impact(spark, data_dir):
    t, rows = collected(spark, data_dir)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in K.deletion_impact(t).collect()}
    assert found == expected_impact(rows)


def test_deleting_teams_and_valuations(spark, sf0001):
    t, rows = collected(spark, sf0001)
    named = {(r["league_id"], r["season_id"], r[c]) for r in rows["matchups"] for c in ("team1_id", "team2_id", "winner_id")}
    named |= {(r["league_id"], r["season_id"], r["team_id"]) for r in rows["matchup_categories"]}
    teams = [(r["league_id"], r["season_id"], r["team_id"]) for r in rows["teams"]]
    free, blocked = [x for x in teams if x not in named][:2], [x for x in teams if x in named][:1]
    assert free and blocked
    schema, nobody = "league_id bigint, season_id int, team_id int", spark.createDataFrame([], "id_espn bigint")
    with pytest.raises(ValueError, match="matchup"):
        K.cascade_delete(t, nobody, deleted_teams=spark.createDataFrame(free + blocked, schema))

    valuations = {r["id"] for r in rows["player_valuations"][:3]}
    after, counts = K.cascade_delete(t, nobody, deleted_teams=spark.createDataFrame(free, schema),
                                     deleted_valuations=spark.createDataFrame([(v,) for v in valuations], "id bigint"))
    expected = {name: len(some) for name, some in rows.items()}
    expected["teams"] -= len(free)
    expected["player_valuations"] -= len(valuations)
    expected["player_valuation_details"] -= sum(r["valuation_id"] in valuations for r in rows["player_valuation_details"])
    of_free = lambda r: (r["league_id"], r["season_id"], r["team_id"]) in free
    expected["roster_slots"] -= sum(map(of_free, rows["roster_slots"]))
    assert {r["table_name"]: r["rows_after"] for r in counts.collect()} == expected
    key = ("player_id", "league_id", "season_id")
    owned = {tuple(r[k] for k in key): None if of_free(r) else r["team_id"] for r in rows["player_fantasy_assignments"]}
    assert {tuple(r[k] for k in key): r["team_id"] for r in after["player_fantasy_assignments"].collect()} == owned


LIMITS = {
    "teams": {"team_logo": 500, "team_name": 255, "primary_owner": 100, "team_abbrev": 10}, "leagues": {"league_name": 100},
    "league_scoring_categories": {"name": 20, "stat_type": 10}, "matchups": {"team1_score": 20, "team2_score": 20},
    "roster_slots": {"lineup_slot": 20, "acquisition_type": 20},
    "player_valuations": {"valuation_type": 20, "tier": 20, "primary_position": 10}, "player_valuation_details": {"stat_category": 20},
    "matchup_categories": {"category": 20, "result": 10}, "position_summary": {"role": 10, "position": 8},
}


@pytest.mark.parametrize("data_dir", DIRS, ids=[d.rsplit("/", 1)[-1] for d in DIRS])
def test_load_constraints(spark, data_dir, tmp_path):
    _, rows = collected(spark, data_dir)
    expected = {(t, c, "too_long"): (len(rows[t]), sum(len(r[c] or "") > n for r in rows[t]))
                for t, columns in LIMITS.items() for c, n in columns.items()}
    for c in ("position", "role"):
        expected["position_summary", c, "required"] = (len(rows["position_summary"]), sum(not r[c] for r in rows["position_summary"]))
    back = [r["games_back"] for r in rows["teams"]]
    expected["teams", "games_back", "out_of_range"] = (len(back), sum(b is not None and abs(b) >= 9999.95 for b in back))
    listed = str(tmp_path / "violations")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.check_load_constraints(spark, data_dir, listed).collect()}
    assert found == expected and len(found) == 22
    apart = spark.read.parquet(listed).where("row_key is not null").selectExpr("sum(n_rows * size(violations))").first()[0]
    assert (apart or 0) == sum(n for _, n in expected.values())
