"""Reports and checks against brute-force Python over the collected load tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import data_dirs
from statlake.plans import reports as R
from statlake.plans.model import LoadTables

DIRS = data_dirs()
CUR = "espn_current"


@pytest.fixture(scope="module", params=DIRS, ids=[d.rsplit("/", 1)[-1] for d in DIRS])
def tabs(request, spark):
    t = LoadTables.from_dir(spark, request.param)
    rows = {name: [r.asDict(recursive=True) for r in t.table(name).collect()]
            for name in ["players", "player_stats_batting", "player_stats_pitching", "player_valuations", "teams",
                         "roster_slots", "player_fantasy_assignments", "matchups"]}
    return t, rows


def finite(v):
    return v is not None and not math.isnan(v) and not math.isinf(v)


def dec(v, places):
    if not finite(v):
        return None
    d = Decimal(repr(v)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return None if abs(d) >= Decimal(10) ** (4 - places) else d


def test_top_hitters_and_pitchers(tabs):
    t, rows = tabs
    names = {p["id_espn"]: p["name"] for p in rows["players"]}
    bat = [b for b in rows["player_stats_batting"] if b["stat_period"] == CUR and b["HR"] is not None
           and not math.isnan(b["HR"]) and b["player_id"] in names]
    bat.sort(key=lambda b: (-b["HR"], b["player_id"]))
    got = [(r["rank"], r["player_id"], r["name"], r["HR"], r["AVG"], r["RBI"]) for r in R.top_hitters(t.batting, t.players).collect()]
    assert got == [(i + 1, b["player_id"], names[b["player_id"]], b["HR"], dec(b["AVG"], 3), b["RBI"]) for i, b in enumerate(bat[:5])]
    pit = [p for p in rows["player_stats_pitching"] if p["stat_period"] == CUR and p["K"] is not None
           and not math.isnan(p["K"]) and p["player_id"] in names]
    pit.sort(key=lambda p: (-p["K"], p["player_id"]))
    got = [(r["player_id"], r["ERA"], r["WHIP"]) for r in R.top_pitchers(t.pitching, t.players).collect()]
    assert got == [(p["player_id"], dec(p["ERA"], 2), dec(p["WHIP"], 2)) for p in pit[:5]]


def test_stat_leaders(tabs):
    t, rows = tabs
    got = defaultdict(list)
    for r in R.stat_leaders(t.batting, t.pitching).collect():
        got[r["category"]].append((r["rank"], r["player_id"], r["value"]))
    for cat, table, asc in R.LEADER_CATEGORIES:
        src = rows["player_stats_batting" if table == "batting" else "player_stats_pitching"]
        vals = [(s[cat], s["player_id"]) for s in src if s["stat_period"] == CUR and finite(s[cat])]
        vals.sort(key=lambda x: ((x[0] if asc else -x[0]), x[1]))
        assert sorted(got[cat]) == [(i + 1, pid, v) for i, (v, pid) in enumerate(vals[:10])], cat


def test_positional_rankings(tabs):
    t, rows = tabs
    groups = defaultdict(list)
    for v in rows["player_valuations"]:
        groups[(v["valuation_type"], v["primary_position"])].append(v)
    expected = set()
    for key, vs in groups.items():
        vs.sort(key=lambda v: (v["total_dollars"] is None, -(v["total_dollars"] or 0), v["player_id"]))
        expected |= {key + (i + 1, v["player_id"]) for i, v in enumerate(vs)}
    got = {(r["valuation_type"], r["primary_position"], r["rank"], r["player_id"]) for r in R.positional_rankings(t.valuations).collect()}
    assert got == expected


def test_team_totals_and_roster_view(tabs):
    t, rows = tabs
    bat = {b["player_id"]: b for b in rows["player_stats_batting"] if b["stat_period"] == CUR}
    pit = {p["player_id"]: p for p in rows["player_stats_pitching"] if p["stat_period"] == CUR}
    got = {(r["league_id"], r["season_id"], r["team_id"]): r.asDict() for r in
           R.team_category_totals(t.teams, t.roster_slots, t.batting, t.pitching).collect()}
    for team in rows["teams"]:
        key = (team["league_id"], team["season_id"], team["team_id"])
        members = {s["player_id"] for s in rows["roster_slots"] if (s["league_id"], s["season_id"], s["team_id"]) == key}
        for col, src in [("HR", bat), ("R", bat), ("K", pit), ("OUTS", pit)]:
            total = sum(src[p][col] for p in members if p in src and src[p][col] is not None and not math.isnan(src[p][col]))
            assert got[key][col] == pytest.approx(total), (key, col)
    view = {(r["league_id"], r["season_id"], r["team_id"]): r["slots"] for r in
            R.team_roster_view(t.teams, t.roster_slots, t.players, t.batting, t.pitching).collect()}
    for team in rows["teams"]:
        key = (team["league_id"], team["season_id"], team["team_id"])
        slots = sorted((s["lineup_slot"], s["player_id"]) for s in rows["roster_slots"]
                       if (s["league_id"], s["season_id"], s["team_id"]) == key)
        assert [(s["lineup_slot"], s["player_id"]) for s in view[key]] == slots


def test_player_profile_and_current_stats(tabs):
    t, rows = tabs
    prof = {r["id_espn"]: r for r in R.player_profile(t.players, t.batting, t.pitching, t.valuations,
                                                      t.assignments, t.teams).collect()}
    assert set(prof) == {p["id_espn"] for p in rows["players"]}
    vals = defaultdict(list)
    for v in rows["player_valuations"]:
        vals[v["player_id"]].append((v["valuation_type"], v["primary_position"]))
    for pid, r in prof.items():
        assert [(v["valuation_type"], v["primary_position"]) for v in r["valuations"]] == sorted(vals[pid])
    n_rows = sum(max(1, len(vals[p["id_espn"]])) for p in rows["players"])
    assert R.player_current_stats(t.players, t.batting, t.valuations).count() == n_rows


def test_head_to_head(tabs):
    t, rows = tabs
    exp = defaultdict(lambda: [0] * 7)
    for m in rows["matchups"]:
        if m["is_bye_week"] is True or (m["team1_score"] == "0-0-0" and m["team2_score"] == "0-0-0"):
            continue
        for me, other, score in [(m["team1_id"], m["team2_id"], m["team1_score"]), (m["team2_id"], m["team1_id"], m["team2_score"])]:
            if me is None:
                continue
            e = exp[(m["league_id"], m["season_id"], me)]
            e[0] += 1
            e[1] += m["winner_id"] == me
            e[2] += m["winner_id"] is not None and m["winner_id"] == other
            e[3] += m["winner_id"] is None
            parts = score.split("-") if isinstance(score, str) else []
            if len(parts) == 3 and all(p.isdigit() for p in parts):
                for i in range(3):
                    e[4 + i] += int(parts[i])
    got = {(r["league_id"], r["season_id"], r["team_id"]): [r["played"], r["won"], r["lost"], r["tied"], r["cat_wins"],
                                                            r["cat_losses"], r["cat_ties"]]
           for r in R.head_to_head_records(t.matchups).collect()}
    assert got == {k: list(v) for k, v in exp.items()}
