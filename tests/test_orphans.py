"""Orphan report against plain Python over the raw feeds, before orphans are dropped."""

from __future__ import annotations

from collections import Counter

import pytest

import sequential_model as M
from conftest import data_dirs
from statlake import jobs

DIRS = data_dirs()


@pytest.mark.parametrize("data_dir", DIRS, ids=[d.rsplit("/", 1)[-1] for d in DIRS])
def test_find_orphans(spark, data_dir):
    players = set(M.players(data_dir))
    leagues = set(M.leagues(data_dir))
    teams = set(M.teams(data_dir))
    counts = Counter()

    slots, assignments = {}, {}
    for _, d, e, _ in M.slot_candidates(data_dir):
        slots.setdefault((d["league_id"], d["team_id"], e["player_id"], d["season_id"]), True)
        assignments.setdefault((e["player_id"], d["league_id"], d["season_id"]), d["team_id"])
    for (lg, tm, pid, season) in slots:
        if pid not in players:
            counts[("roster_slots.player_id", None, pid)] += 1
        if (lg, season, tm) not in teams:
            counts[("roster_slots.team_id", lg, tm)] += 1
    for (pid, lg, season), tm in assignments.items():
        if pid not in players:
            counts[("player_fantasy_assignments.player_id", None, pid)] += 1
        if (lg, season, tm) not in teams:
            counts[("player_fantasy_assignments.team_id", lg, tm)] += 1

    stat_keys = {"batting": set(), "pitching": set()}
    for r in M.loaded_records(data_dir):
        d = r["d"]
        kind = "batting" if M.player_type(d) == "batter" else "pitching"
        st = d.get("stats") if isinstance(d.get("stats"), dict) else {}
        for src, periods in (("espn", M.ESPN), ("savant", M.SAVANT)):
            s = st.get(src) if isinstance(st.get(src), dict) else {}
            for key, label in periods:
                if isinstance(s.get(key), dict) and s.get(key):
                    stat_keys[kind].add((d["id_espn"], label))
    for kind, keys in stat_keys.items():
        for pid, _ in keys:
            if pid not in players:
                counts[(f"player_stats_{kind}.player_id", None, pid)] += 1

    for key, m in M.matchups(data_dir).items():
        lg, season, _ = key
        for col in ("team1_id", "team2_id", "winner_id"):
            if m[col] is not None and (lg, season, m[col]) not in teams:
                counts[(f"matchups.{col}", lg, m[col])] += 1
        if lg not in leagues:
            counts[("matchups.league_id", None, lg)] += 1
    for (lg, season, _, tm, _) in M.matchup_categories(data_dir):
        if tm is not None and (lg, season, tm) not in teams:
            counts[("matchup_categories.team_id", lg, tm)] += 1
    seen = set()
    for _, d, _ in M.docs(data_dir, "roster_feed", "roster_doc_id"):
        if isinstance(d, dict) and all(M.is_int(d.get(k)) for k in ("team_id", "league_id", "season_id")):
            key = (d["league_id"], d["season_id"], d["team_id"])
            if key not in seen:
                seen.add(key)
                if d["league_id"] not in leagues:
                    counts[("teams.league_id", None, d["league_id"])] += 1

    got = {(r["foreign_key"], r["league_id"], r["missing_id"]): r["child_rows"] for r in jobs.find_orphans(spark, data_dir).collect()}
    checked = {"roster_slots.player_id", "roster_slots.team_id", "player_fantasy_assignments.player_id",
               "player_fantasy_assignments.team_id", "player_stats_batting.player_id", "player_stats_pitching.player_id",
               "matchups.team1_id", "matchups.team2_id", "matchups.winner_id", "matchups.league_id",
               "matchup_categories.team_id", "teams.league_id"}
    assert {k: v for k, v in got.items() if k[0] in checked} == dict(counts)
