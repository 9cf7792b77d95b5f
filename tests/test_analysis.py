"""Analyses and load rejects against brute force over whole feeds."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest

import sequential_model as M
from conftest import data_dirs
from statlake import jobs

DIRS = data_dirs()


@pytest.fixture(scope="module", params=DIRS, ids=[d.rsplit("/", 1)[-1] for d in DIRS])
def data_dir(request):
    return request.param


def finite(v) -> bool:
    return v is not None and math.isfinite(v)


def collected(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_all_play_standings_meet_every_pair_once(spark, data_dir):
    matchups = M.matchups(data_dir)
    groups = defaultdict(dict)
    for (league, season, matchup, team, category), (value, _) in sorted(
            (kv for kv in M.matchup_categories(data_dir).items() if kv[0][3] is not None), key=lambda kv: kv[0]):
        if finite(value) and (league, season, matchup) in matchups:
            groups[league, season, matchups[league, season, matchup]["period_id"], category].setdefault(team, value)
    reverse = {(key[0], row[1]) for key, row in M.scoring_categories(data_dir).items() if row[2] is True}
    expected = {(g[0], g[1], team): Counter() for g, teams in groups.items() for team in teams}
    for (league, season, _, category), teams in groups.items():
        for (a, x), (b, y) in combinations(teams.items(), 2):
            if x == y:
                results = "tie", "tie"
            else:
                results = ("win", "loss") if (x > y) != ((league, category) in reverse) else ("loss", "win")
            expected[league, season, a][results[0]] += 1
            expected[league, season, b][results[1]] += 1
    got = collected(jobs.all_play_standings(spark, data_dir))
    assert got and sorted(got) == sorted((*k, c["win"], c["loss"], c["tie"]) for k, c in expected.items())


@pytest.mark.parametrize("n", [2, 10])
def test_free_agents_are_the_best_unowned_players(spark, data_dir, n):
    names = {k: p["name"] for k, p in M.players(data_dir).items()}
    owned = {(league, player) for player, league, season in M.assignments(data_dir) if season == 2026}
    expected = set()
    offers = defaultdict(list)
    for (player, season, position, scenario), v in M.valuations(data_dir).items():
        if scenario == "current" and season == 2026 and finite(v["total_dollars"]):
            offers[position].append((-v["total_dollars"], player))
    for league in M.leagues(data_dir):
        for position, rows in offers.items():
            free = sorted(r for r in rows if (league, r[1]) not in owned)[:n]
            expected |= {(league, position, i, p, names[p], -v) for i, (v, p) in enumerate(free, 1)}
    got = collected(jobs.free_agents(spark, data_dir, n=n))
    assert got and len(got) == len(expected) and set(got) == expected


def test_player_history_joins_unchanged_neighbours(spark, data_dir):
    records = sorted((r["id_espn"], r["pulled_at"].replace(tzinfo=None), r["record_id"],
                      tuple(M.as_text(r["d"].get(c)) for c in ("pro_team", "status", "injury_status")))
                     for r in M.feed(data_dir) if r["id_espn"] is not None)
    expected = []
    for player, rows in groupby(records, key=lambda r: r[0]):
        periods = [list(run) for _, run in groupby(rows, key=lambda r: r[3])]
        starts = [run[0][1] for run in periods] + [None]
        expected += [(player, i + 1, *run[0][3], starts[i], starts[i + 1], len(run)) for i, run in enumerate(periods)]
    got = collected(jobs.player_history(spark, data_dir))
    assert got and sorted(got, key=lambda r: r[:2]) == expected


def test_roster_moves_compare_neighbouring_pulls(spark, data_dir):
    slots = defaultdict(dict)
    for order, _, entry, slot in M.slot_candidates(data_dir):
        slots[order[0]].setdefault(entry["player_id"], M.as_text(slot))
    teams = defaultdict(list)
    for doc_id, d, row in M.docs(data_dir, "roster_feed", "roster_doc_id"):
        if isinstance(d, dict) and all(M.is_int(d.get(k)) for k in ("league_id", "season_id", "team_id")):
            teams[d["league_id"], d["season_id"], d["team_id"]].append((row["pulled_at"].replace(tzinfo=None), doc_id))
    expected = set()
    for team, pulls in teams.items():
        pulls.sort()
        for (_, old), (at, new) in zip(pulls, pulls[1:]):
            for player in slots[old].keys() | slots[new].keys():
                a, b = slots[old].get(player), slots[new].get(player)
                if a != b:
                    expected.add((*team, new, at, player, "added" if a is None else "dropped" if b is None else "moved", a, b))
    got = collected(jobs.roster_moves(spark, data_dir))
    assert got and len(got) == len(expected) and set(got) == expected


def test_projection_accuracy(spark, data_dir):
    pairs = defaultdict(list)
    projections = M.projections(data_dir)
    for table, role, stats in [("batting", "hitter", ["R", "HR", "OBP"]), ("pitching", "pitcher", ["IP", "K", "ERA"])]:
        rows = {r["player_id"]: r for r in getattr(jobs, f"build_{table}_stats")(spark, data_dir).where("stat_period = 'espn_current'").collect()}
        own = {r["player_id"]: r.asDict() for r in getattr(jobs, f"build_{table}_stats")(spark, data_dir).where("stat_period = 'espn_proj'").collect()}
        forecasts = [("espn", p, r) for p, r in own.items()] + [
            (period, p, v) for (p, _, source, period, kind), v in projections.items()
            if source == "fangraphs" and kind == role and isinstance(v, dict)]
        for source, player, forecast in forecasts:
            for stat in stats:
                f, a = forecast.get(stat), rows[player][stat] if player in rows else None
                if M.is_num(f) and finite(f) and finite(a):
                    pairs[source, table, stat].append((f, a))
    got = {r[:3]: r[3:] for r in collected(jobs.projection_accuracy(spark, data_dir))}
    assert pairs and {k for k in got if k[2] in ("R", "HR", "OBP", "IP", "K", "ERA")} == set(pairs)
    for key, values in pairs.items():
        errors = [f - a for f, a in values]
        assert got[key][0] == len(values)
        assert got[key][1] == pytest.approx(sum(errors) / len(errors), abs=1e-9)
        assert got[key][2] == pytest.approx(sum(map(abs, errors)) / len(errors))
        assert (got[key][3] is None) == (min(len({f for f, _ in values}), len({a for _, a in values})) < 2)


def test_dollar_values_take_the_price_of_the_earliest_line(spark, data_dir):
    rows = jobs.explain_dollar_values(spark, data_dir).collect()
    assert len(rows) == len(M.valuation_details(data_dir))
    assert any(r["dollars_per_z"] is not None for r in rows)
    for r in rows:
        if r["z_score"] is None or r["dollars_per_z"] is None:
            assert r["priced_dollars"] is None
        elif finite(r["dollars_per_z"]) and finite(r["z_score"]):
            assert r["priced_dollars"] == pytest.approx(r["z_score"] * r["dollars_per_z"])


def test_unpaired_ids_take_the_first_rule_with_one_player(spark, data_dir):
    def reduce(name):
        kept = [c for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd")]
        return "".join(kept).lower() or None

    players = M.players(data_dir).values()
    expected = set()
    for r in M.rows(data_dir, "enrichment_feed"):
        if r["id_espn"] is None:
            answer = (None, None)
            for rule, mine, theirs in [("name", reduce(r["name"]), lambda p: reduce(p["name"])),
                                       ("playerid", r["playerid"], lambda p: p["id_fangraphs"]),
                                       ("xmlbam", r["xmlbam_id"], lambda p: p["id_xmlbam"])]:
                fits = [p["id_espn"] for p in players if mine is not None and theirs(p) == mine]
                answer = (fits[0], rule) if len(fits) == 1 else answer
            expected.add((r["playerid"], r["xmlbam_id"], r["name"], *answer))
    got = collected(jobs.match_unpaired_ids(spark, data_dir))
    assert len(got) == len(expected) and set(got) == expected


def test_rejects_name_every_dropped_element(spark, data_dir):
    expected = Counter()
    for r in M.feed(data_dir):
        expected.update(("player_feed", r["record_id"], v) for v in M.violations(r["d"]))
        valuations = r["d"].get("valuations") if isinstance(r["d"], dict) else None
        for v in (valuations if isinstance(valuations, dict) else {}).values():
            if isinstance(v, dict) and v and v.get("primary_position") is None:
                expected["player_feed", r["record_id"], "no_position"] += 1
    for feed, ids in [("league_feed", {"league_id", "season_id"}), ("schedule_feed", {"league_id", "season_id"}),
                      ("roster_feed", {"league_id", "season_id", "team_id"})]:
        key = feed.replace("feed", "doc_id")
        for doc_id, d, _ in M.docs(data_dir, feed, key):
            if not isinstance(d, dict) or not all(M.is_int(d.get(k)) for k in ids):
                expected[feed, doc_id, "missing_ids"] += 1
                continue
            for path, v in M.nodes(d):
                got = v if isinstance(v, dict) else {}
                if feed == "league_feed" and len(path) == 3 and path[0] == "scoring_categories" and M.is_int(path[2]):
                    expected[feed, doc_id, "bad_category"] += not M.is_int(got.get("stat_id")) or got.get("name") is None
                elif feed == "schedule_feed" and len(path) == 2 and path[0] == "matchups":
                    expected[feed, doc_id, "bad_matchup"] += not (M.is_int(got.get("matchup_id")) and M.is_int(got.get("period_id")))
                elif feed == "roster_feed" and path and path[0] in M.ROSTER_FIELDS and got and (len(path) == 1 or M.is_int(path[-1])):
                    known = M.is_int(got.get("player_id"))
                    expected[feed, doc_id, "bad_entry"] += not known
                    expected[feed, doc_id, "null_slot"] += known and "lineup_slot" in got and got["lineup_slot"] is None
    got = collected(jobs.load_rejects(spark, data_dir))
    assert got and sorted(got) == sorted((*k, n) for k, n in expected.items() if n)
