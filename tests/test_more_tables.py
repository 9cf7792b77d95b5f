"""Position summary, feed conflicts, enrichment, canonical records and key drift against plain Python."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections import defaultdict

import pytest

import sequential_model as M
from conftest import data_dirs
from statlake import jobs
from statlake.plans import vocab

DIRS = data_dirs()
ids = [d.rsplit("/", 1)[-1] for d in DIRS]


def _num(text, kind=float):
    if text is None or text == "":
        return None
    try:
        return kind(text.strip()) if kind is int else float(text)
    except ValueError:
        return None


@pytest.mark.parametrize("data_dir", DIRS, ids=ids)
def test_position_summary(spark, data_dir):
    files = defaultdict(list)
    for r in M.rows(data_dir, "summary_csv_lines"):
        if r["scenario"] in vocab.SCENARIOS:
            files[r["file_name"]].append(r)
    expected = {}
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = next(csv.reader([lines[0]["line"]]))
        for r in lines[1:]:
            if r["line"] == "":
                continue
            cells = next(csv.reader(io.StringIO(r["line"])))
            row = dict(zip(header, cells + [None] * (len(header) - len(cells))))
            key = (name, row.get("position") or None)
            if key in expected:
                continue
            expected[key] = (r["scenario"], row.get("role") or None, _num(row.get("rostered_count"), int),
                             _num(row.get("total_budget")), {c: _num(row.get(c)) for c in vocab.SUMMARY_COLUMNS})
    got = {(r["file_name"], r["position"]): (r["valuation_type"], r["role"], r["rostered_count"], r["total_budget"],
                                             dict(r["measures"]))
           for r in jobs.build_position_summary(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        g = got[k]
        assert g[:3] == v[:3], k
        for a, b in [(g[3], v[3])] + [(g[4][c], v[4][c]) for c in vocab.SUMMARY_COLUMNS]:
            assert (a is None and b is None) or (a is not None and b is not None and (a == b or (math.isnan(a) and math.isnan(b)))), k


@pytest.mark.parametrize("data_dir", DIRS, ids=ids)
def test_feed_conflicts(spark, data_dir):
    kept = M.players(data_dir)
    cands = [r for r in M.feed(data_dir) if isinstance(r["d"], dict) and not M.violations(r["d"])]
    by_id = defaultdict(list)
    for r in cands:
        by_id[r["d"]["id_espn"]].append(r)
    expected = {}
    for pid, rs in by_id.items():
        h = [r for r in rs if r["feed"] == "hitters"]
        p = [r for r in rs if r["feed"] == "pitchers"]
        if h and p:
            hn, pn = min(h, key=lambda r: r["record_id"])["d"]["name"], min(p, key=lambda r: r["record_id"])["d"]["name"]
            expected[pid] = (hn, pn, kept[pid]["name"] if pid in kept else None, len(rs), hn != pn)
    got = {r["id_espn"]: (r["hitter_name"], r["pitcher_name"], r["kept_name"], r["records"], r["differ"])
           for r in jobs.feed_conflicts(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("data_dir", DIRS, ids=ids)
def test_merge_enrichment(spark, data_dir):
    players = M.players(data_dir)
    best = {}
    for e in M.rows(data_dir, "enrichment_feed"):
        if e["id_espn"] is None:
            continue
        cur = best.get(e["id_espn"])
        if cur is None or (e["fetched_at"], e["playerid"]) > (cur["fetched_at"], cur["playerid"]):
            best[e["id_espn"]] = e
    got = {r["id_espn"]: r.asDict() for r in jobs.merge_enrichment(spark, data_dir).collect()}
    assert set(got) == set(players)
    for pid, p in players.items():
        e = best.get(pid, {})
        g = got[pid]
        assert g["id_fangraphs"] == (e.get("playerid") if e.get("playerid") is not None else p["id_fangraphs"])
        assert g["id_xmlbam"] == (e.get("xmlbam_id") if e.get("xmlbam_id") is not None else p["id_xmlbam"])
        assert g["slug_fangraphs"] == e.get("slug")
        assert g["name_nonascii"] == e.get("name")
        fill = p["name_ascii"] in (None, "")
        assert g["name_ascii"] == ((e.get("ascii_name") if e.get("ascii_name") is not None else p["name_ascii"]) if fill
                                   else p["name_ascii"])


def _strip(v):
    return re.sub(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "", v) if isinstance(v, str) else v


@pytest.mark.parametrize("data_dir", DIRS, ids=ids)
def test_canonical_records_and_name_consistency(spark, data_dir):
    expected = {}
    for r in M.feed(data_dir):
        d = r["d"]
        if not isinstance(d, dict) or d.get("status") == "retired":
            continue
        j = d.get("jersey")
        if isinstance(j, str) and j != "" and not re.fullmatch(r"[0-9]+", j):
            continue

        def pick(camel, snake):
            return d[camel] if camel in d else d.get(snake)

        first, last, name = _strip(pick("firstName", "first_name")), _strip(pick("lastName", "last_name")), _strip(d.get("name"))
        consistent = bool(name and first and last and first in name and last in name)
        expected[r["record_id"]] = (_strip(pick("id", "id_espn")), first, last, M.jersey(d) if j != "" else None,
                                    d["injured"] if "injured" in d else False, consistent)
    got = {r["record_id"]: (r["id_espn"], r["first_name"], r["last_name"], r["jersey"], r["injured"])
           for r in jobs.canonicalize_player_records(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == v[:5], k
    flags = {r["record_id"]: r["consistent"] for r in jobs.name_consistency(spark, data_dir).collect()}
    assert flags == {k: v[5] for k, v in expected.items()}
    sparse = {r["record_id"]: json.loads(r["record"]) for r in jobs.sparse_player_records(spark, data_dir).collect()}
    for k, rec in sparse.items():
        assert None not in rec.values() and ("fullName" in rec) == bool(rec.get("name"))


@pytest.mark.parametrize("data_dir", DIRS, ids=ids)
def test_key_drift(spark, data_dir):
    from statlake.plans import league as L

    found = defaultdict(set)
    for _, d, r in M.docs(data_dir, "league_feed", "league_doc_id"):
        if isinstance(d, dict):
            found[(r["file_name"], "league")] |= set(d) - set(L.KNOWN_LEAGUE_KEYS)
    for _, d, r in M.docs(data_dir, "schedule_feed", "schedule_doc_id"):
        for m in (d.get("matchups") or []) if isinstance(d, dict) else []:
            if isinstance(m, dict):
                found[(r["file_name"], "matchup")] |= set(m) - set(L.KNOWN_MATCHUP_KEYS)
    for _, d, r in M.docs(data_dir, "roster_feed", "roster_doc_id"):
        if not isinstance(d, dict):
            continue
        found[(r["file_name"], "team")] |= set(d) - set(L.KNOWN_TEAM_KEYS)
        for f in M.ROSTER_FIELDS:
            v = d.get(f)
            for e in (v if isinstance(v, list) else [v]):
                if isinstance(e, dict):
                    found[(r["file_name"], "roster_player")] |= set(e) - set(L.KNOWN_ROSTER_PLAYER_KEYS)
    expected = {k: sorted(v) for k, v in found.items() if v}
    got = {(r["file_name"], r["level"]): r["unknown_keys"] for r in jobs.detect_key_drift(spark, data_dir).collect()}
    assert got == expected
