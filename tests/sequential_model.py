"""A plain-Python, one-record-at-a-time model of the load rules, used as the tests' oracle.

It visits feed rows in arrival order and applies each table's rule the way a
row-by-row loader with unique indexes would: first arrival wins (or last,
for the stat tables), NULL keys never conflict, and two-key conflicts are
checked against already accepted rows only.  It is deliberately naive and
shares no code with the library.
"""

from __future__ import annotations

import json
import math
import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

ESPN = [("projections", "espn_proj"), ("current_season", "espn_current"), ("previous_season", "espn_previous"),
        ("last_7_games", "espn_last_7"), ("last_15_games", "espn_last_15"), ("last_30_games", "espn_last_30")]
SAVANT = [("all", "savant_all"), ("vs_r", "savant_vs_r"), ("vs_l", "savant_vs_l")]
FANGRAPHS = [("projections", "preseason"), ("projs_updated", "updated"), ("ros", "ros")]
BLOBS = ["statcast", "home_runs", "sprint_speed", "swing_take", "expected_statistics", "pitch_arsenal"]
BATTER = {"AB", "AVG", "B_BB", "B_SO", "OBP", "SLG", "singles"}
PITCHER = {"IP", "ERA", "WHIP", "K", "ER", "P_H", "P_BB", "P_HR", "P_R"}
LIMITS = {"name": 255, "name_ascii": 255, "slug": 255, "first_name": 100, "last_name": 100, "id_fangraphs": 20,
          "display_weight": 20, "injury_status": 20, "status": 20, "primary_position": 10, "pro_team": 10,
          "bats": 10, "throws": 10, "display_height": 10, "fangraphs_api_route": 500, "headshot": 500}
TEXT = ["name", "id_fangraphs", "first_name", "last_name", "name_ascii", "slug", "fangraphs_api_route", "headshot",
        "primary_position", "pro_team", "display_weight", "display_height", "bats", "throws", "injury_status", "status"]
ROSTER_FIELDS = ["c", "first_base", "second_base", "third_base", "shortstop", "util", "outfield", "sp", "rp",
                 "bench", "injured_list"]


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def half_up(x: float, places: int):
    if x is None or not is_num(x) or math.isnan(x) or math.isinf(x):
        return None
    q = Decimal(1).scaleb(-places)
    return Decimal(repr(float(x))).quantize(q, rounding=ROUND_HALF_UP)


def violations(doc) -> list[str]:
    if not isinstance(doc, dict):
        return ["id_espn:required", "name:required"]
    out = set()
    if not is_int(doc.get("id_espn")):
        out.add("id_espn:required")
    if doc.get("name") is None:
        out.add("name:required")
    for c, n in LIMITS.items():
        v = doc.get(c)
        if isinstance(v, str) and len(v) > n:
            out.add(f"{c}:too_long")
    w = doc.get("weight")
    if is_num(w) and not math.isnan(w):
        if math.isinf(w) or abs(half_up(w, 1)) >= 10000:
            out.add("weight:out_of_range")
    j = doc.get("jersey")
    if j is not None and not is_int(j) and not (isinstance(j, str) and re.fullmatch(r"[0-9]*", j)):
        out.add("jersey:not_integer")
    return sorted(out)


def jersey(doc):
    j = doc.get("jersey")
    if is_int(j):
        return j
    if isinstance(j, str) and re.fullmatch(r"[0-9]+", j):
        return int(j)
    return None


def feed(data_dir: str) -> list[dict]:
    out = rows(data_dir, "player_feed")
    out.sort(key=lambda r: r["record_id"])
    for r in out:
        r["d"] = loads(r["doc"])
    return out


def two_key(records: list[tuple]) -> list[tuple]:
    """Sequential acceptance of (order, a, b) under unique a and unique non-null b."""
    seen_a, seen_b, kept = set(), set(), []
    for order, a, b in sorted(records):
        if a is None or a in seen_a or (b is not None and b in seen_b):
            continue
        kept.append((order, a, b))
        seen_a.add(a)
        if b is not None:
            seen_b.add(b)
    return kept


def players(data_dir: str) -> dict[int, dict]:
    recs = feed(data_dir)
    cands = [r for r in recs if isinstance(r["d"], dict) and not violations(r["d"])]
    keys = [(r["record_id"], r["d"]["id_espn"], r["d"].get("id_xmlbam") if is_int(r["d"].get("id_xmlbam")) else None)
            for r in cands]
    accepted = {k[0] for k in two_key(keys)}
    out = {}
    for r in cands:
        if r["record_id"] not in accepted:
            continue
        d = r["d"]
        row = {c: as_text(d.get(c)) for c in TEXT}
        row.update({
            "id_espn": d["id_espn"], "record_id": r["record_id"],
            "id_xmlbam": d.get("id_xmlbam") if is_int(d.get("id_xmlbam")) else None,
            "weight": float(half_up(d.get("weight"), 1)) if half_up(d.get("weight"), 1) is not None else None,
            "height": d.get("height") if is_int(d.get("height")) else None,
            "debut_year": d.get("debut_year") if is_int(d.get("debut_year")) else None,
            "injured": d.get("injured") if isinstance(d.get("injured"), bool) else None,
            "active": d.get("active") if isinstance(d.get("active"), bool) else None,
            "jersey": jersey(d),
            "date_of_birth": _date(d.get("date_of_birth")),
            "eligible_slots": d.get("eligible_slots"), "birth_place": d.get("birth_place"),
        })
        out[d["id_espn"]] = row
    return out


def _date(v):
    if isinstance(v, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        try:
            return date.fromisoformat(v)
        except ValueError:
            return None
    return None


def nodes(value, path: tuple = ()):
    """Every value inside a JSON document with its path: ``{"a": [5]}`` holds (), ("a",) and ("a", 0)."""
    yield path, value
    inner = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ()
    for key, child in inner:
        yield from nodes(child, path + (key,))


TYPE_EVIDENCE = {("stats", source, period): rank for rank, (source, period) in enumerate(
    [("espn", k) for k, _ in ESPN] + [("fangraphs", k) for k, _ in FANGRAPHS] + [("savant", k) for k, _ in SAVANT])}


def player_type(d: dict) -> str:
    """The marker if it names a type, else the type of the stat key found in the earliest period."""
    named = {"batter": "batter", "hitter": "batter", "pitcher": "pitcher"}.get(str(d.get("player_type")).lower())
    found = [(TYPE_EVIDENCE[path[:3]], "batter" if path[3] in BATTER else "pitcher") for path, _ in nodes(d.get("stats"), ("stats",))
             if len(path) == 4 and path[:3] in TYPE_EVIDENCE and path[3] in BATTER | PITCHER]
    return named or min(found, default=(0, "pitcher"))[1]


def loaded_records(data_dir: str):
    return [r for r in feed(data_dir) if isinstance(r["d"], dict) and is_int(r["d"].get("id_espn"))]


def stats(data_dir: str, kind: str, season: int = 2026) -> dict[tuple, tuple]:
    """(player, season, period) -> (record_id, period dict) of the last arrival, kept players only."""
    kept = players(data_dir)
    out = {}
    for r in loaded_records(data_dir):
        d = r["d"]
        pid = d["id_espn"]
        is_batter = player_type(d) == "batter"
        if is_batter != (kind == "batting"):
            continue
        st = d.get("stats") if isinstance(d.get("stats"), dict) else {}
        for src, periods in (("espn", ESPN), ("savant", SAVANT)):
            s = st.get(src) if isinstance(st.get(src), dict) else {}
            for key, label in periods:
                v = s.get(key)
                if isinstance(v, dict) and v:
                    out[(pid, season, label)] = (r["record_id"], v)
    return {k: v for k, v in out.items() if k[0] in kept}


def stat_value(period: dict, keys: list[str]):
    for k in keys:
        v = period.get(k)
        if v is not None:
            return float(v) if is_num(v) else None
    return None


def truthy(v) -> bool:
    return bool(v)


def projections(data_dir: str, season: int = 2026) -> dict[tuple, object]:
    kept = players(data_dir)
    out = {}
    for r in loaded_records(data_dir):
        d = r["d"]
        pid = d["id_espn"]
        if pid not in kept:
            continue
        ptype = "hitter" if player_type(d) == "batter" else "pitcher"
        st = d.get("stats") if isinstance(d.get("stats"), dict) else {}
        fg = st.get("fangraphs") if isinstance(st.get("fangraphs"), dict) else {}
        sv = st.get("savant") if isinstance(st.get("savant"), dict) else {}
        slots = [("fangraphs", label, fg.get(key)) for key, label in FANGRAPHS] + [("savant", b, sv.get(b)) for b in BLOBS]
        for source, period, value in slots:
            if truthy(value):
                out.setdefault((pid, season, source, period, ptype), value)
    return out


def valuation_candidates(data_dir: str, season: int = 2026):
    kept = players(data_dir)
    for r in loaded_records(data_dir):
        d = r["d"]
        if d["id_espn"] not in kept or not isinstance(d.get("valuations"), dict):
            continue
        for pos, (vtype, val) in enumerate(d["valuations"].items()):
            if not isinstance(val, dict) or not val:
                continue
            if val.get("primary_position") is None:
                continue
            yield r["record_id"], pos, (d["id_espn"], season, as_text(val.get("primary_position")), vtype), val


def valuations(data_dir: str, season: int = 2026) -> dict[tuple, dict]:
    out = {}
    for rid, pos, key, val in valuation_candidates(data_dir, season):
        if key not in out:
            out[key] = {"order": (rid, pos), "tier": as_text(val.get("tier")),
                        "total_z": float(val["total_z"]) if is_num(val.get("total_z")) else None,
                        "total_dollars": float(val["total_dollars"]) if is_num(val.get("total_dollars")) else None}
    for i, key in enumerate(sorted(out, key=lambda k: out[k]["order"]), start=1):
        out[key]["id"] = i
    return out


def valuation_details(data_dir: str, season: int = 2026) -> dict[tuple, tuple]:
    vals = valuations(data_dir, season)
    out = {}
    for _, _, key, val in valuation_candidates(data_dir, season):
        z = val.get("z_scores")
        if not isinstance(z, dict):
            continue
        dollars = val.get("dollar_values") if isinstance(val.get("dollar_values"), dict) else {}
        for cat, zv in z.items():
            k = (vals[key]["id"], cat)
            if k not in out:
                dv = dollars.get(cat)
                out[k] = (float(zv) if is_num(zv) else None, float(dv) if is_num(dv) else None)
    return out


# ---------------------------------------------------------------- league side

def docs(data_dir: str, name: str, id_col: str) -> list[tuple[int, dict, dict]]:
    out = [(r[id_col], loads(r["doc"]), r) for r in rows(data_dir, name)]
    return sorted(out, key=lambda x: x[0])


def leagues(data_dir: str) -> dict[int, dict]:
    out = {}
    for _, d, _ in docs(data_dir, "league_feed", "league_doc_id"):
        if not isinstance(d, dict) or not is_int(d.get("league_id")) or not is_int(d.get("season_id")):
            continue
        if d["league_id"] in out:
            continue
        gsl = d.get("games_started_limits") if isinstance(d.get("games_started_limits"), dict) else {}
        out[d["league_id"]] = {"season_id": d["season_id"], "league_name": as_text(d.get("league_name")),
                               "num_teams": d.get("num_teams"), "roster_settings": d.get("roster_settings"),
                               "gsl_stat_id": gsl.get("stat_id"), "gsl_min": gsl.get("min"),
                               "gsl_max_per_scoring_period": gsl.get("max_per_scoring_period"),
                               "gsl_max_per_matchup": gsl.get("max_per_matchup")}
    return out


def scoring_categories(data_dir: str) -> dict[tuple, tuple]:
    out = {}
    for _, d, _ in docs(data_dir, "league_feed", "league_doc_id"):
        if not isinstance(d, dict) or not is_int(d.get("league_id")) or not is_int(d.get("season_id")):
            continue
        cats = d.get("scoring_categories") if isinstance(d.get("scoring_categories"), dict) else {}
        for stat_type, arr in cats.items():
            if not isinstance(arr, list):
                continue
            for i, c in enumerate(arr):
                if not isinstance(c, dict) or not is_int(c.get("stat_id")) or c.get("name") is None:
                    continue
                key = (d["league_id"], stat_type, c["stat_id"])
                rev = c["is_reverse"] if "is_reverse" in c else False
                out.setdefault(key, (d["season_id"], as_text(c["name"]), rev, i))
    return out


def teams(data_dir: str) -> dict[tuple, dict]:
    lg = leagues(data_dir)
    out = {}
    for _, d, _ in docs(data_dir, "roster_feed", "roster_doc_id"):
        if not isinstance(d, dict) or not all(is_int(d.get(k)) for k in ("team_id", "league_id", "season_id")):
            continue
        if d["league_id"] not in lg:
            continue
        key = (d["league_id"], d["season_id"], d["team_id"])
        if key in out:
            continue
        rec = d.get("record") if isinstance(d.get("record"), dict) else {}
        trx = d.get("transactions") if isinstance(d.get("transactions"), dict) else {}
        pct = half_up(rec.get("percentage"), 4)
        out[key] = {"team_name": as_text(d.get("team_name")), "owners": d.get("owners"),
                    "wins": rec.get("wins", 0), "losses": rec.get("losses", 0), "ties": rec.get("ties", 0),
                    "win_percentage": pct, "games_back": rec.get("games_back"),
                    "budget_spent": trx.get("budget_spent", 0), "budget_remaining": trx.get("budget_remaining"),
                    "acquisitions": trx.get("acquisitions", 0), "drops": trx.get("drops", 0),
                    "trades": trx.get("trades", 0), "waiver_rank": trx.get("waiver_rank")}
    return out


def parse_iso(text):
    if not isinstance(text, str) or not text:
        return None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:?\d{2})?", text):
        return None
    try:
        ts = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def slot_candidates(data_dir: str):
    """Entries are the objects found directly in a position field or in its list."""
    for doc_id, d, _ in docs(data_dir, "roster_feed", "roster_doc_id"):
        if isinstance(d, dict) and {type(d.get(k)) for k in ("team_id", "league_id", "season_id")} == {int}:
            yield from document_slots(doc_id, d)


def document_slots(doc_id: int, d: dict) -> list[tuple]:
    found = dict(nodes(d))
    owners = [path[:-1] for path, v in found.items() if path[-1:] == ("player_id",) and is_int(v)]
    places = [(doc_id, ROSTER_FIELDS.index(p[0]), p[1] if p[1:] else 0, p) for p in owners
              if p and p[0] in ROSTER_FIELDS and (len(p) == 1 or (len(p) == 2 and is_int(p[1])))]
    slots = [(place[:3], d, found[place[3]], found.get(place[3] + ("lineup_slot",), place[3][0].upper())) for place in sorted(places)]
    return [s for s in slots if s[3] is not None]


def roster_slots(data_dir: str) -> dict[tuple, dict]:
    tm, pl = teams(data_dir), players(data_dir)
    out = {}
    for _, d, e, slot in slot_candidates(data_dir):
        key = (d["league_id"], d["team_id"], e["player_id"], d["season_id"])
        if key in out:
            continue
        out[key] = {"lineup_slot": as_text(slot), "acquisition_date": parse_iso(e.get("acquisition_date")),
                    "keeper_value": e.get("keeper_value"), "eligible_date_by_position": e.get("eligible_date_by_position")}
    return {k: v for k, v in out.items() if (k[0], k[3], k[1]) in tm and k[2] in pl}


def assignments(data_dir: str) -> dict[tuple, tuple]:
    tm, pl = teams(data_dir), players(data_dir)
    out = {}
    for _, d, e, _ in slot_candidates(data_dir):
        if (d["league_id"], d["season_id"], d["team_id"]) not in tm or e["player_id"] not in pl:
            continue
        out.setdefault((e["player_id"], d["league_id"], d["season_id"]), (d["team_id"], e.get("keeper_value")))
    return out


def matchup_candidates(data_dir: str):
    for doc_id, d, _ in docs(data_dir, "schedule_feed", "schedule_doc_id"):
        if not isinstance(d, dict) or not is_int(d.get("league_id")) or not is_int(d.get("season_id")):
            continue
        arr = d.get("matchups") if isinstance(d.get("matchups"), list) else []
        for pos, m in enumerate(arr):
            if isinstance(m, dict) and is_int(m.get("matchup_id")) and is_int(m.get("period_id")):
                yield (doc_id, pos), d, m


def matchups(data_dir: str) -> dict[tuple, dict]:
    out = {}
    for _, d, m in matchup_candidates(data_dir):
        key = (d["league_id"], d["season_id"], m["matchup_id"])
        if key in out:
            continue
        g1 = m.get("team1_games_started") if isinstance(m.get("team1_games_started"), dict) else {}
        out[key] = {"period_id": m["period_id"], "is_playoff": m.get("is_playoff", False),
                    "is_bye_week": m.get("is_bye_week", False), "team1_id": m.get("team1_id"),
                    "team2_id": m.get("team2_id"), "winner_id": m.get("winner_id"),
                    "team1_score": m.get("team1_score"), "team2_score": m.get("team2_score"),
                    "team1_gs_value": g1.get("value")}
    return out


def matchup_categories(data_dir: str) -> dict[tuple, tuple]:
    """All candidate results in one list, of which the earliest per key is looked up."""
    offered = [((d["league_id"], d["season_id"], m["matchup_id"], *result[:2]), result[2:])
               for _, d, m in matchup_candidates(data_dir) for result in matchup_results(m)]
    return dict(reversed(offered))


def matchup_results(m: dict) -> list[tuple]:
    """(team, category, value, result) of one matchup, first team first."""
    if m.get("is_bye_week") is True:
        return [(m.get("team1_id"), "BYE", None, "BYE")]
    found = dict(nodes(m))
    named = sorted(p for p, v in found.items() if len(p) == 3 and p[2] == "category" and v is not None
                   and p[0] in ("team1_categories", "team2_categories") and is_int(p[1]))
    values = [found.get(p[:2] + ("value",)) for p in named]
    return [(m.get(p[0].replace("categories", "id")), found[p], float(v) if is_num(v) else None, found.get(p[:2] + ("result",)))
            for p, v in zip(named, values)]
