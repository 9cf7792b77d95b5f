"""Projection payload reads and coverage checks against plain Python."""

from __future__ import annotations

import json

from statlake.plans import players as P
from statlake.plans import reports as R
from statlake.plans import vocab
from statlake.plans.model import LoadTables


def test_projection_field_values(spark, sf001):
    t = LoadTables.from_dir(spark, sf001)
    key = ["player_id", "season_id", "projection_source", "projection_period", "player_type"]
    payloads = {tuple(r[k] for k in key): json.loads(r["projections"]) for r in t.projections.collect()}
    got = {tuple(r[k] for k in key): (r["value"], r["length"]) for r in R.projection_field_values(t.projections).collect()}
    assert set(got) == set(payloads)
    for k, p in payloads.items():
        v = p.get("value") if isinstance(p, dict) else None
        expected_value = None if v is None else (v if isinstance(v, str) else json.dumps(v))
        value = got[k][0]
        if isinstance(v, (dict, list)):
            assert json.loads(value) == v
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            assert float(value) == float(v)
        else:
            assert value == expected_value, k
        assert got[k][1] == (len(p) if isinstance(p, list) else None)


def test_projection_payloads_of_every_json_kind(spark):
    """Records made up for the test: absent, null and empty payloads give no projection, scalars keep their JSON text."""
    key, label = vocab.FANGRAPHS_PERIODS[0]
    payloads = ["", f'"{key}": null', f'"{key}": {{}}', f'"{key}": 0', f'"{key}": 5', f'"{key}": "x"', f'"{key}": {{"HR": 1}}']
    docs = [(i, "hitters", "f", None, f'{{"id_espn": {i}, "name": "n", "stats": {{"fangraphs": {{{p}}}}}}}') for i, p in enumerate(payloads)]
    feed = spark.createDataFrame(docs, "record_id long, feed string, file_name string, pulled_at timestamp, doc string")
    rows = P.projection_candidates(feed).select("record_id", "projection_period", "projections").collect()
    assert sorted(tuple(r) for r in rows) == [(4, label, "5"), (5, label, '"x"'), (6, label, '{"HR":1}')]
