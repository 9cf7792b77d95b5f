"""Manifest log and object store checks against a plain-Python model, plus a publish round trip."""

from __future__ import annotations

import hashlib
import os
import tempfile

import pytest

import sequential_model as M
from conftest import data_dirs
from statlake.plans import publish as W
from statlake.plans import vocab
from statlake.plans.model import LoadTables

DIRS = data_dirs()


def _current(log: list[dict]) -> dict:
    out, versions = {}, {}
    for e in sorted(log, key=lambda e: e["entry_id"]):
        key = (e["bucket"], e["table_name"])
        out[key] = e
        versions[key] = versions.get(key, 0) + 1
    return {k: (v, versions[k]) for k, v in out.items()}


def _status(entry, obj) -> str:
    if entry is None:
        return "no_manifest"
    if obj is None:
        return "unreadable"
    content = obj["content"]
    if len(content) != entry["size_bytes"]:
        return "size_mismatch"
    if content[:4] != b"PAR1":
        return "bad_magic"
    if hashlib.sha256(content).hexdigest() != entry["sha256"].lower():
        return "digest_mismatch"
    return "ok"


@pytest.mark.parametrize("data_dir", DIRS, ids=[d.rsplit("/", 1)[-1] for d in DIRS])
def test_current_manifest(spark, data_dir):
    log = M.rows(data_dir, "manifest_log")
    got = {(r["bucket"], r["table_name"]): (r["entry_id"], r["etag"], r["versions"])
           for r in W.current_manifest(spark.read.parquet(f"{data_dir}/manifest_log.parquet")).collect()}
    assert got == {k: (v["entry_id"], v["etag"], n) for k, (v, n) in _current(log).items()}


@pytest.mark.parametrize("data_dir", DIRS, ids=[d.rsplit("/", 1)[-1] for d in DIRS])
def test_verify_totals_and_unreferenced(spark, data_dir):
    log = M.rows(data_dir, "manifest_log")
    objs = {(o["bucket"], o["object_key"]): o for o in M.rows(data_dir, "stored_objects")}
    cur = _current(log)
    expected = {}
    for b in {e["bucket"] for e in log}:
        names = set(vocab.LOAD_TABLES) | {t for (bb, t) in cur if bb == b}
        for name in names:
            entry = cur.get((b, name), (None, 0))[0]
            obj = objs.get((b, entry["object_key"])) if entry else None
            expected[(b, name)] = _status(entry, obj)
    manifest_log = spark.read.parquet(f"{data_dir}/manifest_log.parquet")
    stored = spark.read.parquet(f"{data_dir}/stored_objects.parquet")
    verification = W.verify_artifacts(manifest_log, stored)
    got = {(r["bucket"], r["table_name"]): r["status"] for r in verification.collect()}
    assert got == expected
    totals = {r["bucket"]: r.asDict() for r in W.artifact_totals(manifest_log, stored, verification).collect()}
    for b in {e["bucket"] for e in log}:
        entries = [v for (bb, _), (v, _) in cur.items() if bb == b]
        assert totals[b]["files"] == len(entries)
        assert totals[b]["total_bytes"] == sum(e["size_bytes"] for e in entries)
        assert totals[b]["passed"] == sum(1 for (bb, _), s in expected.items() if bb == b and s == "ok")
        assert totals[b]["failed"] == sum(1 for (bb, _), s in expected.items() if bb == b and s != "ok")
    named_now = {(b, v["object_key"]) for (b, _), (v, _) in cur.items()}
    named_ever = {(e["bucket"], e["object_key"]) for e in log}
    exp_loose = {}
    for key, o in objs.items():
        if key in named_now:
            continue
        kind = "temporary" if o["object_key"].startswith("tmp/") else ("superseded" if key in named_ever else "unlisted")
        exp_loose[o["object_uri"]] = (kind, len(o["content"]))
    got_loose = {r["object_uri"]: (r["kind"], r["size"]) for r in W.unreferenced_objects(manifest_log, stored).collect()}
    assert got_loose == exp_loose


def test_republishing_replaces_a_tables_manifest_rows(spark, sf0001):
    from statlake.plans.model import LoadTables

    base = tempfile.mkdtemp(prefix="republish-")
    t = LoadTables.from_dir(spark, sf0001)
    W.export_typed_parquet({"teams": t.teams, "leagues": t.leagues}, f"{base}/export")
    run1 = W.current_export(spark, f"{base}/export")
    first = W.publish_with_manifest(spark, run1, ["teams", "leagues"], f"{base}/store", "b", "e", f"{base}/manifest")
    keys1 = {r["object_key"] for r in first.where("table_name = 'teams'").collect()}
    W.export_typed_parquet({"teams": t.teams}, f"{base}/export")
    run2 = W.current_export(spark, f"{base}/export")
    assert run2 != run1
    second = W.publish_with_manifest(spark, run2, ["teams"], f"{base}/store", "b", "e", f"{base}/manifest")
    keys2 = {r["object_key"] for r in second.where("table_name = 'teams'").collect()}
    assert keys2 and not keys1 & keys2
    assert second.where("table_name = 'leagues'").count() == first.where("table_name = 'leagues'").count()
    assert sum(r["row_count"] for r in second.where("table_name = 'teams'").collect()) == t.teams.count()
    with pytest.raises(FileNotFoundError):
        W.publish_with_manifest(spark, run2, ["teams", "players"], f"{base}/store", "b", "e", f"{base}/manifest")


def test_same_rows_counts_repeated_rows_and_nulls(spark):
    def rows(*values):
        return spark.createDataFrame(list(values), "`a/b` int, c string")

    left = rows((1, "x"), (1, "x"), (None, None))
    assert W.same_rows(left, rows((None, None), (1, "x"), (1, "x")))
    assert not W.same_rows(left, rows((1, "x"), (None, None), (None, None)))
    assert not W.same_rows(left, rows((1, "x"), (None, None)))
    assert not W.same_rows(rows(), left) and W.same_rows(rows(), rows())


def test_stored_tables_are_built_once(spark, sf0001):
    tables = LoadTables.from_dir(spark, sf0001).store().all()
    plans = {name: df._jdf.queryExecution().executedPlan().toString() for name, df in tables.items()}
    assert [name for name, plan in plans.items() if "ExistingRDD" not in plan or "Join" in plan or "Aggregate" in plan] == []
