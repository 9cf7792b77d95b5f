"""A full load run: tables written together, published by pointer, repeatable."""

from __future__ import annotations

import tempfile
import time

import pytest

from statlake import jobs
from statlake.plans import publish as W
from statlake.plans import vocab
from statlake.plans.model import LoadTables
from statlake.session import run_concurrently


def test_load_local_publishes_whole_runs_and_repeats(spark, sf0001):
    root = tempfile.mkdtemp(prefix="load-")
    first = {r["table_name"]: (r["offered_rows"], r["kept_rows"]) for r in jobs.load_local(spark, sf0001, target_root=root).collect()}
    assert set(first) == set(vocab.LOAD_TABLES)
    assert all(kept <= offered for offered, kept in first.values())
    run1 = W.read_pointer(spark, root)
    players = spark.read.parquet(f"{root}/{run1}/players")
    assert players.count() == first["players"][1]
    assert {"created_at", "updated_at"} <= set(players.columns)
    assert players.select("created_at").distinct().count() == 1
    rejects = spark.read.parquet(f"{root}/{run1}/rejects")
    assert sorted(rejects.collect()) == sorted(jobs.load_rejects(spark, sf0001).collect())
    assert spark.read.parquet(f"{root}/{run1}/key_drift").columns == ["file_name", "level", "unknown_keys"]
    second = {r["table_name"]: (r["offered_rows"], r["kept_rows"]) for r in jobs.load_local(spark, sf0001, target_root=root).collect()}
    run2 = W.read_pointer(spark, root)
    assert run2 != run1 and second == first
    for name in ["players", "player_valuations", "roster_slots"]:
        a = spark.read.parquet(f"{root}/{run1}/{name}").drop("created_at", "updated_at")
        b = spark.read.parquet(f"{root}/{run2}/{name}").drop("created_at", "updated_at")
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_jobs_store_only_the_payloads_they_read(spark, sf0001):
    base = {"record_id", "feed", "file_name", "pulled_at", "is_object", "violations", "player"}
    assert set(LoadTables.from_dir(spark, sf0001, reads=()).records.columns) == base
    assert set(LoadTables.from_dir(spark, sf0001, reads=jobs.PERIODS).records.columns) == base | {"player_type", "periods"}


def test_the_first_failure_cancels_the_other_jobs(spark):
    def fail():
        time.sleep(2)
        raise ValueError("cannot be written")

    def endless():
        return spark.range(10**15).selectExpr("sum(id % 7)").collect()

    with pytest.raises(ValueError, match="cannot be written"):
        run_concurrently([endless, fail])
