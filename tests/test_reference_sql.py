"""Jobs compared with their reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from conftest import data_dirs
from statlake import jobs
from statlake.oracle_sql import ORACLE_SQL

DIRS = data_dirs()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["manifest_log", "stored_objects"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("data_dir", DIRS, ids=[d.rsplit("/", 1)[-1] for d in DIRS])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, data_dir).collect()]
    expected = _duck(data_dir, ORACLE_SQL[name])
    assert sorted(got, key=repr) == sorted(expected, key=repr)
