"""Plan checks: table plans stay on the JVM and never window a whole table in one task."""

from __future__ import annotations

import re

import pytest

from statlake.plans import reports as R
from statlake.plans.model import LoadTables


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return LoadTables.from_dir(spark, sf0001)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["players", "player_stats_batting", "player_stats_pitching", "player_projections",
                                  "player_valuation_details", "teams", "roster_slots", "player_fantasy_assignments",
                                  "matchup_categories", "position_summary"])
def test_load_tables_have_no_python_udfs(tables, name):
    plan = _plan(tables.table(name))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_unpartitioned_window_over_table_data(tables):
    for df in [tables.table("player_valuations"), R.positional_rankings(tables.valuations),
               R.stat_leaders(tables.batting, tables.pitching)]:
        for line in _plan(df).splitlines():
            if re.search(r"\bWindow \[", line) and "WindowGroupLimit" not in line:
                # A window either has partition keys, or runs over per-partition counts only.
                assert re.search(r"\], \[[^\]]+\], \[", line) or "_part" in line, line


def test_leaders_limit_rows_before_the_shuffle(tables):
    plan = _plan(R.stat_leaders(tables.batting, tables.pitching))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stat_columns_come_from_one_parse(spark, sf0001):
    """Looking up each of the many columns in a map of the period took most of a load's time."""
    from statlake.plans import players as P

    feed = spark.read.parquet(f"{sf0001}/player_feed.parquet")
    periods = P.period_rows(feed).select("player_id", "season_id", "stat_period", "record_id", "period_text")
    for kind in ("batting", "pitching"):
        plan = P._stat_table(periods.limit(0), kind, False)._jdf.queryExecution().analyzed().toString()
        assert "element_at" not in plan.splitlines()[0] and "_p#" in plan.splitlines()[0]
