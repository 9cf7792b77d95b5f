"""What the declared foreign keys imply: orphans, deletions that cascade, and what a deletion would do."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import keep_first
from ..session import cut_lineage
from ..spec import TABLES, ForeignKey
from . import league as L
from . import players as P
from . import vocab
from .model import LoadTables

# Foreign keys checked for orphans, as (child table, column).
ORPHAN_KEYS = [
    ("roster_slots", "player_id"), ("player_fantasy_assignments", "player_id"), ("player_stats_batting", "player_id"),
    ("player_stats_pitching", "player_id"), ("player_projections", "player_id"), ("player_valuations", "player_id"),
    ("roster_slots", "team_id"), ("player_fantasy_assignments", "team_id"), ("matchup_categories", "team_id"),
    ("matchups", "team1_id"), ("matchups", "team2_id"), ("matchups", "winner_id"),
    ("teams", "league_id"), ("league_scoring_categories", "league_id"), ("matchups", "league_id"),
]
PARENT_KEYS = {"players": "id_espn", "leagues": "league_id", "teams": "team_id", "player_valuations": "id"}


def _key(column: str, scope: tuple[str, ...]) -> Column:
    """A key in the same shape for every parent; players and leagues have no league and season around them."""
    league, season = (F.col(c) if c in scope else F.lit(None) for c in ("league_id", "season_id"))
    return F.struct(league.cast("bigint").alias("league_id"), season.cast("int").alias("season_id"),
                    F.col(column).cast("bigint").alias("id"))


def _scope(parent: str) -> tuple[str, ...]:
    return ("league_id", "season_id") if parent == "teams" else ()


def _fk(table: str, column: str) -> ForeignKey:
    return next(fk for fk in TABLES[table].foreign_keys if fk.column == column)


def child_keys(t: LoadTables) -> dict[str, DataFrame]:
    """The keys of child tables computed without their parent-existence filters, repeated rows still resolved."""
    f = t.feeds
    slots = cut_lineage(L.slot_candidates(f.roster_feed).select("player_id", *L.TEAM_KEY, *L.SLOT_ORDER))
    return {
        "roster_slots": slots.select(*L.SLOT_KEY).distinct(),
        "player_fantasy_assignments": keep_first(slots, ["player_id", "league_id", "season_id"], L.SLOT_ORDER, keys_not_null=True),
        "player_stats_batting": P.stat_candidates(t.records, "batting", t.season_id),
        "player_stats_pitching": P.stat_candidates(t.records, "pitching", t.season_id),
        "player_projections": P.projection_candidates(t.records, t.season_id).select(*P.PROJECTION_KEY).distinct(),
        "player_valuations": P.valuation_candidates(t.records, t.season_id).select(*P.VALUATION_KEY).distinct(),
        "matchup_categories": t.matchup_categories,
        "matchups": t.matchups,
        "teams": L.team_candidates(f.roster_feed).select(*L.TEAM_KEY).distinct(),
        "league_scoring_categories": t.scoring_categories,
    }


def find_orphans(t: LoadTables, children: dict[str, DataFrame] | None = None) -> DataFrame:
    """Child rows whose key names no parent, before orphans are dropped (or in given tables).

    One row per (foreign_key, league_id, missing_id) with their number; ``league_id`` is set where a key holds
    within a league only, and NULL keys are exempt.  Parents and children send their keys into one aggregation,
    which shows the keys without a parent, so no table is joined and each is read once.
    """
    children = child_keys(t) if children is None else children
    labels = [f"{table}.{column}" for table, column in ORPHAN_KEYS]
    parts = [t.table(parent).select(F.lit(parent).alias("parent"), _key(PARENT_KEYS[parent], _scope(parent)).alias("key"),
                                    F.lit(None).cast("string").alias("label")) for parent in ("players", "leagues", "teams")]
    for table in dict.fromkeys(table for table, _ in ORPHAN_KEYS):
        fks = [_fk(table, column) for child, column in ORPHAN_KEYS if child == table]
        named = F.array(*[F.struct(F.lit(fk.parent).alias("parent"), _key(fk.column, fk.scope).alias("key"),
                                   F.lit(f"{table}.{fk.column}").alias("label")) for fk in fks])
        parts.append(children[table].select(F.inline(named)).where("key.id is not null"))
    counts = [F.count_if(F.col("label") == label).alias(label) for label in labels]
    keys = reduce(DataFrame.unionByName, parts).groupBy("parent", "key").agg(F.count_if(F.col("label").isNull()).alias("parents"), *counts)
    found = F.array(*[F.struct(F.lit(label).alias("foreign_key"), F.col(f"`{label}`").alias("n")) for label in labels])
    missing = keys.where("parents = 0").select("key", F.inline(found)).where("n > 0")
    return missing.groupBy("foreign_key", F.col("key.league_id").alias("league_id"), F.col("key.id").alias("missing_id")).agg(
        F.sum("n").alias("child_rows"))


def delete_rows(tables: dict[str, DataFrame], doomed: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows of any tables with all that their foreign keys take along.

    ``doomed`` names rows by table, each with columns that identify them.  Dependants go, lose the reference, or
    forbid the deletion, as their key declares.  Returns the tables that are left, and per table the rows before and
    after.  Raises if a row that stays forbids the deletion; nothing is stored before that is known.
    """
    after, totals, gone = {}, [], {}
    parents = {name: {fk.parent for fk in TABLES[name].foreign_keys if fk.parent != name} for name in tables}
    needed = set().union(*parents.values())
    for name in (n for n in TopologicalSorter(parents).static_order() if n in tables):
        rows, removed, blocked, cleared = tables[name], F.lit(False), F.lit(False), {}
        marks = [("delete", None, doomed[name].distinct(), doomed[name].columns)] if name in doomed else []
        for fk in TABLES[name].foreign_keys:
            if fk.parent in gone:
                key = [*fk.scope, fk.column]
                marks.append((fk.on_delete, fk.column, gone[fk.parent].select(*fk.scope, F.col(fk.parent_column).alias(fk.column)).distinct(), key))
        for i, (action, column, keys, on) in enumerate(marks):
            rows = rows.join(keys.withColumn(f"_gone{i}", F.lit(True)), on, "left")
            hit = F.col(f"_gone{i}").isNotNull()
            if action == "block":
                blocked = blocked | hit
            elif action == "clear":
                cleared[column] = cleared.get(column, F.lit(False)) | hit
            else:
                removed = removed | hit
        columns = [F.when(~cleared[c], F.col(f"`{c}`")).alias(c) if c in cleared else F.col(f"`{c}`") for c in tables[name].columns]
        after[name] = rows.where(~removed).select(*columns)
        if marks and name in needed:
            used = {c for child in tables for fk in TABLES[child].foreign_keys if fk.parent == name for c in (*fk.scope, fk.parent_column)}
            gone[name] = cut_lineage(rows.where(removed).select(*sorted(used)))
        totals.append(rows.agg(F.count("*").alias("rows_before"), F.count_if(~removed).alias("rows_after"),
                               F.count_if(~removed & blocked).alias("blocked")).select(F.lit(name).alias("table_name"), "*"))
    counts = cut_lineage(reduce(DataFrame.unionByName, totals))
    refusing = [r["table_name"] for r in counts.where("blocked > 0").collect()]  # a row per table
    if refusing:
        raise ValueError(f"delete refused: rows of {', '.join(sorted(refusing))} that stay still name a removed row")
    return after, counts.drop("blocked")


def cascade_delete(t: LoadTables, deleted_players: DataFrame | None = None, deleted_leagues: DataFrame | None = None,
                   deleted_teams: DataFrame | None = None,
                   deleted_valuations: DataFrame | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete players (id_espn), leagues (league_id), teams (their three key columns) or valuations (id).

    Without ``deleted_players``, players whose status is exactly retired go.  See :func:`delete_rows`.
    """
    if deleted_players is None:
        deleted_players = t.players.where(F.col("status").eqNullSafe("retired")).select("id_espn")
    doomed = {"players": (deleted_players, ["id_espn"]), "leagues": (deleted_leagues, ["league_id"]),
              "teams": (deleted_teams, L.TEAM_KEY), "player_valuations": (deleted_valuations, ["id"])}
    return delete_rows(t.all(), {n: df.select(*key) for n, (df, key) in doomed.items() if df is not None})


def _dependants(tables: dict[str, DataFrame], root: str, parent: str, rows: DataFrame) -> Iterator[DataFrame]:
    """The key of the root row for every row that goes with it; ``rows`` are the parent's, with that key as ``root``.

    A table that names the root itself is counted by that, the others through the table between.
    """
    for child, df in tables.items():
        fks = TABLES[child].foreign_keys
        own = next((fk for fk in fks if fk.parent == root and fk.on_delete == "cascade"), None)
        to_parent = next((fk for fk in fks if fk.parent == parent and fk.on_delete == "cascade"), None)
        if to_parent is None or parent != root and own:
            continue
        if parent == root:
            found = df.withColumn("root", _key(own.column, own.scope))
        else:
            up = rows.select(*to_parent.scope, F.col(to_parent.parent_column).alias(to_parent.column), "root")
            found = df.join(up, [*to_parent.scope, to_parent.column])
        yield found.select("root")
        yield from _dependants(tables, root, child, found)


def deletion_impact(t: LoadTables) -> DataFrame:
    """For every player, league, team and valuation, what deleting it would do.

    ``removed_rows`` would go with it, ``cleared_rows`` lose their reference, and ``blocking_rows`` forbid the
    deletion.  A row that names a parent in several columns counts once.  ``league_id`` and ``season_id`` are set for
    teams, whose ids hold within them.  All keys meet in one aggregation.
    """
    tables = {name: t.table(name) for name in vocab.LOAD_TABLES}

    def part(parent: str, what: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(parent).alias("parent_table"), F.col("root").alias("key"), F.lit(what).alias("what"))

    parts = []
    for parent, column in PARENT_KEYS.items():
        parts.append(part(parent, "parent", tables[parent].select(_key(column, _scope(parent)).alias("root"))))
        parts += [part(parent, "cascade", rows) for rows in _dependants(tables, parent, parent, tables[parent])]
        for child, df in tables.items():
            for action in ("clear", "block"):
                fks = [fk for fk in TABLES[child].foreign_keys if fk.parent == parent and fk.on_delete == action]
                if fks:
                    named = F.array_distinct(F.array(*[_key(fk.column, fk.scope) for fk in fks]))
                    parts.append(part(parent, action, df.select(F.explode(named).alias("root"))))
    counts = reduce(DataFrame.unionByName, parts).where("key.id is not null").groupBy("parent_table", "key").agg(
        *[F.count_if(F.col("what") == what).alias(name) for what, name in (
            ("parent", "parents"), ("cascade", "removed_rows"), ("clear", "cleared_rows"), ("block", "blocking_rows"))])
    return counts.where("parents > 0").select("parent_table", "key.league_id", "key.season_id", F.col("key.id").alias("parent_id"),
                                              "removed_rows", "cleared_rows", "blocking_rows")
