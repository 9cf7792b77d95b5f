"""Loading feeds delivery by delivery, each run reading only what is new.

Between runs a load keeps its state: the winning row of every unique key, before rows
without a parent are left out.  Deliveries come in arrival order, so where the first
arrival wins a stored row stays, and where the last one wins a new row replaces it.
Each run then leaves out orphans anew, so a row whose player or team comes later is
in the tables from then on.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import keep_first
from . import league as L
from . import players as P
from .model import Feeds, LoadTables

#: Column that numbers the rows of each feed in arrival order.
ARRIVAL = {"player_feed": "record_id", "league_feed": "league_doc_id", "roster_feed": "roster_doc_id",
           "schedule_feed": "schedule_doc_id"}

FIRST_WINS = {
    "leagues": ["league_id"], "league_scoring_categories": ["league_id", "stat_type", "stat_id"],
    "teams": L.TEAM_KEY, "roster_slots": L.SLOT_KEY, "matchups": L.MATCHUP_KEY, "matchup_categories": L.CATEGORY_KEY,
    "player_projections": P.PROJECTION_KEY, "player_valuations": P.VALUATION_KEY,
    "player_valuation_details": [*P.VALUATION_KEY, "stat_category"], "position_summary": ["file_name", "position"],
}
LAST_WINS = {"player_stats_batting": P.STAT_KEY, "player_stats_pitching": P.STAT_KEY}


def new_rows(feeds: Feeds, last: dict[str, int], state: dict[str, DataFrame]) -> Feeds:
    """The rows that came after the last ones taken in, and summary files not taken in yet.

    A summary file arrives whole, so one with stored rows holds nothing new.
    """
    later = {name: getattr(feeds, name).where(F.col(column) > last[name]) for name, column in ARRIVAL.items() if name in last}
    if "position_summary" in state:
        known = state["position_summary"].select("file_name").distinct()
        later["summary_csv_lines"] = feeds.summary_csv_lines.join(known, "file_name", "left_anti")
    return replace(feeds, **later)


def last_arrivals(feeds: Feeds, last: dict[str, int]) -> dict[str, int]:
    """The greatest arrival number per feed, earlier ones included."""
    found = {name: getattr(feeds, name).agg(F.max(column)).first()[0] for name, column in ARRIVAL.items()}
    return last | {name: n for name, n in found.items() if n is not None}


def _new_players(records: DataFrame, known: DataFrame | None) -> DataFrame:
    """Players of new records whose ids no stored player has; rejected records block nobody."""
    if known is None:
        return P.build_players(records)
    for key in ("id_espn", "id_xmlbam"):
        taken = known.select(F.col(key).alias("_taken"))
        records = records.join(taken, F.col(f"player.{key}") == F.col("_taken"), "left_anti")
    return P.build_players(records)


def _winners(t: LoadTables) -> dict[str, DataFrame]:
    """Winning rows of the tables that have parents, before rows without a parent are left out."""
    f = t.feeds
    return {
        "roster_slots": keep_first(L.slot_candidates(f.roster_feed), L.SLOT_KEY, L.SLOT_ORDER, keys_not_null=True),
        "player_stats_batting": P.stat_candidates(t.records, "batting", t.season_id),
        "player_stats_pitching": P.stat_candidates(t.records, "pitching", t.season_id),
        "player_projections": keep_first(P.projection_candidates(t.records, t.season_id), P.PROJECTION_KEY,
                                         ["record_id", "slot"], keys_not_null=True),
        "player_valuations": keep_first(P.valuation_candidates(t.records, t.season_id).drop("entry_text"),
                                        P.VALUATION_KEY, ["record_id", "entry_pos"], keys_not_null=True),
        "matchup_categories": t.matchup_categories,
        "matchups": t.matchups,
        "teams": keep_first(L.team_candidates(f.roster_feed), L.TEAM_KEY, ["roster_doc_id"], keys_not_null=True),
        "league_scoring_categories": t.scoring_categories,
    }


def merged_state(state: dict[str, DataFrame], new: LoadTables) -> dict[str, DataFrame]:
    """The state after the new rows; ``state`` is empty before the first run."""
    rows = _winners(new) | {
        "leagues": new.leagues, "position_summary": new.position_summary,
        "player_valuation_details": P.first_details(new.records, new.season_id)}
    players = _new_players(new.records, state.get("players"))
    merged = {"players": state["players"].unionByName(players) if state else players}
    for name, key in FIRST_WINS.items():
        merged[name] = rows[name] if not state else state[name].unionByName(
            rows[name].join(state[name].select(*key), key, "left_anti").select(*state[name].columns))
    for name, key in LAST_WINS.items():
        merged[name] = rows[name] if not state else rows[name].unionByName(
            state[name].join(rows[name].select(*key), key, "left_anti").select(*rows[name].columns))
    return merged


def tables_of(state: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The fourteen load tables: the state without orphans."""
    players = state["players"]
    ids = players.select(F.col("id_espn").alias("player_id"))
    teams = state["teams"].join(state["leagues"].select("league_id"), "league_id", "left_semi")
    slots = L.existing(state["roster_slots"], teams, players)
    valuations = P.number_valuations(state["player_valuations"].join(ids, "player_id", "left_semi"))
    return state | {
        "teams": teams.drop("roster_doc_id"),
        "roster_slots": slots.drop(*L.SLOT_ORDER),
        "player_fantasy_assignments": L.owners(slots),
        "player_stats_batting": state["player_stats_batting"].join(ids, "player_id", "left_semi"),
        "player_stats_pitching": state["player_stats_pitching"].join(ids, "player_id", "left_semi"),
        "player_projections": state["player_projections"].join(ids, "player_id", "left_semi").drop("record_id", "slot"),
        "player_valuations": valuations,
        "player_valuation_details": P.details_of(state["player_valuation_details"], valuations),
    }
