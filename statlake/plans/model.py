"""The fourteen load tables of one run, built from the raw feeds.

:class:`LoadTables` builds each table on first use.  Parent tables that
many children read (players, leagues, teams) are materialised once in the
shared checkpoint folder, so the feed is parsed for them only once per run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, cut_lineage, run_concurrently
from ..sources.feeds import read_feed, spread
from ..sources.files import read_json_array_files, read_json_documents, read_scenario_csv_lines
from . import league as L
from . import players as P
from . import summary as S
from . import vocab

LOG = logging.getLogger("statlake")


@dataclass
class Feeds:
    """The raw feeds of one load, as DataFrames."""

    player_feed: DataFrame
    league_feed: DataFrame
    roster_feed: DataFrame
    schedule_feed: DataFrame
    summary_csv_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        return cls(*(read_feed(spark, data_dir, n) for n in
                     ("player_feed", "league_feed", "roster_feed", "schedule_feed", "summary_csv_lines")))

    @classmethod
    def read_files(cls, spark: SparkSession, root: str) -> "Feeds":
        """The feeds of a folder of raw files; one without files is warned about and stays empty.

        ``players/*.json`` hold arrays of players, ``leagues/``, ``rosters/`` and
        ``schedules/`` one document per file, and ``summaries/`` CSV files in
        folders named after their scenario.  Files arrive in the order of their names.
        """
        root = root.rstrip("/")
        feeds = cls(
            read_json_array_files(spark, [("players", f"{root}/players/*.json")]),
            read_json_documents(spark, f"{root}/leagues/*.json", "league_doc_id"),
            read_json_documents(spark, f"{root}/rosters/*.json", "roster_doc_id"),
            read_json_documents(spark, f"{root}/schedules/*.json", "schedule_doc_id"),
            read_scenario_csv_lines(spark, f"{root}/summaries", vocab.SCENARIOS))
        for field_ in fields(feeds):
            if getattr(feeds, field_.name).isEmpty():
                LOG.warning("%s: no source files under %s", field_.name, root)
        return feeds


@dataclass
class LoadTables:
    """Lazily built load tables; ``season_id`` applies to player-derived rows.

    ``reads`` names the record payloads (of ``players.PAYLOADS``) that the tables
    to be built read.  The others are neither parsed nor stored.
    """

    feeds: Feeds
    season_id: int = vocab.DEFAULT_SEASON
    reads: tuple[str, ...] = P.PAYLOADS
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, season_id: int = vocab.DEFAULT_SEASON,
                 reads: tuple[str, ...] = P.PAYLOADS) -> "LoadTables":
        configure(spark)
        return cls(Feeds.read(spark, data_dir), season_id, reads)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def records(self) -> DataFrame:
        """The player feed parsed once (see :func:`parse_player_feed`), materialised with the payloads read."""
        unread = set(P.PAYLOADS) - set(self.reads)
        return self._get("records", lambda: cut_lineage(
            P.parse_player_feed(spread(self.feeds.player_feed, "record_id")).drop(*unread)))

    @property
    def players(self) -> DataFrame:
        return self._get("players", lambda: cut_lineage(P.build_players(self.records)))

    @property
    def batting(self) -> DataFrame:
        return self._get("player_stats_batting", lambda: P.build_stats(self.records, "batting", self.players, self.season_id))

    @property
    def pitching(self) -> DataFrame:
        return self._get("player_stats_pitching", lambda: P.build_stats(self.records, "pitching", self.players, self.season_id))

    @property
    def projections(self) -> DataFrame:
        return self._get("player_projections", lambda: P.build_projections(self.records, self.players, self.season_id))

    @property
    def valuations(self) -> DataFrame:
        return self._get("player_valuations", lambda: P.build_valuations(self.records, self.players, self.season_id))

    @property
    def valuation_details(self) -> DataFrame:
        return self._get("player_valuation_details", lambda: P.build_valuation_details(
            self.records, self.valuations, self.players, self.season_id))

    @property
    def leagues(self) -> DataFrame:
        return self._get("leagues", lambda: cut_lineage(L.build_leagues(self.feeds.league_feed)))

    @property
    def scoring_categories(self) -> DataFrame:
        return self._get("league_scoring_categories", lambda: L.build_scoring_categories(self.feeds.league_feed))

    @property
    def teams(self) -> DataFrame:
        return self._get("teams", lambda: cut_lineage(L.build_teams(self.feeds.roster_feed, self.leagues)))

    @property
    def roster_slots(self) -> DataFrame:
        return self._get("roster_slots", lambda: L.build_roster_slots(self.feeds.roster_feed, self.teams, self.players))

    @property
    def assignments(self) -> DataFrame:
        return self._get("player_fantasy_assignments", lambda: L.build_fantasy_assignments(
            self.feeds.roster_feed, self.teams, self.players))

    @property
    def matchups(self) -> DataFrame:
        return self._get("matchups", lambda: L.build_matchups(self.feeds.schedule_feed))

    @property
    def matchup_categories(self) -> DataFrame:
        return self._get("matchup_categories", lambda: L.build_matchup_categories(self.feeds.schedule_feed))

    @property
    def position_summary(self) -> DataFrame:
        return self._get("position_summary", lambda: S.build_position_summary(self.feeds.summary_csv_lines))

    def prepare(self) -> "LoadTables":
        """Materialise the shared parent tables, independent ones as concurrent jobs."""
        run_concurrently([lambda: self.players, lambda: self.teams])
        self.valuations
        return self

    def store(self) -> "LoadTables":
        """Materialise every table, for runs that read the tables more than once."""
        self.prepare()

        def task(name: str):
            def run():
                self._cache[name] = cut_lineage(self.table(name))
            return run

        run_concurrently([task(name) for name in vocab.LOAD_TABLES if name not in ("players", "leagues", "teams")])
        return self

    def table(self, name: str) -> DataFrame:
        """A load table by its table name."""
        attr = {
            "players": "players", "player_stats_batting": "batting", "player_stats_pitching": "pitching",
            "player_projections": "projections", "player_valuations": "valuations",
            "player_valuation_details": "valuation_details", "leagues": "leagues",
            "league_scoring_categories": "scoring_categories", "teams": "teams", "roster_slots": "roster_slots",
            "player_fantasy_assignments": "assignments", "matchups": "matchups",
            "matchup_categories": "matchup_categories", "position_summary": "position_summary",
        }[name]
        return getattr(self, attr)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in vocab.LOAD_TABLES}

    def offered(self) -> DataFrame:
        """How many candidate rows each table is offered, repeated keys included.

        Rows of players and teams that do not exist are no candidates where the
        table excludes them.  Counts per player come before the join with the
        players, so a player with many rows adds one row to it.
        """
        f = self.feeds
        players = self.players.select(F.col("id_espn").alias("player_id"))
        recs = self.records
        periods = P.period_rows(recs, self.season_id)
        slots = L.slot_candidates(f.roster_feed)
        rows = F.count(F.lit(1)).alias("rows")

        def of_players(cands: DataFrame) -> DataFrame:
            return cands.groupBy("player_id").agg(rows).join(players, "player_id", "left_semi")

        owned = slots.groupBy("player_id", *L.TEAM_KEY).agg(rows)
        counted = {
            "players": P.player_candidates(recs),
            "player_stats_batting": of_players(periods.where(F.col("player_type") == "batter")),
            "player_stats_pitching": of_players(periods.where(F.col("player_type") != "batter")),
            "player_projections": of_players(P.projection_candidates(recs, self.season_id)),
            "player_valuations": of_players(P.valuation_candidates(recs, self.season_id)),
            "player_valuation_details": of_players(P.valuation_detail_candidates(recs, self.season_id)),
            "leagues": L.league_docs(f.league_feed),
            "league_scoring_categories": L.scoring_category_candidates(f.league_feed),
            "teams": L.team_candidates(f.roster_feed).join(self.leagues.select("league_id"), "league_id", "left_semi"),
            "roster_slots": slots,
            "player_fantasy_assignments": L.existing(owned, self.teams, self.players),
            "matchups": L.matchup_candidates(f.schedule_feed),
            "matchup_categories": L.matchup_category_candidates(f.schedule_feed),
            "position_summary": S.summary_rows(f.summary_csv_lines),
        }
        totals = [df.agg((F.sum("rows") if "rows" in df.columns else F.count(F.lit(1))).alias("n")).select(
            F.lit(name).alias("table_name"), F.coalesce("n", F.lit(0)).alias("offered_rows")) for name, df in counted.items()]
        return reduce(DataFrame.unionByName, totals)
