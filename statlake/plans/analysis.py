"""Analyses over several load tables: free agents, histories, moves, standings and forecasts.

A single player, team or league may hold a large share of all rows, so rows are
numbered with :func:`number_within_groups` and neighbours meet in joins on
(group, number); no window runs over a whole group that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import get, json_map, typed_fields
from ..functions.numbers import finite
from ..operators.dedup import keep_first, number_within_groups
from . import league as L
from . import summary as S
from .reports import CURRENT
from .vocab import DEFAULT_SEASON

TRACKED = ["pro_team", "status", "injury_status"]

# Stats whose forecasts are measured, per stat table.
FORECAST_STATS = {"batting": ["R", "HR", "RBI", "SBN", "OBP", "SLG"], "pitching": ["IP", "K", "QS", "SVHD", "ERA", "WHIP"]}


def all_play_standings(matchup_categories: DataFrame, matchups: DataFrame, scoring_categories: DataFrame) -> DataFrame:
    """Every team against all others of its league, in every period and category.

    A team's value beats each smaller value of the same league, period and
    category, or each greater one where the league scores the category in
    reverse.  A team with several values in one period counts with that of its
    first matchup.  Windows run over the distinct values of one league's teams.
    """
    group = ["league_id", "season_id", "period_id", "category"]
    values = matchup_categories.where(F.col("team_id").isNotNull() & finite(F.col("value")).isNotNull()) \
        .select(*L.MATCHUP_KEY, "team_id", "category", "value") \
        .join(matchups.select(*L.MATCHUP_KEY, "period_id"), L.MATCHUP_KEY)
    values = keep_first(values, [*group, "team_id"], ["matchup_id"], keys_not_null=True)
    counts = values.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("same"))
    whole = Window.partitionBy(*group)
    below = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*group, "value", "same", F.coalesce(F.sum("same").over(below), F.lit(0)).alias("below"),
                           F.sum("same").over(whole).alias("teams"))
    reverse = scoring_categories.where("is_reverse").select("league_id", F.col("name").alias("category"),
                                                            F.lit(True).alias("reverse")).distinct()
    above = F.col("teams") - F.col("below") - F.col("same")
    results = values.join(counts, [*group, "value"]).join(reverse, ["league_id", "category"], "left")
    return results.groupBy("league_id", "season_id", "team_id").agg(
        F.sum(F.when(F.col("reverse"), above).otherwise(F.col("below"))).alias("wins"),
        F.sum(F.when(F.col("reverse"), F.col("below")).otherwise(above)).alias("losses"),
        F.sum(F.col("same") - 1).alias("ties"))


def free_agents(leagues: DataFrame, valuations: DataFrame, assignments: DataFrame, players: DataFrame,
                valuation_type: str = "current", season_id: int = DEFAULT_SEASON, n: int = 10) -> DataFrame:
    """The ``n`` most valuable unowned players of every league and position.

    Players are ranked once per position.  A league that owns k players of a
    position finds its n best free ones among the first n + k, so each league
    reads that many ranks instead of the whole ranking.
    """
    valued = valuations.where((F.col("valuation_type") == valuation_type) & (F.col("season_id") == season_id)
                              & finite(F.col("total_dollars")).isNotNull())
    ranked = number_within_groups(valued.select("player_id", "primary_position", "total_dollars"), ["primary_position"],
                                  [F.desc("total_dollars"), "player_id"], "place")
    owned = assignments.where(F.col("season_id") == season_id).select("league_id", "player_id").distinct()
    taken = owned.join(ranked.select("player_id", "primary_position"), "player_id") \
        .groupBy("league_id", "primary_position").agg(F.count(F.lit(1)).alias("taken"))
    # The report has an entry for every league and position, so this product is no larger than the report.
    lists = leagues.select("league_id").crossJoin(ranked.where("place = 1").select("primary_position"))
    places = lists.join(taken, ["league_id", "primary_position"], "left").select(
        "league_id", "primary_position", F.explode(F.sequence(F.lit(1), F.coalesce("taken", F.lit(0)) + n)).alias("place"))
    free = places.join(ranked, ["primary_position", "place"]).join(owned, ["league_id", "player_id"], "left_anti")
    order = Window.partitionBy("league_id", "primary_position").orderBy("place")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return best.join(players.select(F.col("id_espn").alias("player_id"), "name"), "player_id", "left").select(
        "league_id", "primary_position", "rank", "player_id", "name", "total_dollars")


def player_history(player_feed: DataFrame) -> DataFrame:
    """Periods in which a player's professional team, status and injury status stayed the same.

    Records count in the order they were pulled, so a late one takes its place
    in the past.  Values that come back later open a new period.
    """
    doc = json_map("doc")
    records = player_feed.where(F.col("id_espn").isNotNull()).select(
        "id_espn", "pulled_at", "record_id", doc.alias("m")).select(
        "id_espn", "pulled_at", "record_id", *[get(F.col("m"), c).alias(c) for c in TRACKED])
    numbered = number_within_groups(records, ["id_espn"], ["pulled_at", "record_id"], "place")
    state = F.struct(*TRACKED)
    before = numbered.select("id_espn", (F.col("place") + 1).alias("place"), state.alias("before"))
    starts = numbered.join(before, ["id_espn", "place"], "left").where(
        F.col("before").isNull() | ~state.eqNullSafe(F.col("before"))).drop("before", "record_id")
    periods = number_within_groups(starts, ["id_espn"], ["place"], "period_no")
    following = periods.select("id_espn", (F.col("period_no") - 1).alias("period_no"), F.col("pulled_at").alias("valid_to"),
                               F.col("place").alias("end"))
    totals = numbered.groupBy("id_espn").agg(F.count(F.lit(1)).alias("total"))
    return periods.join(following, ["id_espn", "period_no"], "left").join(totals, "id_espn").select(
        "id_espn", F.col("period_no").cast("int").alias("period_no"), *TRACKED, F.col("pulled_at").alias("valid_from"), "valid_to",
        (F.coalesce("end", F.col("total") + 1) - F.col("place")).alias("records"))


def roster_moves(roster_feed: DataFrame) -> DataFrame:
    """Players added, dropped or moved to another slot between successive pulls of a team.

    Each rostered player is offered to its own document as the new slot and to
    the team's next document as the old one; where both agree nothing moved.
    """
    docs = L.roster_docs(roster_feed).select("roster_doc_id", "pulled_at", *[F.col(f"t.{c}").alias(c) for c in L.TEAM_KEY])
    docs = number_within_groups(docs, L.TEAM_KEY, ["pulled_at", "roster_doc_id"], "place")
    slots = L.slot_candidates(roster_feed).select(*L.SLOT_ORDER, "player_id", "lineup_slot")
    slots = keep_first(slots, ["roster_doc_id", "player_id"], ["field_pos", "entry_pos"], keys_not_null=True)
    held = slots.join(docs.drop("pulled_at"), "roster_doc_id")
    nothing = F.lit(None).cast("string")
    now = held.select(*L.TEAM_KEY, "place", "player_id", nothing.alias("from_slot"), F.col("lineup_slot").alias("to_slot"))
    then = held.select(*L.TEAM_KEY, (F.col("place") + 1).alias("place"), "player_id", F.col("lineup_slot").alias("from_slot"),
                       nothing.alias("to_slot"))
    pairs = now.unionByName(then).where("place > 1").groupBy(*L.TEAM_KEY, "place", "player_id").agg(
        F.max("from_slot").alias("from_slot"), F.max("to_slot").alias("to_slot"))
    move = F.when(F.col("from_slot").isNull(), "added").when(F.col("to_slot").isNull(), "dropped").otherwise("moved")
    return pairs.where(~F.col("from_slot").eqNullSafe(F.col("to_slot"))).join(docs, [*L.TEAM_KEY, "place"]).select(
        *L.TEAM_KEY, "roster_doc_id", "pulled_at", "player_id", move.alias("move"), "from_slot", "to_slot")


def projection_accuracy(batting: DataFrame, pitching: DataFrame, projections: DataFrame,
                        actual_period: str = CURRENT) -> DataFrame:
    """Bias, mean absolute error and correlation of every projection source, per stat.

    A player counts for a stat when both the forecast and the season's value are
    finite.  Correlation is NULL when either side holds a single value only.
    """
    def pairs(stats: DataFrame, table: str, role: str) -> DataFrame:
        names = FORECAST_STATS[table]
        values = F.struct(*[F.col(c).cast("double").alias(c) for c in names])
        own = stats.where(F.col("stat_period") == "espn_proj").select(
            "player_id", "season_id", F.lit("espn").alias("source"), values.alias("forecast"))
        payloads = projections.where((F.col("projection_source") == "fangraphs") & (F.col("player_type") == role)).select(
            "player_id", "season_id", F.col("projection_period").alias("source"),
            typed_fields("projections", "struct<" + ",".join(f"{c}:double" for c in names) + ">").alias("forecast"))
        actual = stats.where(F.col("stat_period") == actual_period).select("player_id", "season_id", values.alias("actual"))
        rows = own.unionByName(payloads).join(actual, ["player_id", "season_id"])
        return rows.select("source", F.lit(table).alias("stat_table"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("stat"), F.col(f"forecast.{c}").alias("f"), F.col(f"actual.{c}").alias("a")) for c in names])))

    rows = pairs(batting, "batting", "hitter").unionByName(pairs(pitching, "pitching", "pitcher"))
    rows = rows.where(finite(F.col("f")).isNotNull() & finite(F.col("a")).isNotNull())
    varied = (F.min("f") < F.max("f")) & (F.min("a") < F.max("a"))
    return rows.groupBy("source", "stat_table", "stat").agg(
        F.count(F.lit(1)).alias("players"), F.avg(F.col("f") - F.col("a")).alias("bias"),
        F.avg(F.abs(F.col("f") - F.col("a"))).alias("mean_error"), F.when(varied, F.corr("f", "a")).alias("correlation"))


def explain_dollar_values(details: DataFrame, valuations: DataFrame, summary_lines: DataFrame) -> DataFrame:
    """Category dollars next to the pricing of the player's position in the same scenario.

    Where several summary files price a position, the earliest line counts.
    Categories without pricing keep their row.
    """
    pricing = S.build_position_summary(summary_lines, with_line_id=True).where(F.col("position").isNotNull())
    pricing = keep_first(pricing.select("valuation_type", F.col("position").alias("primary_position"), "line_id",
                                        "measures"),
                         ["valuation_type", "primary_position"], ["line_id"], keys_not_null=True)
    owner = valuations.select(F.col("id").alias("valuation_id"), "player_id", "valuation_type", "primary_position")
    priced = details.join(owner, "valuation_id").join(pricing, ["valuation_type", "primary_position"], "left")

    def measure(name: str) -> Column:
        key = F.concat(F.lit(f"{name}_"), F.col("stat_category"))
        return F.try_element_at("measures", key).alias(name)

    rows = priced.select("player_id", "valuation_type", "primary_position", "stat_category", "z_score", "dollar_value",
                         measure("dollars_per_z"), measure("replacement_baseline"), measure("budget"))
    return rows.withColumn("priced_dollars", F.col("z_score") * F.col("dollars_per_z"))
