"""Reports over the load tables: leaders, thresholds, standings and nested views.

Every report takes load-table DataFrames and returns a DataFrame.  Top-k
reports use ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by one small merge; ties are always broken by a key so the
result is deterministic.  Per-group rankings over groups that may be huge
use :func:`number_within_groups` instead of a window over the whole group.
Stat periods are parameters (default ``espn_current``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import finite, to_decimal
from ..operators.dedup import number_within_groups

CURRENT = "espn_current"


def _not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _ranked(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (the window sees only k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_hitters(batting: DataFrame, players: DataFrame, stat_period: str = CURRENT, k: int = 5) -> DataFrame:
    """Top hitters by home runs in one period, with name, AVG as numeric(4,3) and RBI."""
    rows = batting.where((F.col("stat_period") == stat_period) & _not_nan(F.col("HR")))
    rows = rows.join(players.select(F.col("id_espn").alias("player_id"), "name"), "player_id")
    ranked = _ranked(rows, [F.desc("HR"), F.asc("player_id")], k)
    return ranked.select("rank", "player_id", "name", "HR", to_decimal(F.col("AVG"), 4, 3).alias("AVG"), "RBI").orderBy("rank")


def top_pitchers(pitching: DataFrame, players: DataFrame, stat_period: str = CURRENT, k: int = 5) -> DataFrame:
    """Top pitchers by strikeouts in one period, with ERA and WHIP as numeric(4,2)."""
    rows = pitching.where((F.col("stat_period") == stat_period) & _not_nan(F.col("K")))
    rows = rows.join(players.select(F.col("id_espn").alias("player_id"), "name"), "player_id")
    ranked = _ranked(rows, [F.desc("K"), F.asc("player_id")], k)
    return ranked.select("rank", "player_id", "name", "K", to_decimal(F.col("ERA"), 4, 2).alias("ERA"),
                         to_decimal(F.col("WHIP"), 4, 2).alias("WHIP")).orderBy("rank")


def top_teams(teams: DataFrame, k: int = 5) -> DataFrame:
    """Teams with known wins by win percentage, unknown percentages last."""
    rows = teams.where(F.col("wins").isNotNull())
    order = [F.desc_nulls_last("win_percentage"), F.asc("league_id"), F.asc("season_id"), F.asc("team_id")]
    ranked = _ranked(rows, order, k)
    return ranked.select("rank", "league_id", "season_id", "team_id", "team_name", "wins", "losses", "win_percentage").orderBy("rank")


def hitters_over_threshold(batting: DataFrame, players: DataFrame, stat_period: str = CURRENT,
                           threshold: float = 30, limit: int | None = None) -> DataFrame:
    """Hitters whose home runs in one period exceed a threshold, most first."""
    rows = batting.where((F.col("stat_period") == stat_period) & _not_nan(F.col("HR")) & (F.col("HR") > threshold))
    rows = rows.join(players.select(F.col("id_espn").alias("player_id"), "name"), "player_id")
    out = rows.select("player_id", "name", "HR").orderBy(F.desc("HR"), F.asc("player_id"))
    return out.limit(limit) if limit is not None else out


def top_home_run_hitters_nested(batting: DataFrame, players: DataFrame, stat_period: str = CURRENT,
                                threshold: float = 30, k: int = 10) -> DataFrame:
    """Top players with a qualifying current home-run row, by their best HR over all periods."""
    qualifying = batting.where((F.col("stat_period") == stat_period) & (F.col("HR") > threshold)).select("player_id").distinct()
    rows = batting.join(qualifying, "player_id", "left_semi")
    nested = rows.groupBy("player_id").agg(
        F.max("HR").alias("max_hr"),
        F.array_sort(F.collect_list(F.struct("stat_period", "HR", "RBI", "AVG"))).alias("batting"),
    )
    nested = nested.join(players.select(F.col("id_espn").alias("player_id"), "name"), "player_id", "left")
    ranked = _ranked(nested, [F.desc_nulls_last("max_hr"), F.asc("player_id")], k)
    return ranked.select("rank", "player_id", "name", "max_hr", "batting").orderBy("rank")


def league_standings(teams: DataFrame, league_id: int, season_id: int = 2026) -> DataFrame:
    """One league's teams by win percentage, highest first and unknown percentages first."""
    rows = teams.where((F.col("league_id") == league_id) & (F.col("season_id") == season_id))
    w = Window.partitionBy("league_id", "season_id").orderBy(F.desc_nulls_first("win_percentage"), F.asc("team_id"))
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "team_id", "team_name", "wins",
                       "losses", "ties", "win_percentage").orderBy("position")


def _period(df: DataFrame, stat_period: str) -> DataFrame:
    return df.where(F.col("stat_period") == stat_period)


def players_by_pro_team(players: DataFrame, batting: DataFrame, pitching: DataFrame, valuations: DataFrame,
                        pro_team: str, stat_period: str = CURRENT, k: int = 10) -> DataFrame:
    """Ten players of one professional team, lowest ids first, with current stats and valuations nested."""
    chosen = players.where(F.col("pro_team") == pro_team).select("id_espn", "name").orderBy("id_espn").limit(k)
    hr = _period(batting, stat_period).select(F.col("player_id").alias("id_espn"), F.col("HR").alias("current_hr"))
    kk = _period(pitching, stat_period).select(F.col("player_id").alias("id_espn"), F.col("K").alias("current_k"))
    vals = valuations.join(chosen.select(F.col("id_espn").alias("player_id")), "player_id", "left_semi").groupBy(
        F.col("player_id").alias("id_espn")).agg(
        F.array_sort(F.collect_list(F.struct("valuation_type", "primary_position", "total_dollars"))).alias("valuations"))
    out = chosen.join(hr, "id_espn", "left").join(kk, "id_espn", "left").join(vals, "id_espn", "left")
    empty = F.array().cast("array<struct<valuation_type:string,primary_position:string,total_dollars:double>>")
    return out.select("id_espn", "name", "current_hr", "current_k",
                      F.coalesce("valuations", empty).alias("valuations")).orderBy("id_espn")


def player_current_stats(players: DataFrame, batting: DataFrame, valuations: DataFrame, stat_period: str = CURRENT) -> DataFrame:
    """Players left-joined to their current batting row and to every valuation."""
    bat = _period(batting, stat_period).select("player_id", "HR", "RBI", "AVG")
    vals = valuations.select("player_id", F.col("id").alias("valuation_id"), "valuation_type", "total_z", "total_dollars")
    base = players.select(F.col("id_espn").alias("player_id"), "name")
    return base.join(bat, "player_id", "left").join(vals, "player_id", "left").select(
        "player_id", "name", "HR", "RBI", "AVG", "valuation_id", "valuation_type", "total_z", "total_dollars")


def player_profile(players: DataFrame, batting: DataFrame, pitching: DataFrame, valuations: DataFrame,
                   assignments: DataFrame, teams: DataFrame, stat_period: str = CURRENT) -> DataFrame:
    """One row per player with current stats, valuations and owning teams nested."""
    bat = _period(batting, stat_period).select(F.col("player_id").alias("id_espn"),
                                               F.struct("HR", "RBI", "AVG").alias("current_batting"))
    pit = _period(pitching, stat_period).select(F.col("player_id").alias("id_espn"),
                                                F.struct("K", "ERA", "WHIP").alias("current_pitching"))
    vals = valuations.groupBy(F.col("player_id").alias("id_espn")).agg(F.array_sort(F.collect_list(
        F.struct("valuation_type", "primary_position", "total_z", "total_dollars"))).alias("valuations"))
    owned = assignments.join(teams.select("league_id", "season_id", "team_id", "team_name"),
                             ["league_id", "season_id", "team_id"], "left")
    owned = owned.select("player_id", "league_id", "season_id", "team_id",
                         F.when(F.col("team_id").isNotNull(), F.col("team_name")).alias("team_name"))
    tms = owned.groupBy(F.col("player_id").alias("id_espn")).agg(F.array_sort(F.collect_list(
        F.struct("league_id", "season_id", "team_id", "team_name"))).alias("teams"))
    out = players.select("id_espn", "name").join(bat, "id_espn", "left").join(pit, "id_espn", "left") \
        .join(vals, "id_espn", "left").join(tms, "id_espn", "left")
    empty_v = F.array().cast("array<struct<valuation_type:string,primary_position:string,total_z:double,total_dollars:double>>")
    empty_t = F.array().cast("array<struct<league_id:bigint,season_id:int,team_id:int,team_name:string>>")
    return out.select("id_espn", "name", "current_batting", "current_pitching",
                      F.coalesce("valuations", empty_v).alias("valuations"), F.coalesce("teams", empty_t).alias("teams"))


def team_roster_view(teams: DataFrame, slots: DataFrame, players: DataFrame, batting: DataFrame,
                     pitching: DataFrame, stat_period: str = CURRENT) -> DataFrame:
    """One row per team with its roster slots (player name, current HR and K) nested."""
    hr = _period(batting, stat_period).select("player_id", "HR")
    kk = _period(pitching, stat_period).select("player_id", "K")
    named = slots.select("league_id", "season_id", "team_id", "player_id", "lineup_slot") \
        .join(players.select(F.col("id_espn").alias("player_id"), "name"), "player_id", "left") \
        .join(hr, "player_id", "left").join(kk, "player_id", "left")
    nested = named.groupBy("league_id", "season_id", "team_id").agg(F.array_sort(F.collect_list(
        F.struct("lineup_slot", "player_id", "name", "HR", "K"))).alias("_s"))
    nested = nested.select("league_id", "season_id", "team_id", F.transform("_s", lambda s: F.struct(
        s["player_id"].alias("player_id"), s["lineup_slot"].alias("lineup_slot"), s["name"].alias("name"),
        s["HR"].alias("HR"), s["K"].alias("K"))).alias("slots"))
    empty = F.array().cast("array<struct<player_id:bigint,lineup_slot:string,name:string,HR:double,K:double>>")
    return teams.select("league_id", "season_id", "team_id", "team_name").join(
        nested, ["league_id", "season_id", "team_id"], "left").select(
        "league_id", "season_id", "team_id", "team_name", F.coalesce("slots", empty).alias("slots"))


# Scoring categories of the leaders board: (category, table, ascending).
LEADER_CATEGORIES = [
    ("R", "batting", False), ("HR", "batting", False), ("RBI", "batting", False), ("SBN", "batting", False),
    ("OBP", "batting", False), ("SLG", "batting", False),
    ("K", "pitching", False), ("QS", "pitching", False), ("SVHD", "pitching", False),
    ("ERA", "pitching", True), ("WHIP", "pitching", True),
]


def stat_leaders(batting: DataFrame, pitching: DataFrame, stat_period: str = CURRENT, n: int = 10) -> DataFrame:
    """The top ``n`` players per scoring category in one period; ERA and WHIP lowest first.

    The filter ``row_number <= n`` lets Spark keep only ``n`` rows per
    category in each task before the shuffle.
    """
    parts = []
    for table, df in (("batting", batting), ("pitching", pitching)):
        cats = [(c, asc) for c, t, asc in LEADER_CATEGORIES if t == table]
        items = F.array(*[F.struct(F.lit(c).alias("category"), finite(F.col(c)).alias("value"),
                                   (finite(F.col(c)) if asc else -finite(F.col(c))).alias("sort_value")) for c, asc in cats])
        parts.append(_period(df, stat_period).select("player_id", F.inline(items)))
    rows = parts[0].unionByName(parts[1]).where(F.col("value").isNotNull())
    w = Window.partitionBy("category").orderBy("sort_value", "player_id")
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("category", "rank", "player_id", "value")


def positional_rankings(valuations: DataFrame) -> DataFrame:
    """Rank every valuation within its scenario and primary position by dollar value."""
    ranked = number_within_groups(
        valuations.select("valuation_type", "primary_position", "player_id", "total_dollars"),
        ["valuation_type", "primary_position"], [F.desc_nulls_last("total_dollars"), F.asc("player_id")], "rank")
    return ranked.select("valuation_type", "primary_position", F.col("rank").cast("int").alias("rank"), "player_id", "total_dollars")


def team_category_totals(teams: DataFrame, slots: DataFrame, batting: DataFrame, pitching: DataFrame,
                         stat_period: str = CURRENT) -> DataFrame:
    """Current counting stats of each team's rostered players, totalled per team."""
    key = ["league_id", "season_id", "team_id"]
    roster = slots.select(*key, "player_id").distinct()
    bat_cols, pit_cols = ["R", "HR", "RBI", "SBN"], ["K", "QS", "SVHD", "OUTS"]

    def clean(c: str) -> Column:
        return F.when(~F.isnan(F.col(c)), F.col(c))

    bat = _period(batting, stat_period).select("player_id", *[clean(c).alias(c) for c in bat_cols])
    pit = _period(pitching, stat_period).select("player_id", *[clean(c).alias(c) for c in pit_cols])
    bt = roster.join(bat, "player_id").groupBy(*key).agg(*[F.sum(c).alias(c) for c in bat_cols])
    pt = roster.join(pit, "player_id").groupBy(*key).agg(*[F.sum(c).alias(c) for c in pit_cols])
    out = teams.select(*key).join(bt, key, "left").join(pt, key, "left")
    return out.select(*key, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in bat_cols + pit_cols])


def position_averages(players: DataFrame, batting: DataFrame, pitching: DataFrame, stat_period: str = CURRENT) -> DataFrame:
    """Players and average current HR, AVG, K and ERA per primary position."""
    pos = players.select(F.col("id_espn").alias("player_id"), "primary_position")
    bat = _period(batting, stat_period).select("player_id", finite(F.col("HR")).alias("hr"), finite(F.col("AVG")).alias("avg"))
    pit = _period(pitching, stat_period).select("player_id", finite(F.col("K")).alias("k"), finite(F.col("ERA")).alias("era"))
    rows = pos.join(bat, "player_id", "left").join(pit, "player_id", "left")
    return rows.groupBy("primary_position").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("hr").alias("avg_hr"), F.avg("avg").alias("avg_avg"),
        F.avg("k").alias("avg_k"), F.avg("era").alias("avg_era"))


QUANTILES = [0.25, 0.5, 0.75, 0.9]


def stat_quantiles_by_position(players: DataFrame, batting: DataFrame, pitching: DataFrame,
                               stat_period: str = CURRENT, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of current HR, AVG, K and ERA per position.

    ``percentile_approx`` keeps a mergeable sketch per group, so hot positions
    are combined map-side; with ``accuracy`` 10000 the rank error stays far
    below 1% of the group size, and every value returned is an observed one.
    """
    pos = players.select(F.col("id_espn").alias("player_id"), "primary_position")
    bat = _period(batting, stat_period).select("player_id", F.inline(F.array(
        F.struct(F.lit("HR").alias("stat"), finite(F.col("HR")).alias("v")),
        F.struct(F.lit("AVG").alias("stat"), finite(F.col("AVG")).alias("v")))))
    pit = _period(pitching, stat_period).select("player_id", F.inline(F.array(
        F.struct(F.lit("K").alias("stat"), finite(F.col("K")).alias("v")),
        F.struct(F.lit("ERA").alias("stat"), finite(F.col("ERA")).alias("v")))))
    vals = bat.unionByName(pit).where(F.col("v").isNotNull()).join(pos, "player_id")
    agg = vals.groupBy("primary_position", "stat").agg(
        F.percentile_approx("v", F.array(*[F.lit(q) for q in QUANTILES]), accuracy).alias("qv"),
        F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select("primary_position", "stat", "n", F.inline(F.arrays_zip(qs.alias("q"), F.col("qv").alias("value")))) \
        .select("primary_position", "stat", F.col("q").cast("double").alias("q"), "value", "n")


# Default per-stat fantasy weights (our own scoring; any mapping can be passed).
BATTING_POINTS = {"R": 1.0, "HR": 4.0, "RBI": 1.0, "SB": 2.0, "BB": 1.0, "H": 1.0, "SO": -1.0, "CS": -1.0}
PITCHING_POINTS = {"OUTS": 1.0, "K": 1.0, "W": 5.0, "L": -5.0, "SV": 5.0, "HLD": 3.0, "QS": 3.0,
                   "ER": -2.0, "H": -1.0, "BB": -1.0}


def fantasy_points(batting: DataFrame, pitching: DataFrame, batting_weights: dict[str, float] | None = None,
                   pitching_weights: dict[str, float] | None = None) -> DataFrame:
    """Fantasy points per player, season and stat period from per-stat weights.

    A stat that is NULL, NaN or infinite scores nothing; a player with both
    batting and pitching rows in a period gets one total over both.
    """
    bw = BATTING_POINTS if batting_weights is None else batting_weights
    pw = PITCHING_POINTS if pitching_weights is None else pitching_weights

    def score(df: DataFrame, weights: dict[str, float]) -> DataFrame:
        terms = [F.coalesce(finite(F.col(c)) * F.lit(w), F.lit(0.0)) for c, w in weights.items()]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return df.select("player_id", "season_id", "stat_period", total.alias("points"))

    both = score(batting, bw).unionByName(score(pitching, pw))
    return both.groupBy("player_id", "season_id", "stat_period").agg(F.sum("points").alias("points"))


def head_to_head_records(matchups: DataFrame) -> DataFrame:
    """Season records per team: matchups won, lost and tied, and category W-L-T totals."""
    zero = F.lit("0-0-0")
    played = matchups.where(~F.coalesce(F.col("is_bye_week"), F.lit(False))
                            & ~(F.coalesce(F.col("team1_score") == zero, F.lit(False))
                                & F.coalesce(F.col("team2_score") == zero, F.lit(False))))
    sides = played.select("league_id", "season_id", "winner_id", F.inline(F.array(
        F.struct(F.col("team1_id").alias("team_id"), F.col("team2_id").alias("other_id"), F.col("team1_score").alias("score")),
        F.struct(F.col("team2_id").alias("team_id"), F.col("team1_id").alias("other_id"), F.col("team2_score").alias("score")))))
    sides = sides.where(F.col("team_id").isNotNull())
    pattern = r"^(\d+)-(\d+)-(\d+)$"
    ok = F.coalesce(F.col("score").rlike(pattern), F.lit(False))

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract("score", pattern, i).cast("bigint")).otherwise(F.lit(0))

    return sides.groupBy("league_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("winner_id") == F.col("team_id")).alias("won"),
        F.count_if(F.col("winner_id") == F.col("other_id")).alias("lost"),
        F.count_if(F.col("winner_id").isNull()).alias("tied"),
        F.sum(part(1)).alias("cat_wins"), F.sum(part(2)).alias("cat_losses"), F.sum(part(3)).alias("cat_ties"),
    )


def player_age(players: DataFrame, as_of: str = "2026-04-01") -> DataFrame:
    """Age in whole years on ``as_of``; 29 February birthdays are reached on 1 March in common years."""
    d = F.to_date(F.lit(as_of))
    dob = F.col("date_of_birth")
    before = (F.month(d) < F.month(dob)) | ((F.month(d) == F.month(dob)) & (F.dayofmonth(d) < F.dayofmonth(dob)))
    age = F.year(d) - F.year(dob) - F.when(before, 1).otherwise(0)
    return players.select("id_espn", "date_of_birth", F.when(dob.isNotNull(), age).cast("int").alias("age"))


def projection_field_values(projections: DataFrame, path: str = "$.value") -> DataFrame:
    """The JSON value at ``path`` of each stored projection payload, and array payload lengths."""
    return projections.select(
        "player_id", "season_id", "projection_source", "projection_period", "player_type",
        F.get_json_object("projections", path).alias("value"),
        F.json_array_length("projections").cast("int").alias("length"),
    )
