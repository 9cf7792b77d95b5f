"""League host model: leagues, scoring categories, teams, rosters and schedules.

Inputs are the league summary, team roster and league schedule feeds: one
row per pulled document, JSON text in ``doc`` and an arrival id.  Position
fields of a roster may hold one entry object or a list of them, and
defaults apply only to absent keys, so objects are read as
``map<string,string>`` (key presence kept) next to a typed read of their
scalars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import as_json_array, default_if_absent, get, json_map, keys_outside, typed_fields
from ..functions.numbers import parse_iso_timestamp, to_decimal
from ..operators.dedup import keep_first
from . import vocab

LEAGUE_SCALARS = (
    "struct<league_id:bigint,season_id:int,league_name:string,scoring_period_id:int,num_teams:int,"
    "acquisition_budget:int,draft_auction_budget:int>"
)
GAMES_STARTED_LIMITS = "struct<stat_id:int,min:double,max_per_scoring_period:double,max_per_matchup:double>"
CATEGORY_FIELDS = "struct<stat_id:int,name:string,is_reverse:boolean>"
TEAM_SCALARS = (
    "struct<team_id:int,league_id:bigint,season_id:int,team_name:string,team_abbrev:string,"
    "team_logo:string,primary_owner:string>"
)
RECORD_FIELDS = "struct<wins:int,losses:int,ties:int,percentage:double,games_back:double>"
TRANSACTION_FIELDS = (
    "struct<budget_spent:int,budget_remaining:int,acquisitions:int,drops:int,trades:int,waiver_rank:int>"
)
ENTRY_FIELDS = (
    "struct<player_id:bigint,lineup_slot:string,acquisition_type:string,acquisition_date:string,keeper_value:int>"
)
SCHEDULE_IDS = "struct<league_id:bigint,season_id:int>"
MATCHUP_FIELDS = (
    "struct<matchup_id:int,period_id:int,is_playoff:boolean,is_bye_week:boolean,team1_id:int,"
    "team1_score:string,team2_id:int,team2_score:string,winner_id:int>"
)
GAMES_STARTED = "struct<value:double,limit_exceeded:boolean,exceeded_on_scoring_period:int>"
CATEGORY_RESULT = "struct<category:string,value:double,result:string>"

# Keys the loader reads at each level of the league host's documents.
KNOWN_LEAGUE_KEYS = ["league_id", "season_id", "league_name", "scoring_period_id", "num_teams",
                     "acquisition_budget", "draft_auction_budget", "roster_settings", "scoring_categories",
                     "games_started_limits"]
KNOWN_MATCHUP_KEYS = ["matchup_id", "period_id", "is_playoff", "is_bye_week", "team1_id", "team1_score",
                      "team2_id", "team2_score", "winner_id", "team1_categories", "team2_categories",
                      "team1_games_started", "team2_games_started"]
KNOWN_TEAM_KEYS = ["league_id", "season_id", "team_id", "team_name", "team_abbrev", "team_logo", "owners",
                   "primary_owner", "record", "transactions"] + vocab.ROSTER_FIELDS
KNOWN_ROSTER_PLAYER_KEYS = ["player_id", "name", "first_name", "last_name", "pro_team", "primary_position",
                            "eligible_positions", "lineup_slot", "acquisition_type", "acquisition_date",
                            "injury_status", "active", "keeper_value", "jersey", "eligible_date_by_position"]


# ---------------------------------------------------------------- leagues

def league_docs(league_feed: DataFrame) -> DataFrame:
    """League documents with integer ids (a load lists the rest as rejects)."""
    parsed = league_feed.select("league_doc_id", "file_name", json_map("doc").alias("m"),
                                typed_fields("doc", LEAGUE_SCALARS).alias("t"))
    return parsed.where(F.col("m").isNotNull() & F.col("t.league_id").isNotNull() & F.col("t.season_id").isNotNull())


def build_leagues(league_feed: DataFrame) -> DataFrame:
    """One row per league: the first arrival wins; games-started limits flattened."""
    docs = league_docs(league_feed)
    gsl = typed_fields(get(F.col("m"), "games_started_limits"), GAMES_STARTED_LIMITS)
    rows = docs.select(
        "league_doc_id",
        F.col("t.league_id").alias("league_id"), F.col("t.season_id").alias("season_id"),
        F.col("t.league_name").alias("league_name"), F.col("t.scoring_period_id").alias("scoring_period_id"),
        F.col("t.num_teams").alias("num_teams"), F.col("t.acquisition_budget").alias("acquisition_budget"),
        F.col("t.draft_auction_budget").alias("draft_auction_budget"),
        get(F.col("m"), "roster_settings").alias("roster_settings"),
        gsl["stat_id"].alias("gsl_stat_id"), gsl["min"].alias("gsl_min"),
        gsl["max_per_scoring_period"].alias("gsl_max_per_scoring_period"),
        gsl["max_per_matchup"].alias("gsl_max_per_matchup"),
    )
    return keep_first(rows, ["league_id"], ["league_doc_id"], keys_not_null=True).drop("league_doc_id")


def category_elements(league_feed: DataFrame) -> DataFrame:
    """Every scoring category element of every league document; ``valid`` ones have an integer stat_id and a name."""
    docs = league_docs(league_feed)
    types = docs.select("league_doc_id", F.col("t.league_id").alias("league_id"), F.col("t.season_id").alias("season_id"),
                        F.posexplode(json_map(get(F.col("m"), "scoring_categories"))).alias("type_pos", "stat_type", "cats_text"))
    cats = types.select("league_doc_id", "league_id", "season_id", "type_pos", "stat_type",
                        F.posexplode(F.from_json(F.col("cats_text"), "array<string>")).alias("sort_order", "cat_text"))
    cm = json_map(F.col("cat_text"))
    ct = typed_fields(F.col("cat_text"), CATEGORY_FIELDS)
    rows = cats.select(
        "league_doc_id", "type_pos", "league_id", "season_id", "stat_type",
        ct["stat_id"].alias("stat_id"), ct["name"].alias("name"),
        default_if_absent(cm, "is_reverse", ct["is_reverse"], F.lit(False)).alias("is_reverse"),
        F.col("sort_order").cast("int").alias("sort_order"), cm.isNotNull().alias("valid"),
    )
    return rows.withColumn("valid", F.col("valid") & F.col("stat_id").isNotNull() & F.col("name").isNotNull())


def scoring_category_candidates(league_feed: DataFrame) -> DataFrame:
    """Every valid category element, repeated ones included."""
    return category_elements(league_feed).where("valid").drop("valid")


def build_scoring_categories(league_feed: DataFrame) -> DataFrame:
    """Scoring categories: a map of arrays unnested; first arrival per stat wins."""
    rows = scoring_category_candidates(league_feed)
    kept = keep_first(rows, ["league_id", "stat_type", "stat_id"], ["league_doc_id", "type_pos", "sort_order"], keys_not_null=True)
    return kept.select("league_id", "season_id", "stat_type", "stat_id", "name", "is_reverse", "sort_order")


# ---------------------------------------------------------------- teams and rosters

def roster_docs(roster_feed: DataFrame) -> DataFrame:
    """Roster documents with integer team_id, league_id and season_id."""
    parsed = roster_feed.select("roster_doc_id", "file_name", "pulled_at", json_map("doc").alias("m"),
                                typed_fields("doc", TEAM_SCALARS).alias("t"))
    return parsed.where(F.col("m").isNotNull() & F.col("t.team_id").isNotNull()
                        & F.col("t.league_id").isNotNull() & F.col("t.season_id").isNotNull())


TEAM_KEY = ["league_id", "season_id", "team_id"]


def team_candidates(roster_feed: DataFrame) -> DataFrame:
    """Team rows of every roster document, before the league filter and deduplication."""
    docs = roster_docs(roster_feed)
    rec_text = get(F.col("m"), "record")
    trx_text = get(F.col("m"), "transactions")
    rec = F.coalesce(json_map(rec_text), F.create_map().cast("map<string,string>"))
    trx = F.coalesce(json_map(trx_text), F.create_map().cast("map<string,string>"))
    r = typed_fields(rec_text, RECORD_FIELDS)
    x = typed_fields(trx_text, TRANSACTION_FIELDS)
    zero = F.lit(0)
    return docs.select(
        "roster_doc_id",
        F.col("t.league_id").alias("league_id"), F.col("t.season_id").alias("season_id"), F.col("t.team_id").alias("team_id"),
        F.col("t.team_name").alias("team_name"), F.col("t.team_abbrev").alias("team_abbrev"),
        F.col("t.team_logo").alias("team_logo"), F.col("t.primary_owner").alias("primary_owner"),
        get(F.col("m"), "owners").alias("owners"),
        default_if_absent(rec, "wins", r["wins"], zero).alias("wins"),
        default_if_absent(rec, "losses", r["losses"], zero).alias("losses"),
        default_if_absent(rec, "ties", r["ties"], zero).alias("ties"),
        to_decimal(r["percentage"], 5, 4).alias("win_percentage"),
        r["games_back"].alias("games_back"),
        default_if_absent(trx, "budget_spent", x["budget_spent"], zero).alias("budget_spent"),
        x["budget_remaining"].alias("budget_remaining"),
        default_if_absent(trx, "acquisitions", x["acquisitions"], zero).alias("acquisitions"),
        default_if_absent(trx, "drops", x["drops"], zero).alias("drops"),
        default_if_absent(trx, "trades", x["trades"], zero).alias("trades"),
        x["waiver_rank"].alias("waiver_rank"),
    )


def build_teams(roster_feed: DataFrame, leagues: DataFrame) -> DataFrame:
    """One row per team of a known league; first arrival wins, defaults only for absent counters."""
    cands = team_candidates(roster_feed).join(leagues.select("league_id"), "league_id", "left_semi")
    return keep_first(cands, TEAM_KEY, ["roster_doc_id"], keys_not_null=True).drop("roster_doc_id").select(
        "league_id", "season_id", "team_id", "team_name", "team_abbrev", "team_logo", "primary_owner", "owners",
        "wins", "losses", "ties", "win_percentage", "games_back", "budget_spent", "budget_remaining",
        "acquisitions", "drops", "trades", "waiver_rank")


def roster_elements(roster_feed: DataFrame) -> DataFrame:
    """Everything the eleven position fields hold, in reading order, as raw text.

    A field may hold one entry object or a list; absent, null and ``[]`` fields give nothing.
    """
    docs = roster_docs(roster_feed)
    fields = F.array(*[
        F.struct(F.lit(i).alias("field_pos"), F.lit(f).alias("field"), get(F.col("m"), f).alias("field_text"))
        for i, f in enumerate(vocab.ROSTER_FIELDS)
    ])
    per_field = docs.select("roster_doc_id", "file_name", "pulled_at",
                            F.col("t.league_id").alias("league_id"), F.col("t.season_id").alias("season_id"),
                            F.col("t.team_id").alias("team_id"), F.inline(fields))
    per_field = per_field.where(F.col("field_text").isNotNull())
    return per_field.select(
        "roster_doc_id", "file_name", "pulled_at", "league_id", "season_id", "team_id", "field_pos", "field",
        F.posexplode(F.from_json(as_json_array(F.col("field_text")), "array<string>")).alias("entry_pos", "entry_text"),
    )


def roster_entries(roster_feed: DataFrame) -> DataFrame:
    """Every non-empty entry object of the position fields, in reading order."""
    return roster_elements(roster_feed).withColumn("em", json_map(F.col("entry_text"))).where(F.coalesce(F.size("em") > 0, F.lit(False)))


SLOT_KEY = ["league_id", "team_id", "player_id", "season_id"]
SLOT_ORDER = ["roster_doc_id", "field_pos", "entry_pos"]


def slot_candidates(roster_feed: DataFrame) -> DataFrame:
    """Slot rows of every roster entry with an integer player_id, before any filter.

    An entry whose lineup_slot is an explicit null is left out.
    """
    entries = roster_entries(roster_feed)
    e = typed_fields(F.col("entry_text"), ENTRY_FIELDS)
    em = F.col("em")
    slot = F.when(F.map_contains_key(em, F.lit("lineup_slot")), e["lineup_slot"]).otherwise(F.upper(F.col("field")))
    rows = entries.select(
        *SLOT_ORDER, "league_id", "team_id", e["player_id"].alias("player_id"), "season_id",
        slot.alias("lineup_slot"), e["acquisition_type"].alias("acquisition_type"),
        parse_iso_timestamp(e["acquisition_date"]).alias("acquisition_date"),
        e["keeper_value"].alias("keeper_value"),
        get(em, "eligible_date_by_position").alias("eligible_date_by_position"),
    )
    return rows.where(F.col("player_id").isNotNull() & F.col("lineup_slot").isNotNull())


def existing(rows: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Rows whose team and player both exist."""
    rows = rows.join(teams.select(*TEAM_KEY), TEAM_KEY, "left_semi")
    return rows.join(players.select(F.col("id_espn").alias("player_id")), "player_id", "left_semi")


def build_roster_slots(roster_feed: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Roster slots: first arrival per (league, team, player, season); orphans dropped."""
    kept = keep_first(slot_candidates(roster_feed), SLOT_KEY, SLOT_ORDER, keys_not_null=True)
    kept = existing(kept, teams, players)
    return kept.select(*SLOT_KEY, "lineup_slot", "acquisition_type", "acquisition_date", "keeper_value",
                       "eligible_date_by_position")


def build_fantasy_assignments(roster_feed: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Which fantasy team owns each player per league and season: first arrival wins.

    Slot candidates collapse per (player, league, season, team) first, which
    keeps the first arrival of each team; orphans are dropped next, and the
    earliest remaining team wins.
    """
    cands = slot_candidates(roster_feed).select(*SLOT_ORDER, "player_id", "league_id", "season_id", "team_id", "keeper_value")
    per_team = keep_first(cands, ["player_id", "league_id", "season_id", "team_id"], SLOT_ORDER, keys_not_null=True)
    return owners(existing(per_team, teams, players))


def owners(per_team: DataFrame) -> DataFrame:
    """The earliest of the teams that list a player, per league and season."""
    kept = keep_first(per_team, ["player_id", "league_id", "season_id"], SLOT_ORDER, keys_not_null=True)
    return kept.select("player_id", "league_id", "season_id", "team_id",
                       F.col("keeper_value").alias("draft_value"),
                       F.lit(None).cast("int").alias("draft_round"), F.lit(None).cast("int").alias("draft_pick"))


# ---------------------------------------------------------------- schedules

MATCHUP_KEY = ["league_id", "season_id", "matchup_id"]


def matchup_elements(schedule_feed: DataFrame) -> DataFrame:
    """Every matchup element, league and season copied down; ``valid`` ones have integer ids."""
    parsed = schedule_feed.select("schedule_doc_id", "file_name", json_map("doc").alias("m"),
                                  typed_fields("doc", SCHEDULE_IDS).alias("t"))
    docs = parsed.where(F.col("m").isNotNull() & F.col("t.league_id").isNotNull() & F.col("t.season_id").isNotNull())
    elems = docs.select("schedule_doc_id", "file_name", F.col("t.league_id").alias("league_id"),
                        F.col("t.season_id").alias("season_id"),
                        F.posexplode(F.from_json(get(F.col("m"), "matchups"), "array<string>")).alias("matchup_pos", "matchup_text"))
    mm = json_map(F.col("matchup_text"))
    mt = typed_fields(F.col("matchup_text"), MATCHUP_FIELDS)
    g1 = typed_fields(get(mm, "team1_games_started"), GAMES_STARTED)
    g2 = typed_fields(get(mm, "team2_games_started"), GAMES_STARTED)
    rows = elems.select(
        "schedule_doc_id", "matchup_pos", "file_name", mm.alias("mm"),
        "league_id", "season_id", mt["matchup_id"].alias("matchup_id"), mt["period_id"].alias("period_id"),
        default_if_absent(mm, "is_playoff", mt["is_playoff"], F.lit(False)).alias("is_playoff"),
        default_if_absent(mm, "is_bye_week", mt["is_bye_week"], F.lit(False)).alias("is_bye_week"),
        mt["team1_id"].alias("team1_id"), mt["team1_score"].alias("team1_score"),
        mt["team2_id"].alias("team2_id"), mt["team2_score"].alias("team2_score"),
        mt["winner_id"].alias("winner_id"),
        g1["value"].alias("team1_gs_value"), g1["limit_exceeded"].alias("team1_gs_limit_exceeded"),
        g1["exceeded_on_scoring_period"].alias("team1_gs_exceeded_period"),
        g2["value"].alias("team2_gs_value"), g2["limit_exceeded"].alias("team2_gs_limit_exceeded"),
        g2["exceeded_on_scoring_period"].alias("team2_gs_exceeded_period"),
    )
    return rows.withColumn("valid", F.col("mm").isNotNull() & F.col("matchup_id").isNotNull() & F.col("period_id").isNotNull())


def matchup_candidates(schedule_feed: DataFrame) -> DataFrame:
    """Every valid matchup element, repeated ones included."""
    return matchup_elements(schedule_feed).where("valid").drop("valid")


MATCHUP_COLUMNS = ["league_id", "season_id", "matchup_id", "period_id", "is_playoff", "is_bye_week",
                   "team1_id", "team1_score", "team2_id", "team2_score", "winner_id",
                   "team1_gs_value", "team1_gs_limit_exceeded", "team1_gs_exceeded_period",
                   "team2_gs_value", "team2_gs_limit_exceeded", "team2_gs_exceeded_period"]


def build_matchups(schedule_feed: DataFrame) -> DataFrame:
    """Matchups: first arrival per (league, season, matchup) wins."""
    cands = matchup_candidates(schedule_feed).select("schedule_doc_id", "matchup_pos", *MATCHUP_COLUMNS)
    return keep_first(cands, MATCHUP_KEY, ["schedule_doc_id", "matchup_pos"], keys_not_null=True).select(*MATCHUP_COLUMNS)


CATEGORY_KEY = ["league_id", "season_id", "matchup_id", "team_id", "category"]


def matchup_category_candidates(schedule_feed: DataFrame) -> DataFrame:
    """Category rows of every matchup candidate, duplicates included."""
    cands = matchup_candidates(schedule_feed)

    def side(n: int) -> Column:
        arr = F.coalesce(F.from_json(get(F.col("mm"), f"team{n}_categories"), "array<string>"), F.array().cast("array<string>"))
        return F.transform(arr, lambda x, i: F.struct(
            F.lit(n).alias("side"), i.alias("elem_pos"), F.col(f"team{n}_id").alias("team_id"),
            typed_fields(x, CATEGORY_RESULT).alias("c")))

    bye = F.array(F.struct(F.lit(0).alias("side"), F.lit(0).alias("elem_pos"), F.col("team1_id").alias("team_id"),
                           F.struct(F.lit("BYE").alias("category"), F.lit(None).cast("double").alias("value"),
                                    F.lit("BYE").alias("result")).alias("c")))
    items = F.when(F.col("is_bye_week").eqNullSafe(True), bye).otherwise(F.concat(side(1), side(2)))
    rows = cands.select("schedule_doc_id", "matchup_pos", "league_id", "season_id", "matchup_id", F.inline(items))
    rows = rows.select("schedule_doc_id", "matchup_pos", "side", "elem_pos", "league_id", "season_id", "matchup_id",
                       "team_id", F.col("c.category").alias("category"), F.col("c.value").alias("value"),
                       F.col("c.result").alias("result"))
    return rows.where(F.col("category").isNotNull())


def build_matchup_categories(schedule_feed: DataFrame) -> DataFrame:
    """Both sides' category results; a bye yields one sentinel row, an unplayed matchup none."""
    rows = matchup_category_candidates(schedule_feed)
    kept = keep_first(rows, CATEGORY_KEY, ["schedule_doc_id", "matchup_pos", "side", "elem_pos"])
    return kept.select(*CATEGORY_KEY, "value", "result")


# ---------------------------------------------------------------- key drift

def detect_key_drift(league_feed: DataFrame, schedule_feed: DataFrame, roster_feed: DataFrame) -> DataFrame:
    """Keys the loader does not know, per file and level; clean input yields no rows."""
    league = league_feed.select("file_name", F.lit("league").alias("level"),
                                keys_outside(json_map("doc"), KNOWN_LEAGUE_KEYS).alias("k"))
    sched = schedule_feed.select("file_name", F.explode(F.from_json(get(json_map("doc"), "matchups"), "array<string>")).alias("mt"))
    matchup = sched.select("file_name", F.lit("matchup").alias("level"),
                           keys_outside(json_map(F.col("mt")), KNOWN_MATCHUP_KEYS).alias("k"))
    team = roster_feed.select("file_name", F.lit("team").alias("level"),
                              keys_outside(json_map("doc"), KNOWN_TEAM_KEYS).alias("k"))
    fields = F.array(*[get(json_map("doc"), f) for f in vocab.ROSTER_FIELDS])
    roster_fields = roster_feed.select("file_name", F.explode(fields).alias("ft")).where(F.col("ft").isNotNull())
    roster_ent = roster_fields.select("file_name", F.explode(F.from_json(as_json_array(F.col("ft")), "array<string>")).alias("et"))
    player = roster_ent.select("file_name", F.lit("roster_player").alias("level"),
                               keys_outside(json_map(F.col("et")), KNOWN_ROSTER_PLAYER_KEYS).alias("k"))
    all_keys = league.unionByName(matchup).unionByName(team).unionByName(player)
    exploded = all_keys.select("file_name", "level", F.explode("k").alias("key"))
    return exploded.groupBy("file_name", "level").agg(F.array_sort(F.collect_set("key")).alias("unknown_keys"))
