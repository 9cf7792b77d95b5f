"""Player feed model: players, stats, projections, valuations and their checks.

Input is the player feed: one row per player record with the player object as
JSON text in ``doc`` and its arrival sequence in ``record_id``.

Each record is parsed once by :func:`parse_player_feed` into a narrow record
row: the typed player columns, constraint violations, the batter/pitcher
label, and the raw text of every non-empty stats period, projection payload
and valuation entry.  Every table derives from those rows (callers may
materialise them once and share them), and deduplication always runs before
any join, so hot players (one may hold a tenth of all records) collapse
map-side first.  Functions accept either the raw feed or parsed records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cast import try_cast
from ..functions.json import get, json_map, text_fields, truthy_json, typed_fields
from ..functions.numbers import rounded_int
from ..operators.dedup import assign_dense_ids, keep_first, keep_last, resolve_two_keys
from . import vocab

# Scalar fields of a player object, typed strictly (a wrong JSON type reads NULL).
PLAYER_SCALARS = (
    "struct<id_espn:bigint,name:string,id_fangraphs:string,id_xmlbam:bigint,first_name:string,"
    "last_name:string,name_ascii:string,slug:string,fangraphs_api_route:string,headshot:string,"
    "primary_position:string,pro_team:string,weight:double,display_weight:string,height:int,"
    "display_height:string,bats:string,throws:string,date_of_birth:string,debut_year:int,"
    "injury_status:string,status:string,injured:boolean,active:boolean,jersey:int,player_type:string>"
)

# Declared length limits of the players table's text columns (characters).
LENGTH_LIMITS = [
    ("name", 255), ("name_ascii", 255), ("slug", 255),
    ("first_name", 100), ("last_name", 100),
    ("id_fangraphs", 20), ("display_weight", 20), ("injury_status", 20), ("status", 20),
    ("primary_position", 10), ("pro_team", 10), ("bats", 10), ("throws", 10), ("display_height", 10),
    ("fangraphs_api_route", 500), ("headshot", 500),
]

PLAYER_COLUMNS = [
    "id_espn", "name", "id_fangraphs", "id_xmlbam", "first_name", "last_name", "name_ascii", "slug",
    "fangraphs_api_route", "headshot", "primary_position", "eligible_slots", "pro_team", "weight",
    "display_weight", "height", "display_height", "bats", "throws", "date_of_birth", "birth_place",
    "debut_year", "injury_status", "status", "injured", "active", "jersey",
]

# Columns of a parsed record beside its identity, constraint violations and player fields.
PAYLOADS = ("player_type", "periods", "projections", "valuations")

VALUATION_ENTRY = "struct<primary_position:string,tier:string,total_z:double,total_dollars:double>"


def jersey_value(m: Column, p: Column) -> Column:
    """Integer jersey: a JSON integer or a digit string; ``''`` and others give NULL."""
    text = get(m, "jersey")
    return F.coalesce(p["jersey"], F.when(text.rlike(r"^[0-9]+$"), try_cast(text, "int")))


def jersey_ok(m: Column, p: Column) -> Column:
    text = get(m, "jersey")
    return text.isNull() | p["jersey"].isNotNull() | text.rlike(r"^[0-9]*$")


def violation_codes(m: Column, p: Column) -> Column:
    """Sorted distinct ``column:rule`` codes of the players table's constraints."""
    checks = [
        F.when(p["id_espn"].isNull(), F.lit("id_espn:required")),
        F.when(p["name"].isNull(), F.lit("name:required")),
    ]
    checks += [F.when(F.length(p[c]) > n, F.lit(f"{c}:too_long")) for c, n in LENGTH_LIMITS]
    checks.append(F.when(~F.isnan(p["weight"]) & (F.abs(F.round(p["weight"], 1)) >= 10000), F.lit("weight:out_of_range")))
    checks.append(F.when(~jersey_ok(m, p), F.lit("jersey:not_integer")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def _player_row(m: Column, p: Column) -> Column:
    return F.struct(
        p["id_espn"].alias("id_espn"), p["name"].alias("name"), p["id_fangraphs"].alias("id_fangraphs"),
        p["id_xmlbam"].alias("id_xmlbam"), p["first_name"].alias("first_name"), p["last_name"].alias("last_name"),
        p["name_ascii"].alias("name_ascii"), p["slug"].alias("slug"),
        p["fangraphs_api_route"].alias("fangraphs_api_route"), p["headshot"].alias("headshot"),
        p["primary_position"].alias("primary_position"), get(m, "eligible_slots").alias("eligible_slots"),
        p["pro_team"].alias("pro_team"), F.round(p["weight"], 1).alias("weight"),
        p["display_weight"].alias("display_weight"), p["height"].alias("height"),
        p["display_height"].alias("display_height"), p["bats"].alias("bats"), p["throws"].alias("throws"),
        try_cast(p["date_of_birth"], "date").alias("date_of_birth"), get(m, "birth_place").alias("birth_place"),
        p["debut_year"].alias("debut_year"), p["injury_status"].alias("injury_status"),
        p["status"].alias("status"), p["injured"].alias("injured"), p["active"].alias("active"),
        jersey_value(m, p).alias("jersey"),
    )


def _evidence(period: Column) -> Column:
    keys = F.map_keys(period)
    batter = F.array(*[F.lit(k) for k in vocab.BATTER_KEYS])
    pitcher = F.array(*[F.lit(k) for k in vocab.PITCHER_KEYS])
    return F.when(F.size(period) > 0,
                  F.when(F.arrays_overlap(keys, batter), F.lit("batter"))
                  .when(F.arrays_overlap(keys, pitcher), F.lit("pitcher")))


def _nonempty_object_text(text: Column) -> Column:
    """True for the text of a non-empty JSON object as ``from_json`` writes nested values.

    Nested values come back re-serialised, so an empty object is exactly
    ``{}``; a scalar or array does not start with ``{``.
    """
    return F.coalesce(text.startswith("{") & (text != "{}"), F.lit(False))


def parse_player_feed(feed: DataFrame) -> DataFrame:
    """One narrow row per feed record: everything the player tables need, parsed once.

    The document is parsed level by level (top level, ``stats``, each
    source); each level is its own projection, so no JSON text is parsed
    twice.  Emptiness is tested on the re-serialised text, period maps are
    parsed for classification only for records without a type marker (and
    only until the first evidence), and the variant reader runs only for
    projection payloads that are scalars.
    """
    top = feed.select("record_id", "feed", "file_name", "pulled_at",
                      json_map("doc").alias("m"), typed_fields("doc", PLAYER_SCALARS).alias("p"))
    m, p = F.col("m"), F.col("p")
    level1 = top.select(
        "record_id", "feed", "file_name", "pulled_at",
        m.isNotNull().alias("is_object"),
        F.when(m.isNull(), F.array(F.lit("id_espn:required"), F.lit("name:required"))).otherwise(violation_codes(m, p)).alias("violations"),
        _player_row(m, p).alias("player"),
        F.lower(p["player_type"]).alias("marker"),
        json_map(get(m, "stats")).alias("stats"),
        json_map(get(m, "valuations")).alias("vals"),
    )
    stats = F.col("stats")
    level2 = level1.select(
        "record_id", "feed", "file_name", "pulled_at", "is_object", "violations", "player", "marker", "vals",
        get(stats, "fangraphs").alias("fangraphs_text"), get(stats, "savant").alias("savant_text"),
        json_map(get(stats, "espn")).alias("espn"), json_map(get(stats, "fangraphs")).alias("fangraphs"),
        json_map(get(stats, "savant")).alias("savant"),
    )
    probes = [("espn", k, label) for k, label in vocab.ESPN_PERIODS] + \
             [("fangraphs", k, label) for k, label in vocab.FANGRAPHS_PERIODS] + \
             [("savant", k, label) for k, label in vocab.SAVANT_PERIODS]
    texts = [get(F.col(src), key).alias(f"_t{i}") for i, (src, key, _) in enumerate(probes)]

    def payload(src: str, key: str) -> tuple[Column, Column]:
        # Objects and arrays keep the feed's own JSON text; a scalar is written
        # from the variant reader, which tells a string from a number.
        text = get(F.col(src), key)
        nested = F.coalesce(text.rlike(r"^[\[{]"), F.lit(False))
        scalar = F.to_json(F.try_variant_get(F.try_parse_json(F.col(f"{src}_text")), f"$.{key}", "variant"))
        value = F.when(nested, text).when(text.isNotNull(), scalar)
        truthy = F.when(nested, ~text.isin("{}", "[]")).otherwise(F.when(text.isNotNull(), truthy_json(scalar)).otherwise(F.lit(False)))
        return value, truthy

    slots = [("fangraphs", key, label) for key, label in vocab.FANGRAPHS_PERIODS] + [("savant", b, b) for b in vocab.SAVANT_BLOBS]
    projections = []
    for i, (src, key, label) in enumerate(slots):
        value, truthy = payload(src, key)
        projections.append(F.struct(F.lit(i).alias("slot"), F.lit(src).alias("projection_source"),
                                    F.lit(label).alias("projection_period"), value.alias("projections"), truthy.alias("_truthy")))
    entries = F.transform(F.map_entries(F.col("vals")), lambda e, i: F.struct(
        i.alias("entry_pos"), e["key"].alias("valuation_type"), e["value"].alias("entry_text")))
    level3 = level2.select(
        "record_id", "feed", "file_name", "pulled_at", "is_object", "violations", "player", "marker", *texts,
        F.transform(F.filter(F.array(*projections), lambda x: x["_truthy"]), lambda x: F.struct(
            x["slot"].alias("slot"), x["projection_source"].alias("projection_source"),
            x["projection_period"].alias("projection_period"), x["projections"].alias("projections"))).alias("projections"),
        F.filter(entries, lambda e: _nonempty_object_text(e["entry_text"])).alias("valuations"),
    )
    marker = F.col("marker")
    evidence = [F.when(_nonempty_object_text(F.col(f"_t{i}")), _evidence(json_map(F.col(f"_t{i}"))))
                for i in range(len(probes))]
    label = (F.when(marker.isin("batter", "hitter"), F.lit("batter")).when(marker == "pitcher", F.lit("pitcher"))
             .otherwise(F.coalesce(*evidence, F.lit("pitcher"))))
    tabular = [i for i, (src, _, _) in enumerate(probes) if src != "fangraphs"]
    periods = F.filter(F.array(*[F.struct(F.lit(probes[i][2]).alias("stat_period"), F.col(f"_t{i}").alias("period_text"))
                                 for i in tabular]), lambda x: _nonempty_object_text(x["period_text"]))
    return level3.select(
        "record_id", "feed", "file_name", "pulled_at", "is_object", "violations", "player",
        F.when(F.col("player.id_espn").isNotNull(), label).alias("player_type"),
        periods.alias("periods"), "projections", "valuations",
    )


def records(df: DataFrame) -> DataFrame:
    """Parsed player records from either the raw feed or already parsed records."""
    return parse_player_feed(df) if "doc" in df.columns else df


# ---------------------------------------------------------------- players

def check_constraints(feed: DataFrame) -> DataFrame:
    """Player records that break a declared constraint, with their sorted violation codes.

    A doc that is not a JSON object lacks both required fields.
    """
    return records(feed).select("record_id", "violations").where(F.size("violations") > 0)


def raise_on_violations(violations: DataFrame, what: str = "records") -> None:
    """Fail fast: raise when a violations frame has any row."""
    first = violations.limit(1).collect()
    if first:
        raise ValueError(f"{what} break declared constraints, for example {first[0].asDict()}")


def player_candidates(feed: DataFrame) -> DataFrame:
    """Records eligible for the players table: JSON objects with no constraint violation."""
    return records(feed).where(F.col("is_object") & (F.size("violations") == 0))


def resolve_two_key_conflicts(feed: DataFrame) -> DataFrame:
    """Records accepted under the two unique keys id_espn and nullable id_xmlbam."""
    recs = records(feed).select("record_id", F.col("player.id_espn").alias("id_espn"), F.col("player.id_xmlbam").alias("id_xmlbam"))
    return resolve_two_keys(recs, "record_id", "id_espn", "id_xmlbam")


def build_players(feed: DataFrame, with_record_id: bool = False) -> DataFrame:
    """The players table: first arrival wins on id_espn and on non-null id_xmlbam."""
    cands = player_candidates(feed)
    keys = cands.select("record_id", F.col("player.id_espn").alias("id_espn"), F.col("player.id_xmlbam").alias("id_xmlbam"))
    accepted = resolve_two_keys(keys, "record_id", "id_espn", "id_xmlbam").select("record_id")
    kept = cands.join(accepted, "record_id", "left_semi")
    cols = [F.col(f"player.{c}").alias(c) for c in PLAYER_COLUMNS]
    return kept.select(*cols, *([F.col("record_id")] if with_record_id else []))


def classify_player_types(feed: DataFrame) -> DataFrame:
    """Batter or pitcher label of every record with an integer id_espn."""
    recs = records(feed).where(F.col("player.id_espn").isNotNull())
    return recs.select("record_id", F.col("player.id_espn").alias("id_espn"), "player_type")


def _kept_ids(players: DataFrame) -> DataFrame:
    return players.select(F.col("id_espn").alias("player_id"))


def _loaded(feed: DataFrame) -> DataFrame:
    return records(feed).where(F.col("player.id_espn").isNotNull()).withColumn("player_id", F.col("player.id_espn"))


# ---------------------------------------------------------------- stats

STAT_KEY = ["player_id", "season_id", "stat_period"]


def period_rows(feed: DataFrame, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """One row per non-empty ESPN or Savant tabular period of each record, as raw text."""
    rows = _loaded(feed).select("record_id", "player_id", "player_type", F.inline("periods"))
    return rows.withColumn("season_id", F.lit(season_id).cast("int"))


def _stat_columns(period: Column, stats: list[str], aliases: dict[str, list[str]], integers: list[str]) -> list[Column]:
    out = []
    for name in stats:
        keys = aliases.get(name, [name])
        text = F.coalesce(*[period[k] for k in keys])
        value = try_cast(text, "double")
        out.append((rounded_int(value) if name in integers else value).alias(name))
    return out


def _stat_candidates(feed: DataFrame, season_id: int, kind: str) -> DataFrame:
    rows = period_rows(feed, season_id)
    rows = rows.where((F.col("player_type") == "batter") if kind == "batting" else (F.col("player_type") != "batter"))
    rows = rows.select("player_id", "season_id", "stat_period", "record_id", "period_text")
    return keep_last(rows, STAT_KEY, ["record_id"], keys_not_null=True)


def _stat_table(winners: DataFrame, kind: str, with_source: bool) -> DataFrame:
    if kind == "batting":
        stats, aliases, ints = vocab.BATTING_STATS, vocab.BATTING_ALIASES, vocab.BATTING_INTEGER_STATS
    else:
        stats, aliases, ints = vocab.PITCHING_STATS, vocab.PITCHING_ALIASES, vocab.PITCHING_INTEGER_STATS
    read = [key for name in stats for key in aliases.get(name, [name])]
    parsed = winners.select("player_id", "season_id", "stat_period", "record_id", text_fields("period_text", read).alias("_p"))
    cols = [F.col("player_id"), F.col("season_id"), F.col("stat_period")]
    if with_source:
        cols.append(F.col("record_id").alias("source_record_id"))
    return parsed.select(*cols, *_stat_columns(F.col("_p"), stats, aliases, ints))


def stat_candidates(feed: DataFrame, kind: str, season_id: int = vocab.DEFAULT_SEASON, with_source: bool = False) -> DataFrame:
    """Stat rows resolved by last arrival, before the player-existence filter."""
    return _stat_table(_stat_candidates(feed, season_id, kind), kind, with_source)


def build_stats(feed: DataFrame, kind: str, players: DataFrame | None = None,
                season_id: int = vocab.DEFAULT_SEASON, with_source: bool = False) -> DataFrame:
    """Batting (``kind='batting'``) or pitching stats table: latest arrival per period wins.

    Batters' ESPN and Savant tabular periods go to batting, everyone else's to
    pitching.  Aliases fill a column from its first non-null key; zero is a
    value.  Rows of players missing from the players table are dropped.  The
    period text is deduplicated first and only the winners' stats are parsed.
    """
    players = build_players(feed) if players is None else players
    winners = _stat_candidates(feed, season_id, kind).join(_kept_ids(players), "player_id", "left_semi")
    return _stat_table(winners, kind, with_source)


# ---------------------------------------------------------------- projections and valuations

PROJECTION_KEY = ["player_id", "season_id", "projection_source", "projection_period", "player_type"]


def projection_candidates(feed: DataFrame, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """Non-empty Fangraphs periods and Savant blobs of each record, as JSON text."""
    rows = _loaded(feed).select("record_id", "player_id", F.col("player_type").alias("_type"), F.inline("projections"))
    return rows.select(
        "player_id", F.lit(season_id).cast("int").alias("season_id"), "projection_source", "projection_period",
        F.when(F.col("_type") == "batter", F.lit("hitter")).otherwise(F.lit("pitcher")).alias("player_type"),
        "projections", "record_id", "slot",
    )


def build_projections(feed: DataFrame, players: DataFrame | None = None, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """Projection payloads: first arrival per (player, season, source, period, type) wins."""
    players = build_players(feed) if players is None else players
    rows = keep_first(projection_candidates(feed, season_id), PROJECTION_KEY, ["record_id", "slot"], keys_not_null=True)
    rows = rows.join(_kept_ids(players), "player_id", "left_semi")
    return rows.select(*PROJECTION_KEY, "projections")


VALUATION_KEY = ["player_id", "season_id", "primary_position", "valuation_type"]


def valuation_candidates(feed: DataFrame, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """Every non-empty object entry of each record's valuations map that names a position."""
    entries = _loaded(feed).select("record_id", "player_id", F.inline("valuations"))
    e = typed_fields(F.col("entry_text"), VALUATION_ENTRY)
    return entries.select(
        "record_id", "entry_pos", "player_id", F.lit(season_id).cast("int").alias("season_id"), "valuation_type",
        e["primary_position"].alias("primary_position"), e["tier"].alias("tier"),
        e["total_z"].alias("total_z"), e["total_dollars"].alias("total_dollars"), "entry_text",
    ).where(F.col("primary_position").isNotNull())


def build_valuations(feed: DataFrame, players: DataFrame | None = None, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """Valuations: first arrival per key wins; ids 1, 2, 3 ... in arrival order."""
    players = build_players(feed) if players is None else players
    cands = valuation_candidates(feed, season_id).drop("entry_text")
    kept = keep_first(cands, VALUATION_KEY, ["record_id", "entry_pos"], keys_not_null=True).join(_kept_ids(players), "player_id", "left_semi")
    return number_valuations(kept)


def number_valuations(kept: DataFrame) -> DataFrame:
    """Valuations with ids 1, 2, 3 ... in arrival order."""
    numbered = assign_dense_ids(kept, ["record_id", "entry_pos"], "id")
    return numbered.select("id", "player_id", "season_id", "valuation_type", "primary_position", "tier", "total_z", "total_dollars")


def valuation_detail_candidates(feed: DataFrame, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """One row per z_scores key of every valuation candidate, duplicates included."""
    cands = valuation_candidates(feed, season_id)
    parsed = cands.select(*VALUATION_KEY, "record_id", "entry_pos", json_map(F.col("entry_text")).alias("_e"))
    z = json_map(get(F.col("_e"), "z_scores"))
    dollars = json_map(get(F.col("_e"), "dollar_values"))
    rows = parsed.select(*VALUATION_KEY, "record_id", "entry_pos", dollars.alias("_d"),
                         F.posexplode(z).alias("key_pos", "stat_category", "z_text"))
    return rows.select(*VALUATION_KEY, "record_id", "entry_pos", "key_pos", "stat_category",
                       try_cast(F.col("z_text"), "double").alias("z_score"),
                       try_cast(F.try_element_at(F.col("_d"), F.col("stat_category")), "double").alias("dollar_value"))


def build_valuation_details(feed: DataFrame, valuations: DataFrame | None = None, players: DataFrame | None = None,
                            season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """Per-category z-scores and dollars under each kept valuation.

    Details come from every candidate valuation, discarded duplicates
    included; the first arrival per (valuation, category) wins.  They are
    resolved on the valuation's natural key before the id lookup join.
    """
    valuations = build_valuations(feed, players, season_id) if valuations is None else valuations
    return details_of(first_details(feed, season_id), valuations)


def first_details(feed: DataFrame, season_id: int = vocab.DEFAULT_SEASON) -> DataFrame:
    """The first arrival per (valuation, category), under the valuation's natural key."""
    return keep_first(valuation_detail_candidates(feed, season_id), VALUATION_KEY + ["stat_category"],
                      ["record_id", "entry_pos", "key_pos"], keys_not_null=True)


def details_of(rows: DataFrame, valuations: DataFrame) -> DataFrame:
    """Detail rows of the given valuations, under their ids."""
    ids = valuations.select(F.col("id").alias("valuation_id"), *VALUATION_KEY)
    return rows.join(ids, VALUATION_KEY).select("valuation_id", "stat_category", "z_score", "dollar_value")


def feed_conflicts(feed: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """Players offered by both the hitter and the pitcher feed, with each feed's first name."""
    players = build_players(feed) if players is None else players
    cands = player_candidates(feed).select("record_id", "feed", F.col("player.id_espn").alias("id_espn"),
                                           F.col("player.name").alias("name"))
    per_feed = cands.groupBy("id_espn").agg(
        F.min_by(F.col("name"), F.when(F.col("feed") == "hitters", F.col("record_id"))).alias("hitter_name"),
        F.min_by(F.col("name"), F.when(F.col("feed") == "pitchers", F.col("record_id"))).alias("pitcher_name"),
        F.count_if(F.col("feed") == "hitters").alias("_h"),
        F.count_if(F.col("feed") == "pitchers").alias("_p"),
        F.count(F.lit(1)).alias("records"),
    ).where((F.col("_h") > 0) & (F.col("_p") > 0))
    kept = players.select("id_espn", F.col("name").alias("kept_name"))
    return per_feed.join(kept, "id_espn", "left").select(
        "id_espn", "hitter_name", "pitcher_name", "kept_name", "records",
        (~F.col("hitter_name").eqNullSafe(F.col("pitcher_name"))).alias("differ"),
    )
