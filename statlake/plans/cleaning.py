"""Table-wide record cleaning: canonical player records, retired players, enrichment merge.

These run over the player feed (or the players table) as column expressions;
only the reduction of names to plain letters needs Python, in Arrow batches.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.json import get, has_key, json_map
from ..functions.cast import try_cast

# Leading/trailing white space of any kind (Unicode spaces and separators included).
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

CANONICAL_SCALARS = (
    "struct<id:bigint,id_espn:bigint,jersey:int,injured:boolean,active:boolean>"
)


def strip_text(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _pick(m: Column, camel: str, snake: str) -> Column:
    """The camelCase key's value when that key is present, else the snake_case key's."""
    return F.when(has_key(m, camel), get(m, camel)).otherwise(get(m, snake))


def _int_text(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*-?[0-9]+\s*$"), try_cast(F.trim(text), "bigint"))


def canonical_records(feed: DataFrame) -> DataFrame:
    """All records in canonical form, with ``reject_reason`` set for rejected ones."""
    m = json_map("doc")
    parsed = feed.select("record_id", m.alias("m"), F.from_json("doc", CANONICAL_SCALARS).alias("t"))
    m, t = F.col("m"), F.col("t")
    id_value = F.when(has_key(m, "id"), F.coalesce(t["id"], _int_text(get(m, "id")))).otherwise(
        F.coalesce(t["id_espn"], _int_text(get(m, "id_espn"))))
    jersey_text = get(m, "jersey")
    jersey = F.coalesce(t["jersey"], F.when(jersey_text.rlike(r"^[0-9]+$"), try_cast(jersey_text, "int")))
    slots_text = _pick(m, "eligibleSlots", "eligible_slots")
    slots = F.when(has_key(m, "eligibleSlots") | has_key(m, "eligible_slots"),
                   F.transform(F.from_json(slots_text, "array<string>"), strip_text)).otherwise(
        F.array().cast("array<string>"))
    status = strip_text(get(m, "status"))
    reason = (
        F.when(m.isNull(), F.lit("not_an_object"))
        .when(get(m, "status") == "retired", F.lit("retired"))
        .when(jersey_text.isNotNull() & t["jersey"].isNull() & ~jersey_text.rlike(r"^[0-9]*$"), F.lit("bad_jersey"))
    )
    return parsed.select(
        "record_id",
        id_value.alias("id_espn"),
        strip_text(get(m, "name")).alias("name"),
        strip_text(_pick(m, "firstName", "first_name")).alias("first_name"),
        strip_text(_pick(m, "lastName", "last_name")).alias("last_name"),
        strip_text(get(m, "slug")).alias("slug_espn"),
        strip_text(_pick(m, "primaryPosition", "primary_position")).alias("primary_position"),
        slots.alias("eligible_slots"),
        strip_text(_pick(m, "proTeam", "pro_team")).alias("pro_team"),
        strip_text(_pick(m, "injuryStatus", "injury_status")).alias("injury_status"),
        status.alias("status"),
        F.when(has_key(m, "injured"), t["injured"]).otherwise(F.lit(False)).alias("injured"),
        F.when(has_key(m, "active"), t["active"]).otherwise(F.lit(False)).alias("active"),
        F.when(jersey_text == "", F.lit(None).cast("int")).otherwise(jersey).alias("jersey"),
        reason.alias("reject_reason"),
    )


CANONICAL_COLUMNS = ["record_id", "id_espn", "name", "first_name", "last_name", "slug_espn", "primary_position",
                     "eligible_slots", "pro_team", "injury_status", "status", "injured", "active", "jersey"]


def canonicalize_player_records(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept canonical records, rejected records with their reason)."""
    recs = canonical_records(feed)
    kept = recs.where(F.col("reject_reason").isNull()).select(*CANONICAL_COLUMNS)
    rejected = recs.where(F.col("reject_reason").isNotNull()).select("record_id", "reject_reason")
    return kept, rejected


def name_consistency(canonical: DataFrame) -> DataFrame:
    """True when the full name contains both first and last name (case- and accent-sensitive)."""
    n, f, l_ = F.col("name"), F.col("first_name"), F.col("last_name")
    filled = n.isNotNull() & f.isNotNull() & l_.isNotNull() & (n != "") & (f != "") & (l_ != "")
    ok = F.when(filled, F.contains(n, f) & F.contains(n, l_)).otherwise(F.lit(False))
    return canonical.select("record_id", ok.alias("consistent"))


def sparse_player_records(canonical: DataFrame) -> DataFrame:
    """Each canonical record as JSON without its null fields, plus fullName."""
    fields = [c for c in CANONICAL_COLUMNS if c != "record_id"]
    full = F.when(F.col("name") != "", F.col("name"))
    record = F.to_json(F.struct(*[F.col(c) for c in fields], full.alias("fullName")))
    return canonical.select("record_id", record.alias("record"))


def reject_retired(players: DataFrame) -> DataFrame:
    """Every player with ``rejected`` true exactly when status is ``retired``."""
    return players.select("id_espn", "status", F.coalesce(F.col("status") == "retired", F.lit(False)).alias("rejected"))


def split_retired(players: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept players, rejected retired players)."""
    flagged = players.withColumn("_r", F.coalesce(F.col("status") == "retired", F.lit(False)))
    return flagged.where(~F.col("_r")).drop("_r"), flagged.where(F.col("_r")).drop("_r")


def merge_enrichment(players: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Merge a second id source: ids, slug and route overwrite when sent; names fill blanks only.

    Per player the enrichment row with the latest ``fetched_at`` is used, ties
    to the greatest ``playerid`` (rows are picked map-side per id before the
    join, so a player with many rows never lands whole in one task).
    """
    cols = ["playerid", "xmlbam_id", "slug", "stats_api", "name", "ascii_name", "fetched_at"]
    order = F.struct("fetched_at", "playerid", F.struct(*cols))
    best = enrichment.where(F.col("id_espn").isNotNull()).groupBy("id_espn").agg(
        F.max_by(F.struct(*cols), order).alias("e"))
    joined = players.select("id_espn", "id_fangraphs", "id_xmlbam", "fangraphs_api_route", "name_ascii").join(best, "id_espn", "left")
    e = F.col("e")
    blank_ascii = F.col("name_ascii").isNull() | (F.col("name_ascii") == "")
    return joined.select(
        "id_espn",
        F.coalesce(e["playerid"], F.col("id_fangraphs")).alias("id_fangraphs"),
        F.coalesce(e["xmlbam_id"], F.col("id_xmlbam")).alias("id_xmlbam"),
        e["slug"].alias("slug_fangraphs"),
        F.coalesce(e["stats_api"], F.col("fangraphs_api_route")).alias("fangraphs_api_route"),
        e["name"].alias("name_nonascii"),
        F.when(blank_ascii, F.coalesce(e["ascii_name"], F.col("name_ascii"))).otherwise(F.col("name_ascii")).alias("name_ascii"),
    )


@F.pandas_udf(StringType())
def reduced_name(names: pd.Series) -> pd.Series:
    """Letters and digits of a name, lower-cased and without accents; NULL when none are left."""
    def reduce(name: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] == "L"
                       or unicodedata.category(c) == "Nd").lower()
    return names.map(lambda name: (reduce(name) or None) if name else None)


def match_unpaired_ids(enrichment: DataFrame, players: DataFrame) -> DataFrame:
    """The player behind each second-source record that came without a player id.

    The MLB id, the source's own id and the name are tried in this order, and the
    first that fits exactly one player decides.  Each rule joins a table with one
    row per id or name, so its size follows the players, not the matches.
    """
    rows = enrichment.where(F.col("id_espn").isNull()).select("playerid", "xmlbam_id", "name").distinct()
    rows = rows.withColumn("name_key", reduced_name("name"))
    rules = [("xmlbam", "xmlbam_id", F.col("id_xmlbam")), ("playerid", "playerid", F.col("id_fangraphs")),
             ("name", "name_key", reduced_name("name"))]
    for rule, column, value in rules:
        only = players.select("id_espn", value.alias(column)).where(F.col(column).isNotNull()).groupBy(column).agg(
            F.min("id_espn").alias(f"_{rule}"), F.count(F.lit(1)).alias("_n")).where("_n = 1").drop("_n")
        rows = rows.join(only, column, "left")
    found = [F.col(f"_{rule}") for rule, _, _ in rules]
    matched_by = F.coalesce(*[F.when(c.isNotNull(), F.lit(rule)) for c, (rule, _, _) in zip(found, rules)])
    return rows.select("playerid", "xmlbam_id", "name", F.coalesce(*found).alias("id_espn"), matched_by.alias("matched_by"))
