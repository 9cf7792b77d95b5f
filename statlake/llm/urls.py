"""Judging page addresses by lists and by what is known of similar addresses.

Listed rules decide first.  For the rest, the paths of each host form a tree of
templates: at every level a path segment that is frequent among its siblings stays,
all others become a wildcard.  Branches whose share of bad pages does not differ from
their siblings' are judged together, and a template is rejected when its smoothed share
of bad pages among the labelled ones is high.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.session import cut_lineage

#: Levels of a path that the tree tells apart.
LEVELS = 3
#: A segment stays if so many pages have it, and this share of those under the same parent.
LEAST_PAGES, LEAST_SHARE = 10, 0.02
#: Standard errors by which a branch must differ from its siblings to be judged alone.
DIFFERENT = 2.0
#: Labelled pages that the overall share counts as, and the share of bad pages that rejects.
PRIOR_PAGES, REJECT_SHARE = 5.0, 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host (with any port) and the path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def match_rules(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), else null.

    A rule is a host and the beginning of a path; it fits the host and its
    subdomains.  The rules become one expression, so they are meant to be a
    short list.
    """
    matches = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        matches.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*matches) if matches else F.lit(None).cast("struct<rule: string, verdict: string>")


def add_templates(pages: DataFrame) -> DataFrame:
    """Add ``parent`` and ``template`` to (host, path) rows: the path with its variable segments as ``*``.

    Segments are counted before anything is joined, and at most 1 / LEAST_SHARE
    segments of a parent are frequent, so even a host with most of the pages
    adds a few rows only.
    """
    segments = F.slice(F.split(F.regexp_replace("path", "^/", ""), "/"), 1, LEVELS)
    pages = pages.withColumns({"_segments": segments, "parent": F.lit(""), "template": F.lit("")})
    for level in range(LEVELS):
        pages = cut_lineage(pages)  # each level is read for its counts and for its rows
        pages = pages.withColumn("_segment", F.get("_segments", F.lit(level)))
        counts = pages.where("_segment is not null").groupBy("host", "template", "_segment").agg(F.count("*").alias("n"))
        totals = counts.groupBy("host", "template").agg(F.sum("n").alias("total"))
        frequent = (counts.where(F.col("n") >= LEAST_PAGES).join(totals, ["host", "template"])
                    .where(F.col("n") >= LEAST_SHARE * F.col("total"))
                    .select("host", "template", "_segment", F.lit(True).alias("_stays")))
        part = F.when(F.col("_stays"), F.col("_segment")).otherwise(F.lit("*"))
        grown = F.col("_segment").isNotNull()
        pages = pages.join(frequent, ["host", "template", "_segment"], "left").withColumns({
            "parent": F.when(grown, F.col("template")).otherwise(F.col("parent")),
            "template": F.when(grown, F.concat("template", F.lit("/"), part)).otherwise(F.col("template")),
        }).drop("_stays")
    return cut_lineage(pages.drop("_segments", "_segment"))


def judge_templates(pages: DataFrame) -> DataFrame:
    """(host, parent, template, n_pages, n_labelled, share, verdict) from pages with templates and ``bad``.

    ``bad`` is true, false, or null for pages without a label.  Without any
    labelled page nothing is rejected.
    """
    bad = F.sum(F.col("bad").cast("long"))
    branches = pages.groupBy("host", "parent", "template").agg(
        F.count("*").alias("n_pages"), F.count("bad").alias("n_labelled"), F.coalesce(bad, F.lit(0)).alias("n_bad"))
    overall = branches.agg(F.try_divide(F.sum("n_bad"), F.sum("n_labelled")).alias("overall"))
    siblings = branches.groupBy("host", "parent").agg(F.sum("n_labelled").alias("all_labelled"), F.sum("n_bad").alias("all_bad"))
    usual = F.try_divide("all_bad", "all_labelled")
    error = F.sqrt(F.try_divide(usual * (1 - usual), F.col("n_labelled")))
    alone = F.coalesce(F.abs(F.try_divide("n_bad", "n_labelled") - usual) > DIFFERENT * error, F.lit(False))
    branches = branches.join(siblings, ["host", "parent"]).withColumn("group", F.when(alone, F.col("template")).otherwise(""))
    merged = branches.groupBy("host", "parent", "group").agg(F.sum("n_labelled").alias("labelled"), F.sum("n_bad").alias("bad"))
    share = ((F.col("bad") + PRIOR_PAGES * F.coalesce("overall", F.lit(0.0))) / (F.col("labelled") + PRIOR_PAGES))
    return (branches.join(merged, ["host", "parent", "group"]).join(F.broadcast(overall))  # one row
            .select("host", "parent", "template", "n_pages", "n_labelled", share.alias("share"),
                    F.when(share >= REJECT_SHARE, "block").otherwise("allow").alias("verdict")))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, share) for (page_id, url, bad) rows.

    A rule's verdict holds where one fits, else that of the address's template.
    Null and odd addresses have an empty host and path and are judged together.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), "bad")
    pages = add_templates(pages.withColumn("_match", match_rules(F.col("host"), F.col("path"), rules)))
    verdicts = judge_templates(pages).select("host", "parent", "template", "share", F.col("verdict").alias("_verdict"))
    return pages.join(verdicts, ["host", "parent", "template"]).select(
        "page_id", "host", "path", F.col("_match.rule").alias("rule"),
        F.coalesce("_match.verdict", "_verdict").alias("verdict"), "template", "share")
