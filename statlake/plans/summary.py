"""Position-summary CSV files of the valuation model, read by header name.

The files arrive as lines (one row per CSV line with its file and line
number).  Each file's header is line 0; cells bind to columns by header
name, so reordered, reduced or widened headers read correctly, and a column
the header lacks reads NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import cast_text_number
from ..operators.dedup import keep_first
from . import vocab

# A cell up to its comma: plain text and quoted stretches, which may hold commas and line feeds.
_CSV_CELL = r'((?:[^",]++|"[^"]*+")*+),'


def csv_cells(line: Column) -> Column:
    """The fields of one CSV line, quotes removed and doubled quotes unescaped."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_CELL), 1)
    return F.transform(raw, lambda c: F.when(c.rlike(r'(?s)\A".*"\z'),
                                             F.regexp_replace(F.regexp_extract(c, r'(?s)\A"(.*)"\z', 1), '""', '"')).otherwise(c))


def header_map(header: Column, cells: Column) -> Column:
    """Map of header name to cell; surplus cells are ignored, missing ones NULL.

    A repeated header name keeps its last cell (``spark.sql.mapKeyDedupPolicy``
    is set to ``LAST_WIN`` by the session settings).
    """
    padded = F.transform(header, lambda _, i: F.try_element_at(cells, (i + 1).cast("int")))
    return F.map_from_arrays(header, padded)


def cell(row: Column, name: str) -> Column:
    """The cell under header ``name``; NULL when the header lacks it or the cell is empty."""
    value = F.try_element_at(row, F.lit(name))
    return F.when(value != "", value)


def summary_rows(summary_lines: DataFrame, scenarios: list[str] | None = None) -> DataFrame:
    """One row per data line of the scenario files: its header-name map and position."""
    scenarios = scenarios or vocab.SCENARIOS
    lines = summary_lines.where(F.col("scenario").isin(*scenarios))
    headers = lines.where(F.col("line_no") == 0).select("file_name", csv_cells(F.col("line")).alias("header"))
    body = lines.where((F.col("line_no") > 0) & (F.col("line") != "")).select(
        "file_name", "line_no", "line_id", F.col("scenario").alias("valuation_type"), csv_cells(F.col("line")).alias("cells"))
    rows = body.join(headers, "file_name").select(
        "file_name", "line_no", "line_id", "valuation_type", header_map(F.col("header"), F.col("cells")).alias("row"))
    return rows.select("file_name", "line_no", "line_id", "valuation_type", cell(F.col("row"), "position").alias("position"), "row")


def build_position_summary(summary_lines: DataFrame, scenarios: list[str] | None = None,
                           with_line_id: bool = False) -> DataFrame:
    """Typed position-summary rows of the valuation scenarios; first line per (file, position) wins."""
    keyed = summary_rows(summary_lines, scenarios)
    kept = keep_first(keyed, ["file_name", "position"], ["line_no"])
    r = F.col("row")
    measures = F.create_map(*[x for name in vocab.SUMMARY_COLUMNS for x in (F.lit(name), cast_text_number(cell(r, name)))])
    return kept.select(
        "file_name", "position", "valuation_type", cell(r, "role").alias("role"),
        cast_text_number(cell(r, "rostered_count"), "int").alias("rostered_count"),
        cast_text_number(cell(r, "replacement_tier_count"), "int").alias("replacement_tier_count"),
        cast_text_number(cell(r, "total_budget")).alias("total_budget"),
        measures.alias("measures"), *(["line_id"] if with_line_id else []),
    )


def flatten_measures(summary: DataFrame) -> DataFrame:
    """One column per measure, as the relational table declares them."""
    return summary.select(*[c for c in summary.columns if c != "measures"],
                          *[F.col("measures")[name].alias(name) for name in vocab.SUMMARY_COLUMNS])

