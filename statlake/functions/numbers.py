"""Numeric and time conversions with the rounding rules of the load tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cast import try_cast


def finite(c: Column) -> Column:
    """``c`` when it is a finite double, else NULL (NaN and ±Infinity drop out)."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round half away from zero into ``decimal(precision, scale)``.

    NaN and ±Infinity become NULL, and so does a value that does not fit.
    Doubles are rounded through their shortest decimal text, so 4.5675
    becomes 4.568 and 0.5005 becomes 0.501.
    """
    text = try_cast(finite(c.cast("double")), "string")
    return try_cast(F.round(try_cast(text, "decimal(38,18)"), scale), f"decimal({precision},{scale})")


def rounded_int(c: Column, type_name: str = "int") -> Column:
    """Integer column value: fractions round half away from zero, NaN/Infinity NULL."""
    return try_cast(F.round(finite(c.cast("double")), 0), type_name)


def parse_iso_timestamp(text: Column) -> Column:
    """ISO 8601 text (``Z`` or an offset) as UTC wall time, NULL when unparsable.

    ``2026-03-15T20:28:09+02:00`` gives 18:28:09; ``2026``, ``not-a-date`` and
    ``""`` give NULL.  Requires a UTC session time zone.
    """
    pattern = (
        r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
        r"(Z|z|[+-]\d{2}(:?\d{2})?)?$"
    )
    t = F.trim(text)
    ts = F.when(t.rlike(pattern), try_cast(t, "timestamp"))
    return ts.cast("timestamp_ntz")


def cast_text_number(text: Column, type_name: str = "double") -> Column:
    """Number written as text: padded, exponent, ``NaN`` and ``inf`` accepted; ``''`` and bad text NULL."""
    return try_cast(F.trim(text), type_name)
