"""Null-on-failure casts that keep ANSI mode's strictness elsewhere."""

from __future__ import annotations

from pyspark.sql import Column


def try_cast(c: Column, type_name: str) -> Column:
    """Cast ``c`` to ``type_name``; a value that does not convert becomes NULL."""
    return c.try_cast(type_name)
