"""Column expressions for loosely shaped JSON text.

Feeds arrive as JSON text whose shape is only loosely promised: keys may be
absent or explicitly null, containers may be empty, numbers may be bare
``Infinity`` or ``NaN``.  ``from_json`` into ``map<string,string>`` keeps key
presence, tolerates the non-standard numbers and hands nested values back as
strict JSON text, so documents are parsed one level at a time with it.
Typed scalar reads use a typed struct, which rejects a value of the wrong
JSON type field by field (``"2"`` or ``3.0`` never read as an integer).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cast import try_cast

TEXT_MAP = "map<string,string>"


def json_map(text: Column | str) -> Column:
    """Parse JSON object text into ``map<string,string>``; NULL unless an object."""
    return F.from_json(_col(text), TEXT_MAP)


def typed_fields(text: Column | str, ddl: str) -> Column:
    """Parse JSON object text into a struct of scalars with strict JSON types."""
    return F.from_json(_col(text), ddl)


def text_fields(text: Column | str, names: Sequence[str]) -> Column:
    """Parse JSON object text into a struct with the text of each named key, NULL when absent or null.

    Where many keys of one object are read, this is several times faster than looking each up in a map.
    """
    return F.from_json(_col(text), f"struct<{','.join(f'`{n}`:string' for n in dict.fromkeys(names))}>")


def has_key(m: Column, key: str) -> Column:
    """True when the parsed object holds ``key`` (even with a null value)."""
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def get(m: Column, key: str) -> Column:
    """Text of ``key`` in a parsed object, NULL when absent or null."""
    return F.try_element_at(m, F.lit(key))


def default_if_absent(m: Column, key: str, value: Column, default: Column) -> Column:
    """``value`` when the key is present (an explicit null stays NULL), else ``default``."""
    return F.when(has_key(m, key), value).otherwise(default)


def truthy_json(value_json: Column) -> Column:
    """Truth of a JSON value given as strict JSON text (``to_json`` of a variant).

    ``null``, ``false``, zero, ``""``, ``{}`` and ``[]`` are false, as in
    Python; every other value is true.
    """
    t = F.trim(value_json)
    falsy = (
        t.isNull()
        | t.isin("null", "false", '""', "{}", "[]")
        | (t.rlike(r"^-?[0-9.eE+-]+$") & (try_cast(t, "double") == F.lit(0.0)))
        | (F.regexp_replace(t, r"\s", "").isin("{}", "[]"))
    )
    return ~falsy


def as_json_array(text: Column) -> Column:
    """Wrap a lone object in brackets so an object-or-list field reads as a list."""
    t = F.trim(text)
    return F.when(t.startswith("{"), F.concat(F.lit("["), t, F.lit("]"))).otherwise(t)


def keys_outside(m: Column, known: Sequence[str]) -> Column:
    """Sorted distinct keys of a parsed object that are not in ``known``."""
    return F.array_sort(F.array_distinct(F.array_except(F.map_keys(m), F.array(*[F.lit(k) for k in known]))))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
