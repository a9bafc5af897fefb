"""Lossless reading and patching of JSON documents held as VARIANT values.

A record document is parsed once with ``try_parse_json``.  Objects are edited
as ``map<string, variant>``: a key is removed with ``map_filter`` and added back
with ``map_concat``, then the map is turned back into an object with
``to_variant_object``.  Keys an edit does not name survive at every depth.
``to_json`` of a VARIANT sorts object keys, which gives a canonical text for
comparing two documents as JSON values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text to VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def as_object(v: Column) -> Column:
    """The VARIANT as ``map<string, variant>``, or NULL when it is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The VARIANT as ``array<variant>``, or NULL when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT: STRING, OBJECT<...>, ARRAY<...>, VOID for null, ..."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))


def as_string(v: Column) -> Column:
    """The value when the VARIANT is a JSON string; NULL for any other kind."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def is_object(v: Column) -> Column:
    return as_object(v).isNotNull()


def is_array(v: Column) -> Column:
    return as_array(v).isNotNull()


def field(m: Column, key: str) -> Column:
    """Value of ``key`` in an object map (NULL when absent)."""
    return m.getItem(key)


def string_field(m: Column, key: str) -> Column:
    """A top-level string value of an object map, NULL when absent or not a string."""
    return as_string(m.getItem(key))


def to_variant(c: Column) -> Column:
    """Wrap a scalar or array column as VARIANT."""
    return c.cast("variant")


def obj(m: Column) -> Column:
    """Turn an object map back into a VARIANT object."""
    return F.to_variant_object(m)


def build_object(pairs: list[tuple[str, Column]]) -> Column:
    """A VARIANT object from ``(key, variant column)`` pairs; NULL values are left out."""
    args: list[Column] = []
    for key, value in pairs:
        args += [F.lit(key), value]
    entries = F.create_map(*args)
    return F.to_variant_object(F.map_filter(entries, lambda k, v: v.isNotNull()))


def with_keys(m: Column, updates: dict[str, Column]) -> Column:
    """An object map with the given keys set to new VARIANT values."""
    keys = list(updates)
    kept = F.map_filter(m, lambda k, v: ~k.isin(keys))
    args: list[Column] = []
    for key in keys:
        args += [F.lit(key), updates[key]]
    return F.map_concat(kept, F.create_map(*args))


def array_variant(items: Column) -> Column:
    """An ``array<variant>`` column as a VARIANT array."""
    return items.cast("variant")


def canonical(v: Column) -> Column:
    """Canonical JSON text of a VARIANT: keys sorted, numbers normalised."""
    return F.to_json(v)


def canonical_text(text: Column) -> Column:
    """Canonical JSON text of JSON text, NULL when it does not parse."""
    return F.to_json(parse(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Deeply nested merge steps mention their input several times; binding the
    input to a lambda variable keeps the expression tree linear in the number
    of steps instead of exponential.
    """
    return F.get(F.transform(F.array(value), body), 0)


def set_at(items: Column, index: int, value: Column) -> Column:
    """The array with element ``index`` replaced by ``value`` (other elements kept)."""
    return F.transform(items, lambda x, i: F.when(i == F.lit(index), value).otherwise(x))
