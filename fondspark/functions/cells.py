"""Blank tests for sheet cells.

A blank cell is NULL or the empty string.  Whitespace is a value: a cell with a
single space overwrites, exactly as the import always has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def not_blank(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def blank_to_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))
