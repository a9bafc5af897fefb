"""Reading stored notes: raw-byte classification and typed extraction.

A note is one JSON document stored as bytes.  The export classifies notes by
substring tests on the raw bytes (so a note whose text mentions
``scopecontent`` counts as a scope note), while the corrected export and the
merge read the parsed top-level ``type``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fondspark.functions import jsonv

# The five note types the edit sheet carries, with the byte pattern the export
# uses to recognise each.  The arrangement pattern is the stricter compact form.
EXPORT_NOTE_PATTERNS = {
    "scope": "scopecontent",
    "process": "processinfo",
    "finding_aid": "otherfindaid",
    "access": "accessrestrict",
    "arrangement": '"type":"arrangement"',
}

# Note type values by sheet role.
NOTE_TYPES = {
    "scope": "scopecontent",
    "process": "processinfo",
    "finding_aid": "otherfindaid",
    "access": "accessrestrict",
    "arrangement": "arrangement",
}


def raw_text(notes: Column) -> Column:
    """The note bytes as a string without validation (byte-level matching stays exact)."""
    return notes.cast("string")


def is_utf8(notes: Column) -> Column:
    return F.coalesce(F.is_valid_utf8(raw_text(notes)), F.lit(False))


def parsed(notes: Column) -> Column:
    """The note as VARIANT when its bytes are UTF-8 JSON, else NULL."""
    return F.when(is_utf8(notes), jsonv.parse(raw_text(notes)))


def export_flag(notes: Column, role: str) -> Column:
    return F.coalesce(raw_text(notes).contains(EXPORT_NOTE_PATTERNS[role]), F.lit(False))


def first_content(v: Column) -> Column:
    """``subnotes[0].content`` when it is a JSON string, else NULL."""
    return jsonv.as_string(F.try_variant_get(v, "$.subnotes[0].content", "variant"))


def top_type(v: Column) -> Column:
    """The top-level ``type`` when it is a JSON string, else NULL."""
    return jsonv.as_string(F.try_variant_get(v, "$.type", "variant"))


def restriction_types_list(v: Column) -> Column:
    """``rights_restriction.local_access_restriction_type`` as array<variant>, NULL unless a list."""
    return F.try_variant_get(v, "$.rights_restriction.local_access_restriction_type", "array<variant>")


def variant_text(x: Column) -> Column:
    """Text of a JSON value: the string itself, NULL for null, else its JSON spelling."""
    return F.coalesce(jsonv.as_string(x), F.when(~F.coalesce(jsonv.kind(x) == "VOID", F.lit(False)), F.to_json(x)))


def restriction_types_text(v: Column) -> Column:
    """The restriction type list joined by ', ' ('' for an empty list, NULL unless a list)."""
    items = restriction_types_list(v)
    return F.array_join(F.transform(items, variant_text), ", ")


def restriction_bound(v: Column, key: str) -> Column:
    """``rights_restriction.begin`` or ``.end`` when a JSON string, else NULL."""
    return jsonv.as_string(F.try_variant_get(v, f"$.rights_restriction.{key}", "variant"))
