"""Fixed schemas of the catalogue tables, the record export and the edit sheets.

Integer keys are BIGINT.  Sheet cells are always text: dates such as ``1999``
and ``1999-03`` and numbers such as ``2.50`` must survive untouched.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fondspark import SHEET_COLUMNS


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, B, I, T, BIN = StringType(), LongType(), BooleanType(), IntegerType(), TimestampType(), BinaryType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "enumeration_value": _schema(("id", L), ("enumeration", S), ("value", S), ("position", I)),
    "resource": _schema(("id", L), ("repo_id", L), ("identifier", S), ("title", S), ("ead_id", S)),
    "archival_object": _schema(
        ("id", L), ("repo_id", L), ("root_record_id", L), ("parent_id", L), ("position", L),
        ("level_id", L), ("title", S), ("component_id", S), ("ref_id", S), ("publish", B),
        ("lock_version", L), ("system_mtime", T),
    ),
    "object_date": _schema(
        ("id", L), ("archival_object_id", L), ("date_type_id", L), ("label_id", L),
        ("expression", S), ("begin", S), ("end", S),
    ),
    "extent": _schema(
        ("id", L), ("archival_object_id", L), ("extent_type_id", L), ("portion_id", L),
        ("number", S), ("container_summary", S),
    ),
    "note": _schema(("id", L), ("archival_object_id", L), ("notes", BIN), ("publish", B)),
    "object_instance": _schema(
        ("id", L), ("archival_object_id", L), ("instance_type", S), ("digital_object_id", L),
    ),
    "digital_object": _schema(
        ("id", L), ("repo_id", L), ("digital_object_id", S), ("title", S), ("publish", B),
    ),
    "record_json": _schema(("uri", S), ("lock_version", L), ("system_mtime", T), ("json", S)),
    "record_change": _schema(("uri", S), ("lock_version", L), ("system_mtime", T), ("json", S)),
    "edit_row": _schema(("source_file", S), ("row_no", L), *[(c, S) for c in SHEET_COLUMNS]),
    "bulk_edit_row": _schema(("source_file", S), ("row_no", L), *[(c, S) for c in SHEET_COLUMNS]),
    "write_response": _schema(
        ("source_file", S), ("row_no", L), ("uri", S), ("attempt", I), ("received_at", T), ("body", S),
    ),
}

SHEET_SCHEMA = _schema(*[(c, S) for c in SHEET_COLUMNS])
