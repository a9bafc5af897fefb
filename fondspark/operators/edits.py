"""Edit-sheet rows: routing, gates, record lookup and sheet checks.

Routing is a column expression of ``source_file`` (no join), so filtering the
update or create rows is a plain pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark import SHEET_COLUMNS
from fondspark.functions.cells import not_blank
from fondspark.operators.common import lookup
from fondspark.operators.merge import access_mode, date_gate, extent_gate


def route_mode(source_file: Column, mode: str | None = None) -> Column:
    """'create' when the path contains 'create', else 'update' when it contains
    'update', else 'error' (case-sensitive); an explicit mode overrides."""
    if mode is not None:
        return F.lit(mode)
    return (
        F.when(F.coalesce(source_file.contains("create"), F.lit(False)), F.lit("create"))
        .when(F.coalesce(source_file.contains("update"), F.lit(False)), F.lit("update"))
        .otherwise(F.lit("error"))
    )


def route_edits(edit_row: DataFrame, mode: str | None = None) -> DataFrame:
    return edit_row.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "source_file", "n_rows", route_mode(F.col("source_file"), mode).alias("mode")
    )


def rows_for(edit_row: DataFrame, wanted: str, mode: str | None = None) -> DataFrame:
    """Edit rows of files routed to ``wanted`` ('update' or 'create')."""
    return edit_row.where(route_mode(F.col("source_file"), mode) == wanted)


def edit_struct(prefix: str = "") -> Column:
    """The edit row as one struct (order key first, then the 26 cells)."""
    return F.struct(
        F.col(prefix + "source_file").alias("source_file"),
        F.col(prefix + "row_no").alias("row_no"),
        *[F.col(prefix + c).alias(c) for c in SHEET_COLUMNS],
    )


def edit_gates(edit_row: DataFrame) -> DataFrame:
    e = edit_struct()
    gates = {
        "title_gate": not_blank(F.col("title")),
        "extent1_gate": extent_gate(e, 1),
        "extent2_gate": extent_gate(e, 2),
        "date_gate": date_gate(e),
        "scope_gate": not_blank(F.col("scope_content")),
        "arrangement_gate": not_blank(F.col("arrangement")),
        "process_gate": not_blank(F.col("process_info")),
        "finding_aid_gate": not_blank(F.col("other_find_aid")),
    }
    mode = access_mode(e)
    any_gate = F.lit(False)
    for g in gates.values():
        any_gate = any_gate | g
    return edit_row.select(
        "source_file", "row_no", *[g.alias(k) for k, g in gates.items()], mode.alias("access_mode"),
        (any_gate | (mode != "none")).alias("any_gate"),
    )


def lookup_records(updates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Pair each update row with the current record its URI names exactly."""
    found = snapshot.select("uri", F.lit(True).alias("_found"), "lock_version", "valid")
    rows = updates.select("source_file", "row_no", F.col("archival_object_uri").alias("uri"))
    return lookup(rows, found, "uri").select(
        "source_file", "row_no", "uri", F.coalesce("_found", F.lit(False)).alias("found"), "lock_version", "valid")
