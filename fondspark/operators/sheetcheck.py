"""Checks on edit sheets before any record is touched.

Cell-level checks unpivot the sheet into ``(source_file, row_no, column,
value)`` rows, so each check is a filter over one long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondspark import SHEET_COLUMNS
from fondspark.functions.cells import is_blank, not_blank

_WS = r"\p{IsWhite_Space}"

# Sheet cells checked against the controlled vocabulary, with the vocabulary.
VOCABULARY_CELLS = {
    "extent_type_1": "extent_extent_type",
    "extent_type_2": "extent_extent_type",
    "extent_portion_1": "extent_portion",
    "extent_portion_2": "extent_portion",
    "date_type": "date_type",
    "date_label": "date_label",
}


def cells_long(edit_row: DataFrame, columns=SHEET_COLUMNS) -> DataFrame:
    return edit_row.unpivot(["source_file", "row_no"], list(columns), "column", "value")


def lint_edit_sheet(edit_row: DataFrame) -> DataFrame:
    cells = cells_long(edit_row)
    v = F.col("value")
    ws_only = not_blank(v) & v.rlike(f"^{_WS}+$")
    padded = not_blank(v) & ~v.rlike(f"^{_WS}+$") & v.rlike(f"^{_WS}|{_WS}$")
    flag = (F.col("column") == "use_standard_access_note") & not_blank(v) & (v != "Y")
    cell_issues = cells.select(
        "source_file", "row_no", "column",
        F.when(ws_only, F.lit("whitespace_only")).when(padded, F.lit("padded")).alias("issue"), "value",
    ).where(F.col("issue").isNotNull())
    flags = cells.where(flag).select("source_file", "row_no", "column", F.lit("flag_not_y").alias("issue"), "value")

    def partial(name: str, cols: list[str]):
        filled = [not_blank(F.col(c)).cast("int") for c in cols]
        n = sum(filled[1:], filled[0])
        return edit_row.where((n > 0) & (n < len(cols))).select(
            "source_file", "row_no", F.lit(name).alias("column"), F.lit("partial_group").alias("issue"),
            F.lit(None).cast("string").alias("value"),
        )

    groups = [
        partial("extent_1", ["extent_number_1", "extent_type_1", "extent_portion_1"]),
        partial("extent_2", ["extent_number_2", "extent_type_2", "extent_portion_2"]),
        partial("date", ["date_label", "date_type"]),
    ]
    extra = (
        not_blank(F.col("machine_actionable_restriction_type"))
        | not_blank(F.col("timebound_restriction_begin_date"))
        | not_blank(F.col("timebound_restriction_end_date"))
    )
    ignored = edit_row.where(
        extra & is_blank(F.col("access_restrict")) & ~F.coalesce(F.col("use_standard_access_note") == "Y", F.lit(False))
    ).select(
        "source_file", "row_no", F.lit("access").alias("column"), F.lit("ignored_access_cells").alias("issue"),
        F.lit(None).cast("string").alias("value"),
    )
    out = cell_issues.unionByName(flags)
    for g in groups + [ignored]:
        out = out.unionByName(g)
    return out


def detect_mojibake(edit_row: DataFrame) -> DataFrame:
    """Cells that look like UTF-8 read as Latin-1, with the repaired text."""
    cells = cells_long(edit_row).where(F.col("value").isNotNull())
    v = F.col("value")
    latin = F.encode(v, "ISO-8859-1")
    candidate = v.rlike("[^\\x{0000}-\\x{007F}]") & ~v.rlike("[^\\x{0000}-\\x{00FF}]")
    flagged = cells.where(candidate).withColumn("_b", latin).where(F.is_valid_utf8(F.col("_b").cast("string")))
    return flagged.select("source_file", "row_no", "column", "value", F.col("_b").cast("string").alias("repaired"))


def validate_edit_sheet(edit_row: DataFrame, enum: DataFrame) -> DataFrame:
    """Non-blank vocabulary cells whose value is not in their vocabulary (exact match)."""
    cells = cells_long(edit_row, list(VOCABULARY_CELLS)).where(not_blank(F.col("value")))
    mapping = F.create_map(*[x for kv in VOCABULARY_CELLS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    cells = cells.withColumn("_voc", F.try_element_at(mapping, F.col("column")))
    voc = enum.select(F.col("enumeration").alias("_voc"), F.col("value").alias("_val")).distinct()
    bad = cells.join(voc, (cells["_voc"] == voc["_voc"]) & (cells["value"] == voc["_val"]), "left_anti")
    return bad.select("source_file", "row_no", "column", "value")


def duplicate_edit_targets(updates: DataFrame, snapshot: DataFrame) -> DataFrame:
    rows = updates.where(F.col("archival_object_uri").isNotNull())
    g = rows.groupBy(F.col("archival_object_uri").alias("uri")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("source_file").alias("n_files"),
        F.min(F.struct("source_file", "row_no")).alias("_first"),
    ).where(F.col("n_rows") >= 2)
    known = snapshot.select(F.col("uri").alias("_u")).distinct()
    j = g.join(known, g["uri"] == known["_u"], "left")
    return j.select(
        "uri", "n_rows", "n_files", F.col("_first.source_file").alias("first_file"),
        F.col("_first.row_no").alias("first_row"), F.col("_u").isNotNull().alias("found"),
    )


def validate_create_parents(creates: DataFrame, snapshot: DataFrame) -> DataFrame:
    from fondspark.functions import jsonv

    m = jsonv.as_object(jsonv.parse(F.col("json")))
    parents = snapshot.select(
        F.col("uri").alias("_u"), m.alias("_m")
    ).where(F.col("_m").isNotNull()).select(
        "_u",
        jsonv.string_field(F.col("_m"), "level").alias("_level"),
        jsonv.as_string(F.try_variant_get(jsonv.obj(F.col("_m")), "$.resource.ref", "variant")).alias("_res"),
        jsonv.as_string(F.try_variant_get(jsonv.obj(F.col("_m")), "$.repository.ref", "variant")).alias("_repo"),
    )
    j = creates.join(parents, creates["archival_object_uri"] == parents["_u"], "left")
    found = F.col("_u").isNotNull()
    return j.select(
        "source_file", "row_no", F.col("archival_object_uri").alias("parent_uri"), found.alias("parent_found"),
        F.when(found, F.col("_level")).alias("parent_level"),
        F.when(found, F.coalesce(F.col("_res") == F.col("resource"), F.lit(False))).alias("same_resource"),
        F.when(found, F.coalesce(F.col("_repo") == F.col("repository"), F.lit(False))).alias("same_repository"),
    )


def hot_record_report(updates: DataFrame, record_json: DataFrame, rows_per_round: int = 4096) -> DataFrame:
    """Records that more than ``rows_per_round`` update rows name, with the rounds it takes to fold those rows."""
    named = updates.groupBy(F.col("archival_object_uri").alias("uri")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("source_file").alias("n_files")
    ).where(F.col("n_rows") > rows_per_round)
    rounds = F.ceil(F.col("n_rows") / F.lit(rows_per_round)).cast("bigint").alias("rounds")
    return named.join(record_json, "uri", "left_semi").select("uri", "n_rows", "n_files", rounds)
