"""Single merge steps applied alone, for inspecting what each part of an edit does.

Each view pairs every update row with the current valid record its URI names
exactly and applies one step (or the whole edit) to that record alone, without
folding rows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark.functions import jsonv
from fondspark.functions.cells import not_blank
from fondspark.operators import merge as mg
from fondspark.operators.common import spread
from fondspark.operators.digital import request_title
from fondspark.operators.edits import edit_struct


def paired(updates: DataFrame, snapshot: DataFrame, valid_only: bool = True) -> DataFrame:
    snap = snapshot.select(F.col("uri").alias("_uri"), F.col("json").alias("_json"), "valid")
    if valid_only:
        snap = snap.where("valid")
    j = updates.join(snap, updates["archival_object_uri"] == snap["_uri"])
    out = j.select(F.col("archival_object_uri").alias("uri"), F.col("_json").alias("json"), edit_struct().alias("e"))
    return spread(out, "e.source_file", "e.row_no")


def _with_titles(pairs: DataFrame, snapshot: DataFrame, digital_object: DataFrame) -> DataFrame:
    wants = pairs.where(F.coalesce(F.col("e.use_standard_access_note") == "Y", F.lit(False))).select("uri").distinct()
    needing = snapshot.join(wants, "uri", "left_semi").select("uri", "json")
    return pairs.join(request_title(needing, digital_object), "uri", "left")


def _list_result(pairs: DataFrame, step, key: str) -> DataFrame:
    res = step(mg.start(F.col("json")), F.col("e"))
    out = pairs.select("uri", "e", res.alias("_r"))
    return out.select(
        F.col("e.source_file").alias("source_file"), F.col("e.row_no").alias("row_no"), "uri",
        F.col("_r.ok").alias("ok"),
        F.when(F.col("_r.ok"), F.to_json(F.col("_r.doc").getItem(key))).alias(key),
    )


def patch_title(updates: DataFrame, snapshot: DataFrame) -> DataFrame:
    p = paired(updates, snapshot)
    existing = jsonv.string_field(jsonv.as_object(jsonv.parse(F.col("json"))), "title")
    cell = F.col("e.title")
    title = F.when(not_blank(cell), cell).otherwise(existing)
    return p.select(
        F.col("e.source_file").alias("source_file"), F.col("e.row_no").alias("row_no"), "uri",
        title.alias("title"), (~title.eqNullSafe(existing)).alias("changed"),
    )


def merge_extents(updates: DataFrame, snapshot: DataFrame) -> DataFrame:
    return _list_result(paired(updates, snapshot), mg.extents_step, "extents")


def merge_date(updates: DataFrame, snapshot: DataFrame, corrected: bool = False) -> DataFrame:
    return _list_result(paired(updates, snapshot), lambda s, e: mg.date_step(s, e, corrected), "dates")


def upsert_note(updates: DataFrame, snapshot: DataFrame, cell: str = "scope_content", note_type: str = "scopecontent") -> DataFrame:
    p = paired(updates, snapshot).where(not_blank(F.col(f"e.{cell}")))
    return _list_result(p, lambda s, e: mg.upsert_note(s, note_type, e[cell], not_blank(e[cell])), "notes")


def merge_plain_notes(updates: DataFrame, snapshot: DataFrame, corrected: bool = False) -> DataFrame:
    return _list_result(paired(updates, snapshot), lambda s, e: mg.plain_notes_step(s, e, corrected), "notes")


def merge_access_note(updates: DataFrame, snapshot: DataFrame, digital_object: DataFrame, corrected: bool = False) -> DataFrame:
    p = _with_titles(paired(updates, snapshot), snapshot, digital_object)
    res = mg.access_step(mg.start(F.col("json")), F.col("e"), F.col("request_title"), corrected)
    out = p.select("uri", "e", res.alias("_r"))
    return out.select(
        F.col("e.source_file").alias("source_file"), F.col("e.row_no").alias("row_no"), "uri",
        F.col("_r.ok").alias("ok"), F.when(F.col("_r.ok"), F.to_json(F.col("_r.doc").getItem("notes"))).alias("notes"),
    )


def changed_keys(before: Column, after: Column) -> Column:
    """Sorted top-level keys whose JSON values differ between two document maps."""
    keys = F.array_distinct(F.concat(F.map_keys(before), F.map_keys(after)))
    differ = F.filter(keys, lambda k: ~F.to_json(F.try_element_at(before, k)).eqNullSafe(F.to_json(F.try_element_at(after, k))))
    return F.array_sort(differ)


def apply_edit(updates: DataFrame, snapshot: DataFrame, digital_object: DataFrame, corrected: bool = False) -> DataFrame:
    """Every update row with a current record, applied alone: status, result and changed keys."""
    p = _with_titles(paired(updates, snapshot, valid_only=False), snapshot, digital_object)
    s0 = mg.start(F.col("json"))
    res = mg.apply_edit(s0, F.col("e"), F.col("request_title"), corrected)
    out = p.select("uri", "e", s0.alias("_s0"), res.alias("_r"))
    new_text = F.when(F.col("_r.ok"), mg.document_text(F.col("_r.doc")))
    old_text = F.when(F.col("_s0.ok"), mg.document_text(F.col("_s0.doc")))
    status = F.when(~F.col("_r.ok"), F.lit("invalid_record")).when(new_text == old_text, F.lit("unchanged")).otherwise(
        F.lit("updated")
    )
    keys = F.when(status == "updated", changed_keys(F.col("_s0.doc"), F.col("_r.doc"))).otherwise(
        F.expr("cast(array() as array<string>)")
    )
    return out.select(
        F.col("e.source_file").alias("source_file"), F.col("e.row_no").alias("row_no"), "uri",
        status.alias("status"), new_text.alias("json"), keys.alias("changed_keys"),
    )
