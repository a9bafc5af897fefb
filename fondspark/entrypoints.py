"""Ready-to-run jobs over a folder of catalogue tables.

Each function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that must leave
files behind (sheets, backups, snapshots, outcome tables, requests) write them
to a fresh folder under the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.  Defaults: repository 12, collection 'MS 343', level
'file', sheet encoding ISO-8859-1.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondspark import SHEET_COLUMNS
from fondspark.operators import digital as dg
from fondspark.operators import documents as docs
from fondspark.operators import edits as ed
from fondspark.operators import export as ex
from fondspark.operators import hierarchy as hi
from fondspark.operators import profile as pf
from fondspark.operators import responses as rs
from fondspark.operators import search as se
from fondspark.operators import sheetcheck as sc
from fondspark.operators.merge import new_record as skeleton
from fondspark.operators.verify import verify_edits
from fondspark.plans import create as cr
from fondspark.plans import jobs
from fondspark.plans import steps
from fondspark.plans.export import export_edit_sheet as export_sheet
from fondspark.plans.export import export_collections, export_collections_to_csv, export_frame, export_to_csv
from fondspark.plans.update import RunPaths, final_folds, fold_edits as fold, run_bulk_update
from fondspark.plans.versioned import PreparedRuns, run_each_sheet, undo_run
from fondspark.session import new_output_dir
from fondspark.sources.catalogue import Catalogue
from fondspark.sources.records import merge_into_snapshot, read_records as summarise, refresh_record_snapshot
from fondspark.sources.records import has_snapshot, store_snapshot, stored_snapshot, sync_changes
from fondspark.sources.sheetfiles import FILE_SCHEMA, start_intake
from fondspark.sources.sheets import read_edit_sheet, sheet_encoding, sheet_files
from fondspark.sources.versions import RecordStore

TABLE_NAMES = ("enumeration_value", "resource", "archival_object", "object_date", "extent", "note",
               "object_instance", "digital_object")


def _cat(spark: SparkSession, tables_dir: str) -> Catalogue:
    return Catalogue(spark, tables_dir)


def _tables(cat: Catalogue) -> dict[str, DataFrame]:
    return {t: getattr(cat, t) for t in TABLE_NAMES}


def _snapshot(cat: Catalogue) -> DataFrame:
    return refresh_record_snapshot(cat.record_json)


def _updates(cat: Catalogue) -> DataFrame:
    return ed.rows_for(cat.edit_row, "update")


def _creates(cat: Catalogue) -> DataFrame:
    return ed.rows_for(cat.edit_row, "create")


# -- export ------------------------------------------------------------------


def export_edit_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 26-column edit sheet, written as CSV in sheet order and returned."""
    cat = _cat(spark, tables_dir)
    out = new_output_dir(spark, "export")
    sheet = export_sheet(cat)
    export_to_csv(sheet, f"{out}/sheet")
    return sheet


def export_edit_sheet_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export with quotes kept, notes classified by type and whole-extent slots."""
    cat = _cat(spark, tables_dir)
    out = new_output_dir(spark, "export-corrected")
    sheet = export_sheet(cat, corrected=True)
    export_to_csv(sheet, f"{out}/sheet")
    return sheet


def export_all_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit sheets for all collections of the repository in one pass, one CSV folder per collection."""
    cat = _cat(spark, tables_dir)
    out = new_output_dir(spark, "export-collections")
    sheets = export_collections(cat)
    export_collections_to_csv(sheets, f"{out}/sheets")
    return sheets


def build_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.build_uris(_cat(spark, tables_dir).archival_object)


def normalise_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.normalise_title(_cat(spark, tables_dir).archival_object)


def select_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return ex.select_objects(cat.archival_object, cat.resource, cat.enumeration_value).select(
        "id", "repo_id", "root_record_id", "identifier", "level")


def classify_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.classify_notes(_cat(spark, tables_dir).note)


def decode_enums(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return ex.decode_enums(cat.object_date, cat.extent, cat.enumeration_value)


def scope_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return ex.scope_children(cat.archival_object, cat.object_date, cat.note, cat.extent)


def rollup_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return ex.rollup_dates(cat.archival_object, cat.object_date, cat.enumeration_value)


def rollup_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return ex.rollup_extents(cat.archival_object, cat.extent, cat.enumeration_value)


def extent_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.extent_slots(rollup_extents(spark, tables_dir))


def _note_rollup(spark: SparkSession, tables_dir: str, role: str, cells: list[str]) -> DataFrame:
    cat = _cat(spark, tables_dir)
    r = ex.rollup_notes(cat.archival_object, cat.note)
    return r.where(F.col(f"n_{role}") > 0).select("archival_object_id", *cells)


def rollup_scope_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _note_rollup(spark, tables_dir, "scope", ["scope_content"])


def rollup_process_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _note_rollup(spark, tables_dir, "process", ["process_info"])


def rollup_finding_aid_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _note_rollup(spark, tables_dir, "finding_aid", ["other_find_aid"])


def rollup_arrangement_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _note_rollup(spark, tables_dir, "arrangement", ["arrangement"])


def rollup_access_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _note_rollup(spark, tables_dir, "access", list(ex.ACCESS_CELLS))


def sibling_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.sibling_order(_cat(spark, tables_dir).archival_object)


BLANKABLE = {
    "n_dates": list(ex.DATE_CELLS),
    "n_scope": ["scope_content"],
    "n_process": ["process_info"],
    "n_finding_aid": ["other_find_aid"],
    "n_arrangement": ["arrangement"],
    "n_access": list(ex.ACCESS_CELLS),
}


def blank_multivalued(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export prepared for re-import: cells holding several values blanked."""
    full = export_frame(_cat(spark, tables_dir))
    cols, any_blank = [], F.lit(False)
    for count, cells in BLANKABLE.items():
        many = F.col(count) >= 2
        any_blank = any_blank | many
        cols += [F.when(many, F.lit("")).otherwise(F.col(c)).alias(c) for c in cells]
    ordered = ["date_expression", "date_begin", "date_end", "date_type", "date_label", "scope_content", "process_info",
               "other_find_aid", "arrangement", *ex.ACCESS_CELLS]
    out = full.select("archival_object_uri", any_blank.alias("blanked"), *cols)
    return out.select("archival_object_uri", "blanked", *ordered)


def oversized_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported cells over 1,024 UTF-8 bytes or 32,767 characters."""
    sheet = export_sheet(_cat(spark, tables_dir))
    cells = [c for c in SHEET_COLUMNS if c != "archival_object_uri"]
    long = sheet.unpivot(["archival_object_uri"], cells, "column", "value").where(F.col("value").isNotNull())
    sized = long.select("archival_object_uri", "column", F.octet_length("value").cast("bigint").alias("n_bytes"),
                        F.char_length("value").cast("bigint").alias("n_chars"))
    flagged = sized.withColumn("over_report", F.col("n_bytes") > 1024).withColumn("over_sheet", F.col("n_chars") > 32767)
    return flagged.where(F.col("over_report") | F.col("over_sheet"))


def write_edit_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export, write as one CSV file (ISO-8859-1 unless a cell needs UTF-8), read back cell for cell."""
    sheet = export_sheet(_cat(spark, tables_dir))
    out = f"{new_output_dir(spark, 'sheet')}/sheet"
    used = export_to_csv(sheet, out, one_file=True)
    back = read_edit_sheet(spark, sheet_files(spark, out), sheet_encoding(spark, out))
    rows = sheet.select("archival_object_uri", "sheet_row")
    j = back.drop("source_file", "row_no", "malformed").join(rows, "archival_object_uri")
    return j.select("sheet_row", *SHEET_COLUMNS, F.lit(used).alias("encoding"))


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.flatten_records(_snapshot(_cat(spark, tables_dir)))


def assemble_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.assemble_records(_tables(_cat(spark, tables_dir)))


# -- records and digital objects --------------------------------------------


def refresh_record_snapshot_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Reduce the document export to the current snapshot and merge it by uri into the one stored in ``folder``.

    Without a folder, a new one is made.
    """
    cat = _cat(spark, tables_dir)
    folder = folder or new_output_dir(spark, "snapshot")
    stored = stored_snapshot(spark, folder) if has_snapshot(spark, folder) else spark.createDataFrame([], cat.record_json.schema)
    return store_snapshot(spark, folder, merge_into_snapshot(stored, cat.record_json))


def sync_record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the current snapshot, then bring the stored one up to date with the later export."""
    cat = _cat(spark, tables_dir)
    folder = new_output_dir(spark, "records")
    store_snapshot(spark, folder, _snapshot(cat))
    return store_snapshot(spark, folder, sync_changes(stored_snapshot(spark, folder), cat.record_change))


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarise(_snapshot(_cat(spark, tables_dir)))


def lookup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return ed.lookup_records(_updates(cat), _snapshot(cat))


def _valid_snapshot(cat: Catalogue) -> DataFrame:
    """Current records whose document parses as JSON (of any kind)."""
    from fondspark.functions import jsonv

    return _snapshot(cat).where(jsonv.parse(F.col("json")).isNotNull())


def lookup_digital_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return dg.lookup_digital_objects(_valid_snapshot(cat), cat.digital_object)


def title_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.title_range(lookup_digital_objects(spark, tables_dir))


def request_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return dg.request_title(_valid_snapshot(cat), cat.digital_object)


def standard_access_note(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return dg.standard_access_note(_valid_snapshot(cat), cat.digital_object)


def dangling_digital_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.dangling_digital_objects(lookup_digital_objects(spark, tables_dir))


# -- edits -------------------------------------------------------------------


def route_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.route_edits(_cat(spark, tables_dir).edit_row)


def edit_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.edit_gates(_cat(spark, tables_dir).edit_row)


def new_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    creates = _creates(_cat(spark, tables_dir))
    return creates.select("source_file", "row_no", F.to_json(F.to_variant_object(skeleton(ed.edit_struct()))).alias("json"))


def patch_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return steps.patch_title(_updates(cat), _snapshot(cat))


def merge_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return steps.merge_extents(_updates(cat), _snapshot(cat))


def merge_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return steps.merge_date(_updates(cat), _snapshot(cat))


def upsert_note(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return steps.upsert_note(_updates(cat), _snapshot(cat))


def merge_plain_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return steps.merge_plain_notes(_updates(cat), _snapshot(cat))


def merge_access_note(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return steps.merge_access_note(_updates(cat), _snapshot(cat), cat.digital_object)


def apply_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return steps.apply_edit(_updates(cat), _snapshot(cat), cat.digital_object).drop("changed_keys")


def fold_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    f = final_folds(fold(_updates(cat), _snapshot(cat), cat.digital_object))
    return f.select("uri", "n_rows", "n_applied", F.coalesce(F.col("new_json"), F.col("json")).alias("json"))


def reject_stale(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return rs.reject_stale(_updates(cat), cat.record_json)


def lint_edit_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.lint_edit_sheet(_cat(spark, tables_dir).edit_row)


def detect_mojibake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.detect_mojibake(_cat(spark, tables_dir).edit_row)


def validate_edit_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return sc.validate_edit_sheet(cat.edit_row, cat.enumeration_value)


def duplicate_edit_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return sc.duplicate_edit_targets(_updates(cat), _snapshot(cat))


def hot_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return sc.hot_record_report(ed.rows_for(cat.bulk_edit_row, "update"), cat.record_json)


def validate_create_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return sc.validate_create_parents(_creates(cat), _snapshot(cat))


# -- responses ---------------------------------------------------------------


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.classify_responses(_cat(spark, tables_dir).write_response)


def edit_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return rs.edit_outcomes(cat.edit_row, cat.write_response)


def outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.outcome_summary(edit_outcomes(spark, tables_dir))


def replay_deadlocked_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    root = new_output_dir(spark, "replay")
    p = jobs.replay_deadlocked(spark, cat.edit_row, cat.record_json, cat.digital_object, cat.write_response, root, "replay")
    return spark.read.parquet(p.outcomes).select("source_file", "row_no", "uri", "status")


# -- update and create runs -------------------------------------------------


def _update_run(spark: SparkSession, tables_dir: str, corrected: bool = False) -> tuple[Catalogue, RunPaths]:
    cat = _cat(spark, tables_dir)
    root = new_output_dir(spark, "update")
    run_id = f"run-{uuid.uuid4().hex[:8]}"
    return cat, run_bulk_update(spark, cat.edit_row, cat.record_json, cat.digital_object, root, run_id, corrected)


def bulk_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p = _update_run(spark, tables_dir)
    return spark.read.parquet(p.outcomes)


def bulk_update_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p = _update_run(spark, tables_dir, corrected=True)
    return spark.read.parquet(p.outcomes)


def guarded_update_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update run while others edit: rows whose record changed after it was read are refused."""
    cat = _cat(spark, tables_dir)
    root = new_output_dir(spark, "guarded")
    p = run_bulk_update(spark, cat.edit_row, cat.record_json, cat.digital_object, root, "guarded", arrivals=cat.record_change)
    return spark.read.parquet(p.outcomes).drop("reason")


def quarantine_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p = _update_run(spark, tables_dir)
    o = spark.read.parquet(p.outcomes)
    category = F.when(F.col("status").isin("not_found", "invalid_record"), F.col("status")).otherwise(F.lit("ok"))
    return o.select("source_file", "row_no", "uri", (category == "ok").alias("accepted"), category.alias("category"),
                    F.when(category != "ok", F.col("reason")).alias("reason"))


def backup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p = _update_run(spark, tables_dir)
    return spark.read.parquet(p.backups).where(F.col("run_id") == p.run_id).select(
        "run_id", "uri", "backup_key", "lock_version", "json")


def write_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p = _update_run(spark, tables_dir)
    return spark.read.parquet(p.snapshot).select("uri", "lock_version", "changed", "json")


def bulk_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    root = new_output_dir(spark, "create")
    p = jobs.run_bulk_create(spark, cat.edit_row, cat.record_json, root, "create")
    return spark.read.parquet(p.created).select("source_file", "row_no", "parent_uri", "new_uri", "status", "json")


def write_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    created = cr.bulk_create(_creates(cat), cat.record_json)
    out = f"{new_output_dir(spark, 'created')}/snapshot"
    cr.snapshot_with_creates(_snapshot(cat), created).write.parquet(out)
    return spark.read.parquet(out)


def build_write_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat, p = _update_run(spark, tables_dir)
    c = jobs.run_bulk_create(spark, cat.edit_row, cat.record_json, p.root, p.run_id)
    return spark.read.parquet(p.requests).unionByName(spark.read.parquet(c.requests))


def run_edit_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    root = new_output_dir(spark, "run")
    return jobs.run_edit_sheets(spark, cat.edit_row, cat.record_json, cat.digital_object, root, "all")


def restore_from_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p = _update_run(spark, tables_dir)
    new = spark.read.parquet(p.snapshot).drop("changed")
    backups = spark.read.parquet(p.backups).where(F.col("run_id") == p.run_id)
    restored = jobs.restore_from_backup(spark, new, backups, f"{p.root}/snapshots/{p.run_id}-restored")
    return restored.select("uri", "lock_version", "json")


def record_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, p = _update_run(spark, tables_dir)
    backups = spark.read.parquet(p.backups).where(F.col("run_id") == p.run_id)
    return jobs.record_diff(backups, spark.read.parquet(p.snapshot), spark.read.parquet(p.folded))


def round_trip_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    sheet = export_sheet(cat)
    out = f"{new_output_dir(spark, 'round-trip')}/sheet"
    return jobs.round_trip(spark, sheet, _snapshot(cat), cat.digital_object, out)


# -- profiling ---------------------------------------------------------------


def vocabulary_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.vocabulary_usage(_tables(_cat(spark, tables_dir)))


def hierarchy_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.hierarchy_paths(_cat(spark, tables_dir).archival_object)


def series_ancestor(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return hi.series_ancestor(cat.archival_object, cat.enumeration_value)


def catalogue_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.catalogue_integrity(_tables(_cat(spark, tables_dir)))


def collection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.collection_summary(_tables(_cat(spark, tables_dir)))


def multivalued_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.multivalued_profile(_tables(_cat(spark, tables_dir)))


def minimum_description_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.minimum_description_gaps(_tables(_cat(spark, tables_dir)))


def note_json_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.note_json_errors(_cat(spark, tables_dir).note)


def note_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.note_length_quantiles(_cat(spark, tables_dir).note)


def restriction_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _cat(spark, tables_dir)
    return pf.restriction_index(cat.note, cat.archival_object)


def access_review_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.access_review_calendar(restriction_index(spark, tables_dir))


def restriction_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.restriction_expiry(restriction_index(spark, tables_dir))


# -- runs on a store that keeps every version ---------------------------------


def _version_store(cat: Catalogue) -> RecordStore:
    """A store that starts from the current records."""
    return RecordStore.create(cat.spark, new_output_dir(cat.spark, "versions"), _snapshot(cat))


def undo_sheet_run(spark: SparkSession, tables_dir: str, sheet: str | None = None) -> DataFrame:
    """Run each update sheet by itself, then undo the run of one, by default the first, but for later changes."""
    cat = _cat(spark, tables_dir)
    store = _version_store(cat)
    names = run_each_sheet(store, _updates(cat), cat.digital_object)
    return undo_run(store, sheet or names[0]).select("uri", "status", "lock_version", "json")


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run each script-made sheet by itself and list every version that each record had."""
    cat = _cat(spark, tables_dir)
    store = _version_store(cat)
    run_each_sheet(store, ed.rows_for(cat.bulk_edit_row, "update"), cat.digital_object)
    store.compact()
    return store.history().select("uri", "lock_version", "written_by", "replaced_by", "json")


def concurrent_edit_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs that read the same records and commit in turn; the second repeats its rows on what the first left."""
    cat = _cat(spark, tables_dir)
    store = _version_store(cat)
    sheets = {"first": _updates(cat), "second": ed.rows_for(cat.bulk_edit_row, "update")}
    for run in [PreparedRuns(store, rows, cat.digital_object, name) for name, rows in sheets.items()]:
        run.commit_or_repeat()
    by_run = F.array_sort(F.collect_list(F.struct("number", "run")))
    return store.changes().groupBy("uri").agg(
        F.transform(by_run, lambda r: r["run"]).alias("changed_by"), F.max("lock_version").alias("lock_version"),
        F.max_by("json", "number").alias("json"),
    )


# -- sheet files ---------------------------------------------------------------


def take_in_sheet_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in handed-in sheet files as a stream: the rows of all files that weren't refused."""
    out = new_output_dir(spark, "intake")
    # The pattern lets the table be one file or a folder of files.
    files = spark.readStream.schema(FILE_SCHEMA).parquet(f"{tables_dir}/sheet_file.parquet*")
    start_intake(files, out, f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/rows").drop("batch")


# -- checks and searches --------------------------------------------------------


def verify_edit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the script-made update sheets, then check that the records hold what each accepted row asked for."""
    cat = _cat(spark, tables_dir)
    updates = ed.rows_for(cat.bulk_edit_row, "update")
    p = run_bulk_update(spark, cat.bulk_edit_row, cat.record_json, cat.digital_object, new_output_dir(spark, "verified"), "verified")
    return verify_edits(updates, spark.read.parquet(p.outcomes), spark.read.parquet(p.folded))


def note_text_search(spark: SparkSession, tables_dir: str, words: tuple[str, ...] = ("interview", "audio")) -> DataFrame:
    """Objects with a note that holds all the given words."""
    cat = _cat(spark, tables_dir)
    return se.search_notes(se.note_words(cat.note), cat.archival_object, list(words))


def repeated_create_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create rows that would make the same record again."""
    return se.repeated_rows(ed.rows_for(_cat(spark, tables_dir).bulk_edit_row, "create"))


def holdings_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total extent of file-level objects per collection and unit."""
    cat = _cat(spark, tables_dir)
    return se.holdings_by_unit(cat.archival_object, cat.extent, cat.enumeration_value)


def publish_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published objects that an ancestor or a note of theirs hides in part."""
    cat = _cat(spark, tables_dir)
    return hi.publish_flag_audit(cat.archival_object, cat.note)


def finding_aid_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The container list of each collection's finding aid."""
    return hi.finding_aid_listing(_cat(spark, tables_dir).archival_object)


def effective_access(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Objects closed to readers on a day, by restrictions of their own or of an ancestor."""
    ao = _cat(spark, tables_dir).archival_object
    return hi.effective_access(ao, pf.restrictions_in_force(restriction_index(spark, tables_dir), as_of))


def merge_diverged_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the update sheets to records changed since their export, leaving what others changed."""
    cat = _cat(spark, tables_dir)
    root = new_output_dir(spark, "diverged")
    return jobs.merge_diverged(spark, cat.edit_row, cat.record_json, cat.record_change, cat.digital_object, root, "diverged")
