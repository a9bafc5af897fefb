"""The bulk update job: fold every update row into its record, in sheet order.

Plan: update rows are grouped by target URI (one shuffle), each group's edits
sorted by ``(source_file, row_no)``, joined to the current snapshot on URI, and
folded with ``aggregate`` so each row sees the result of the previous accepted
row.  Request titles for standard access notes are looked up only for records
that some row asks a standard note for.  The fold is written once to a staged
table; the outcome table, the new snapshot and the write requests are all
derived from it, so the merge never runs twice.

A record named by thousands of rows is not gathered whole: its rows are cut
into chunks in sheet order, and all chunks are folded at the same time.  The document that a chunk starts from comes from the few earlier
edits that still show in it (see :mod:`fondspark.operators.carryover`), so the
number of Spark jobs is the same however many rows name one record.

Every step of :func:`run_bulk_update` writes its output to its own folder and
then a marker.  The first step stores the current versions of the targeted
records as read, so backups and the fold work from one fixed input; a restarted run with the same run id skips steps whose marker
exists and recomputes the rest from the snapshot it read, which is never
modified, so no edit is applied twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fondspark.functions import jsonv
from fondspark.functions.uris import backup_key
from fondspark.operators import carryover as co
from fondspark.operators import merge as mg
from fondspark.operators.common import global_rank, spread
from fondspark.operators.digital import request_title
from fondspark.operators.edits import edit_struct, rows_for
from fondspark.session import path_exists, read_text_file, write_text_file
from fondspark.sources.records import refresh_record_snapshot, sync_changes

STATUS_TYPE = "array<struct<source_file:string,row_no:bigint,status:string,reason:string>>"


def _fold_step(acc: Column, e: Column, rt: Column, corrected: bool, wording: mg.AccessNoteWording) -> Column:
    s0 = mg.state(acc["valid"], acc["doc"], F.when(~acc["valid"], F.lit("document is not a JSON object")))

    def after(res: Column) -> Column:
        canon_new = F.when(res["ok"], mg.document_text(res["doc"]))
        status = (
            F.when(~res["ok"], F.lit("invalid_record"))
            .when(canon_new == acc["canon"], F.lit("unchanged"))
            .otherwise(F.lit("updated"))
        )
        entry = F.concat(F.lit("\n"), status, F.lit("\t"), F.when(~res["ok"], res["reason"]).otherwise(""))
        return F.struct(
            F.when(res["ok"], res["doc"]).otherwise(acc["doc"]).alias("doc"),
            F.when(res["ok"], canon_new).otherwise(acc["canon"]).alias("canon"),
            acc["valid"].alias("valid"),
            F.concat(acc["log"], entry).alias("log"),
            (acc["changed"] | (status == "updated")).alias("changed"),
        )

    return jsonv.let(mg.apply_edit(s0, e, rt, corrected, wording), after)


def _statuses(log: Column, edits: Column) -> Column:
    """One status per edit, from the text that the fold keeps.

    Spark copies a fold's state several times per edit, and a text is far quicker to copy than an array of structs.
    """
    lines = F.filter(F.split(log, "\n"), lambda line: line != "")

    def status(e: Column, line: Column) -> Column:
        reason = F.substring_index(line, "\t", -1)
        return F.struct(
            e["source_file"].alias("source_file"), e["row_no"].alias("row_no"),
            F.substring_index(line, "\t", 1).alias("status"), F.when(reason != "", reason).alias("reason"),
        )

    return F.zip_with(edits, lines, status)


def _start_state(json_text: Column) -> Column:
    # Parsing costs more than most edits, so the document is bound once.
    return jsonv.let(jsonv.as_object(jsonv.parse(json_text)), lambda m: F.struct(
        m.alias("doc"),
        F.when(m.isNotNull(), mg.document_text(m)).alias("canon"),
        m.isNotNull().alias("valid"),
        F.lit("").alias("log"),
        F.lit(False).alias("changed"),
    ))


def fold_column(json_text: Column, edits: Column, rt: Column, corrected: bool = False,
                wording: mg.AccessNoteWording = mg.AccessNoteWording()) -> Column:
    """Fold sorted edit structs into one document: ``struct<doc, canon, valid, changed, statuses>``.

    ``json_text`` may be a record as stored or the canonical text a previous
    chunk ended with; canonical text parses back to the same document.
    """
    return F.aggregate(
        edits, _start_state(json_text), lambda acc, e: _fold_step(acc, e, rt, corrected, wording),
        lambda acc: acc.withField("statuses", _statuses(acc["log"], edits)).dropFields("log"),
    )


def fold_by_sheet_column(json_text: Column, edits: Column, rt: Column, corrected: bool = False,
                         wording: mg.AccessNoteWording = mg.AccessNoteWording()) -> Column:
    """Fold sorted edits, and keep what each sheet left: ``array<struct<chunk, canon, statuses, changed>>``.

    ``chunk`` is the place of the sheet's first row; statuses and changes are those of the sheet alone.
    """
    sheets = F.transform(
        F.array_distinct(F.transform(edits, lambda e: e["source_file"])),
        lambda name: F.filter(edits, lambda e: e["source_file"] == name),
    )
    none = F.expr(f"cast(array() as array<struct<chunk:bigint,canon:string,statuses:{STATUS_TYPE},changed:boolean>>)")
    zero = F.struct(_start_state(json_text).alias("at"), none.alias("left"), F.lit(0).cast("bigint").alias("rows"))

    def next_sheet(acc: Column, own: Column) -> Column:
        fresh = acc["at"].withField("log", F.lit("")).withField("changed", F.lit(False))
        after = F.aggregate(own, fresh, lambda so_far, e: _fold_step(so_far, e, rt, corrected, wording))
        return jsonv.let(after, lambda at: F.struct(
            at.alias("at"),
            F.concat(acc["left"], F.array(F.struct(
                acc["rows"].alias("chunk"), at["canon"].alias("canon"), _statuses(at["log"], own).alias("statuses"), at["changed"].alias("changed"),
            ))).alias("left"),
            (acc["rows"] + F.size(own)).alias("rows"),
        ))

    return F.aggregate(sheets, zero, next_sheet)["left"]


_FOLD_CACHE: dict[tuple, Column] = {}


def named_fold_column(corrected: bool, wording: mg.AccessNoteWording, by_sheet: bool = False) -> Column:
    """The fold over columns ``_start``, ``edits`` and ``request_title``, built once per session.

    The merge expression has thousands of nodes; building it is a fixed cost
    paid on the Python side, so the finished column is reused.
    """
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), corrected, wording, by_sheet)
    if key not in _FOLD_CACHE:
        fold = fold_by_sheet_column if by_sheet else fold_column
        _FOLD_CACHE[key] = fold(F.col("_start"), F.col("edits"), F.col("request_title"), corrected, wording)
    return _FOLD_CACHE[key]


# Update rows of one record that a task folds, once the record has so many rows that splitting them pays.
FOLD_CHUNK_ROWS = 1024
SPLIT_FROM_CHUNKS = 4


def _keyed(updates: DataFrame) -> DataFrame:
    return updates.where(F.col("archival_object_uri").isNotNull()).withColumn("uri", F.col("archival_object_uri"))


def grouped_edits(updates: DataFrame) -> DataFrame:
    """Update rows with a URI, grouped per URI and sorted by (source_file, row_no)."""
    return spread(_keyed(updates), "uri").groupBy("uri").agg(F.array_sort(F.collect_list(edit_struct())).alias("edits"))


def target_uris(updates: DataFrame) -> DataFrame:
    """Distinct URIs named by update rows."""
    return updates.where(F.col("archival_object_uri").isNotNull()).select(
        F.col("archival_object_uri").alias("uri")).distinct()


def targeted_snapshot(record_json: DataFrame, updates: DataFrame) -> DataFrame:
    """Current versions of only the records update rows name.

    The raw export is semi-joined to the targeted URIs before the per-URI
    reduction, so documents no row names are never shuffled.
    """
    from fondspark.sources.records import refresh_record_snapshot as refresh

    return refresh(record_json.join(target_uris(updates), "uri", "left_semi"))


_CARRIED = ["uri", "lock_version", "system_mtime", "json", "request_title"]
_TO_FOLD = [*_CARRIED, "_start", "edits", "chunk", "final"]


def _fold(rows: DataFrame, corrected: bool, wording: mg.AccessNoteWording, by_sheet: bool = False) -> DataFrame:
    """Fold the ``edits`` of each row into the document ``_start``, with totals over these edits alone.

    With ``by_sheet`` the rows hold whole records, and each gives one row per sheet.
    """
    if by_sheet:
        folded = rows.withColumn("_all", named_fold_column(corrected, wording, by_sheet=True)).drop("chunk", "final")
        folded = folded.select(*_CARRIED, F.size("_all").alias("_sheets"), F.posexplode("_all").alias("_place", "_f"))
        folded = folded.withColumns({"chunk": F.col("_f.chunk"), "final": F.col("_place") == F.col("_sheets") - 1})
    else:
        folded = rows.withColumn("_f", named_fold_column(corrected, wording))
    st = F.col("_f.statuses")
    applied = F.filter(st, lambda x: x["status"] != "invalid_record")
    last = F.try_element_at(applied, F.lit(-1))
    return folded.select(
        *_CARRIED, "chunk", "final",
        F.size(st).alias("n_rows"),
        F.size(applied).alias("n_applied"),
        F.col("_f.changed").alias("changed"),
        F.col("_f.canon").alias("new_json"),
        F.when(last.isNotNull(), F.struct(last["source_file"].alias("source_file"), last["row_no"].alias("row_no")))
        .alias("last_applied"),
        st.alias("statuses"),
    )


def _limits(base: DataFrame, corrected: bool, wording: mg.AccessNoteWording) -> DataFrame:
    """Which parts each document never takes, takes once, and adds an item to with every edit."""
    tried = base.select(*_CARRIED, F.col("json").alias("_start"), F.inline(co.trials()))
    tried = tried.withColumn("chunk", F.lit(0)).withColumn("final", F.lit(True))
    found = spread(tried, "uri", "part").withColumn("_f", named_fold_column(corrected, wording)).select(
        "uri", "part",
        F.size(F.filter("_f.statuses", lambda x: x["status"] != "invalid_record")).alias("_taken"),
        (co.list_size(F.col("_f.canon"), F.col("into")) - co.list_size(F.col("json"), F.col("into"))).alias("_added"),
    )

    def parts(test: Column) -> Column:
        return F.collect_set(F.when(test, F.col("part")))

    return found.groupBy("uri").agg(
        parts(F.col("_taken") == 0).alias("refused"), parts(F.col("_taken") == 1).alias("once"),
        parts((F.col("_added") == 2) & (F.col("part") != "extents")).alias("growing"),
    )


def _with_acceptance(ranked: DataFrame, limits: DataFrame) -> DataFrame:
    """Rows of hot records with whether the fold will accept them."""
    written = co.parts_written(F.col("e"))
    rows = ranked.join(limits, "uri").withColumn("_once", F.array_sort(F.array_intersect(written, "once")))
    rows = rows.withColumn("_open", ~F.arrays_overlap(written, "refused"))
    # The first edit of each combination decides; there are at most as many as combinations of parts.
    firsts = rows.where(F.col("_open") & (F.size("_once") > 0)).groupBy("uri", "_once").agg(F.min("_rank").alias("place"))
    claims = firsts.groupBy("uri").agg(
        F.array_sort(F.collect_list(F.struct("place", F.col("_once").alias("parts")))).alias("_claims"))
    takers = claims.select(F.explode(co.first_takers(F.col("_claims"))).alias("_rank"), F.lit(True).alias("_first"))
    accepted = F.col("_open") & ((F.size("_once") == 0) | F.col("_first").isNotNull())
    return rows.join(takers, "_rank", "left").withColumn("accepted", accepted).drop("_once", "_open", "_first")


def _hot_chunks(rows: DataFrame, base: DataFrame, chunk_rows: int, by_sheet: bool, corrected: bool,
                wording: mg.AccessNoteWording) -> DataFrame:
    """The rows of some records in chunks, each with the document it starts from."""
    # A range-partitioned order spreads one record over many tasks.
    ranked = global_rank(rows, [F.col("uri"), F.col("e.source_file"), F.col("e.row_no")], "_rank")
    span = ranked.groupBy("uri").agg(F.min("_rank").alias("_from"), F.max("_rank").alias("_to"))
    marked = _with_acceptance(ranked, _limits(base, corrected, wording)).join(span, "uri")
    piece = [F.floor((F.col("_rank") - F.col("_from")) / F.lit(chunk_rows))] + ([F.col("e.source_file")] if by_sheet else [])
    chunks = marked.groupBy("uri", "growing", "_from", "_to", *piece).agg(
        F.array_sort(F.collect_list(F.struct("e.*", "_rank", "accepted"))).alias("edits"),
        F.min("_rank").alias("_first"), F.max("_rank").alias("_last"))
    chunks = chunks.select(
        "uri", "growing", "edits", (F.col("_first") - F.col("_from")).alias("chunk"), (F.col("_last") == F.col("_to")).alias("final")
    ).checkpoint(eager=True)

    shown = chunks.select("uri", "chunk", "growing", co.still_showing(F.col("edits"), F.col("growing")).alias("_shown"))
    earlier = Window.partitionBy("uri").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = shown.withColumn("_before", F.flatten(F.collect_list("_shown").over(earlier))).select(
        "uri", "chunk", co.still_showing(F.col("_before"), F.col("growing")).alias("edits"))
    starts = spread(base.withColumn("_start", F.col("json")).join(before, "uri"), "uri", "chunk")
    starts = starts.withColumn("_f", named_fold_column(corrected, wording)).select(
        *_CARRIED, "chunk", F.coalesce("_f.canon", "json").alias("_start"))
    plain = F.transform("edits", lambda e: e.dropFields("_rank", "accepted"))
    return spread(starts.join(chunks, ["uri", "chunk"]), "uri", "chunk").withColumn("edits", plain).select(*_TO_FOLD)


def _running_totals(folded: DataFrame) -> DataFrame:
    """Totals over a record's chunks so far instead of over each chunk alone."""
    so_far = Window.partitionBy("uri").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    return folded.withColumns({
        "n_rows": F.sum("n_rows").over(so_far).cast("int"),
        "n_applied": F.sum("n_applied").over(so_far).cast("int"),
        "changed": F.max("changed").over(so_far),
        "last_applied": F.last("last_applied", ignorenulls=True).over(so_far),
    })


def fold_edits(updates: DataFrame, snapshot: DataFrame, digital_object: DataFrame, corrected: bool = False,
               wording: mg.AccessNoteWording = mg.AccessNoteWording(),
               chunk_rows: int = FOLD_CHUNK_ROWS, by_sheet: bool = False) -> DataFrame:
    """One row per targeted current record and chunk of its rows: the document after the chunk.

    With ``by_sheet`` no chunk holds rows of two sheet files, so the document after each sheet can be read off.

    Columns: uri, lock_version, system_mtime, json (as read), request_title,
    chunk (place of its first row), final, n_rows and n_applied (running totals), changed (so far),
    new_json (when changed), last_applied, statuses (one per row of the
    chunk).  The row with ``final`` true carries the record's totals and final
    document; exploding ``statuses`` over all rows gives one status per update
    row.  Only records named by more than ``SPLIT_FROM_CHUNKS`` times
    ``chunk_rows`` rows are split into chunks, or, with ``by_sheet``, those that several sheets name.
    """
    wanted = updates.where(F.coalesce(F.col("use_standard_access_note") == "Y", F.lit(False)))
    needing = snapshot.join(target_uris(wanted), "uri", "left_semi").select("uri", "json")
    titles = request_title(needing, digital_object)
    # Documents are dealt out once; titles and grouped rows come to them.
    documents = spread(snapshot.select("uri", "lock_version", "system_mtime", "json"), "uri")
    base = documents.join(titles, "uri", "left").select(*_CARRIED)

    counts = _keyed(updates).groupBy("uri").agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > SPLIT_FROM_CHUNKS * chunk_rows).select("uri")
    none_hot = hot.isEmpty()
    hot = hot if none_hot else hot.checkpoint(eager=True)
    few = updates if none_hot else _keyed(updates).join(hot, "uri", "left_anti")
    whole = base.join(grouped_edits(few), "uri").withColumns(
        {"_start": F.col("json"), "chunk": F.lit(0).cast("bigint"), "final": F.lit(True)}).select(*_TO_FOLD)
    folded = _fold(whole, corrected, wording, by_sheet)
    if not none_hot:
        rows = _keyed(updates).join(hot, "uri", "left_semi").select("uri", edit_struct().alias("e"))
        hot_base = base.join(hot, "uri", "left_semi").checkpoint(eager=True)
        folded = folded.unionByName(_fold(_hot_chunks(rows, hot_base, chunk_rows, by_sheet, corrected, wording), corrected, wording))
    if by_sheet or not none_hot:
        folded = _running_totals(folded)
    return folded.withColumn("new_json", F.when(F.col("changed"), F.col("new_json")))


def final_folds(folded: DataFrame) -> DataFrame:
    """The per-record rows of a fold: running totals and document after the last chunk."""
    return folded.where("final")


def outcomes_from(folded: DataFrame, updates: DataFrame) -> DataFrame:
    """One outcome per update row: statuses of folded rows, 'not_found' for the rest."""
    done = folded.select(F.explode("statuses").alias("s")).select("s.*")
    keyed = updates.select("source_file", "row_no", F.col("archival_object_uri").alias("uri"))
    out = keyed.join(done, ["source_file", "row_no"], "left")
    status = F.coalesce(F.col("status"), F.lit("not_found"))
    reason = F.when(F.col("status").isNull(), F.lit("no current record has this uri")).otherwise(F.col("reason"))
    return out.select("source_file", "row_no", "uri", status.alias("status"), reason.alias("reason"))


def record_versions(targeted: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per record read: the version read, and the highest one known once ``arrivals`` are in."""
    arrived = arrivals.groupBy(F.col("uri").alias("_uri")).agg(F.max("lock_version").alias("_arrived"))
    return targeted.join(arrived, F.col("uri") == F.col("_uri"), "left").select(
        "uri", F.col("lock_version").alias("read_version"),
        F.greatest("lock_version", "_arrived").alias("current_version"),
    )


def refuse_stale(outcomes: DataFrame, versions: DataFrame) -> DataFrame:
    """Outcomes with the versions of their records; rows whose record changed since it was read become 'stale'."""
    stale = F.col("status").isin("updated", "unchanged") & (F.col("current_version") > F.col("read_version"))
    refused = F.coalesce(stale, F.lit(False))
    return outcomes.join(versions, "uri", "left").select(
        "source_file", "row_no", "uri", F.when(refused, "stale").otherwise(F.col("status")).alias("status"),
        F.when(refused, "the record changed after it was read").otherwise(F.col("reason")).alias("reason"),
        "read_version", "current_version",
    )


def new_snapshot(snapshot: DataFrame, folded: DataFrame, run_time: Column) -> DataFrame:
    """Changed records replaced whole (lock_version + 1); all others carried over."""
    changed = final_folds(folded).where("changed").select(
        "uri", (F.col("lock_version") + 1).alias("_lv"), F.col("new_json").alias("_json")
    )
    j = snapshot.join(changed, "uri", "left")
    is_changed = F.col("_json").isNotNull()
    return j.select(
        "uri",
        F.when(is_changed, F.col("_lv")).otherwise(F.col("lock_version")).alias("lock_version"),
        F.when(is_changed, run_time).otherwise(F.col("system_mtime")).alias("system_mtime"),
        F.when(is_changed, F.col("_json")).otherwise(F.col("json")).alias("json"),
        is_changed.alias("changed"),
    )


def backups_for(updates: DataFrame, snapshot: DataFrame, run_id: str) -> DataFrame:
    """The current document of every existing record an update row targets."""
    targets = updates.where(F.col("archival_object_uri").isNotNull()).select(F.col("archival_object_uri").alias("uri")).distinct()
    hit = snapshot.join(targets, "uri", "left_semi")
    return hit.select(
        F.lit(run_id).alias("run_id"), "uri", backup_key(F.col("uri")).alias("backup_key"), "lock_version", "json"
    )


def update_requests(folded: DataFrame) -> DataFrame:
    """One write request per changed record, naming the last row applied to it."""
    last = F.col("last_applied")
    return final_folds(folded).where("changed").select(
        F.lit("update").alias("kind"), last["source_file"].alias("source_file"), last["row_no"].alias("row_no"),
        F.col("uri").alias("path"), F.col("new_json").alias("body"),
    )


@dataclass
class RunPaths:
    root: str
    run_id: str
    seconds: dict | None = None

    @property
    def run(self) -> str:
        return f"{self.root}/runs/{self.run_id}"

    @property
    def backups(self) -> str:
        return f"{self.root}/backups"

    @property
    def read(self) -> str:
        return f"{self.run}/read"

    @property
    def versions(self) -> str:
        return f"{self.run}/versions"

    @property
    def folded(self) -> str:
        return f"{self.run}/folded"

    @property
    def snapshot(self) -> str:
        return f"{self.root}/snapshots/{self.run_id}"

    @property
    def outcomes(self) -> str:
        return f"{self.run}/outcomes"

    @property
    def requests(self) -> str:
        return f"{self.run}/requests"

    @property
    def quarantine(self) -> str:
        return f"{self.run}/quarantine"

    def marker(self, step: str) -> str:
        return f"{self.run}/_steps/{step}"


def run_start_time(spark: SparkSession, paths: RunPaths) -> str:
    """The run's start time, recorded on first start and reused on restart."""
    marker = f"{paths.run}/_STARTED"
    text = read_text_file(spark, marker)
    if text:
        return text.strip()
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    write_text_file(spark, marker, now)
    return now


class StepRunner:
    """Runs named steps once per run id, recording a durable marker after each.

    ``paths`` is any object with a ``marker(step)`` method naming the marker file.
    """

    def __init__(self, spark: SparkSession, paths, stop_after: str | None = None):
        self.spark, self.paths, self.stop_after = spark, paths, stop_after
        self.ran: list[str] = []
        self.seconds: dict[str, float] = {}

    def step(self, name: str, action) -> None:
        import time

        marker = self.paths.marker(name)
        if path_exists(self.spark, marker):
            return
        start = time.perf_counter()
        action()
        write_text_file(self.spark, marker, "done")
        self.seconds[name] = round(time.perf_counter() - start, 3)
        self.ran.append(name)
        if self.stop_after == name:
            raise RunInterrupted(name)


class RunInterrupted(RuntimeError):
    """Raised to stop a run after a given step (used to exercise restarts)."""


def run_bulk_update(
    spark: SparkSession,
    edit_row: DataFrame,
    record_json: DataFrame,
    digital_object: DataFrame,
    out_root: str,
    run_id: str,
    corrected: bool = False,
    mode: str | None = None,
    updates: DataFrame | None = None,
    stop_after: str | None = None,
    arrivals: DataFrame | None = None,
) -> RunPaths:
    """Back up, fold, write the new snapshot, outcomes and requests; resumable by run id.

    ``arrivals`` are documents that others stored since ``record_json`` was read.  Records that have a newer version
    there are left as they arrived, and the update rows that name them are refused as 'stale'.
    """
    paths = RunPaths(out_root.rstrip("/"), run_id)
    runner = StepRunner(spark, paths, stop_after)
    started = run_start_time(spark, paths)
    snapshot = refresh_record_snapshot(record_json)
    upd = updates if updates is not None else rows_for(edit_row, "update", mode)

    def read() -> None:
        targeted_snapshot(record_json, upd).write.mode("overwrite").parquet(paths.read)

    def backups() -> None:
        targeted = spark.read.parquet(paths.read)
        # Each run has its own folder, so a later run never touches the backups of an earlier one.
        own = f"{paths.backups}/run_id={run_id}"
        backups_for(upd, targeted, run_id).drop("run_id").write.mode("overwrite").parquet(own)

    def fold() -> None:
        targeted = spark.read.parquet(paths.read)
        fold_edits(upd, targeted, digital_object, corrected).write.mode("overwrite").parquet(paths.folded)

    def versions() -> None:
        record_versions(spark.read.parquet(paths.read), arrivals).write.mode("overwrite").parquet(paths.versions)

    def accepted() -> DataFrame:
        folded = spark.read.parquet(paths.folded)
        if arrivals is None:
            return folded
        stale = spark.read.parquet(paths.versions).where("current_version > read_version")
        return folded.join(stale, "uri", "left_anti")

    def snap() -> None:
        run_time = F.to_timestamp(F.lit(f"{started}+00:00"))
        latest = snapshot if arrivals is None else sync_changes(snapshot, arrivals)
        new_snapshot(latest, accepted(), run_time).write.mode("overwrite").parquet(paths.snapshot)

    def outcomes() -> None:
        folded = spark.read.parquet(paths.folded)
        out = outcomes_from(folded, upd)
        if arrivals is not None:
            out = refuse_stale(out, spark.read.parquet(paths.versions))
        out.write.mode("overwrite").parquet(paths.outcomes)

    def quarantine() -> None:
        out = spark.read.parquet(paths.outcomes).where(F.col("status").isin("not_found", "invalid_record", "stale"))
        cells = upd.drop("archival_object_uri") if "archival_object_uri" in upd.columns else upd
        out.join(cells, ["source_file", "row_no"], "left").write.mode("overwrite").parquet(paths.quarantine)

    def requests() -> None:
        update_requests(accepted()).write.mode("overwrite").parquet(paths.requests)

    runner.step("read", read)
    runner.step("backups", backups)
    runner.step("fold", fold)
    if arrivals is not None:
        runner.step("versions", versions)
    runner.step("snapshot", snap)
    runner.step("outcomes", outcomes)
    runner.step("quarantine", quarantine)
    runner.step("requests", requests)
    paths.seconds = runner.seconds
    return paths
