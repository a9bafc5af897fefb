"""Records that change between runs: syncing a stored snapshot, and refusing stale edits."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from fondspark import SHEET_COLUMNS
from fondspark import entrypoints as ep
from fondspark.operators.common import lookup
from fondspark.operators.sheetcheck import hot_record_report
from fondspark.plans.update import run_bulk_update
from fondspark.schemas import TABLE_SCHEMAS
from fondspark.session import list_names, new_output_dir
from fondspark.sources.records import refresh_record_snapshot, store_snapshot, stored_snapshot, sync_changes
from fondspark.streaming.records import current_snapshot, start_record_stream

DAY = dt.datetime(2024, 1, 1)


def records(spark, *rows):
    return spark.createDataFrame([(uri, version, DAY, text) for uri, version, text in rows], TABLE_SCHEMAS["record_json"])


def edits(spark, *rows):
    """Update rows that set titles."""
    cells = [[uri if c == "archival_object_uri" else title if c == "title" else None for c in SHEET_COLUMNS] for uri, title in rows]
    return spark.createDataFrame([("update.csv", i, *c) for i, c in enumerate(cells)], TABLE_SCHEMAS["edit_row"])


def test_sync_keeps_the_highest_version_and_is_stable(spark):
    folder = new_output_dir(spark, "records")
    store_snapshot(spark, folder, refresh_record_snapshot(records(spark, ("a", 1, "{}"), ("b", 3, "{}"), ("c", 1, "{}"))))
    late = records(spark, ("a", 2, "cut {"), ("a", 2, "cut {"), ("b", 2, "[]"), ("c", 1, "[]"), ("d", 0, "{}"))
    first = store_snapshot(spark, folder, sync_changes(stored_snapshot(spark, folder), late))
    assert sorted((r.uri, r.before_version, r.lock_version, r.json, r.valid, r.change) for r in first.collect()) == [
        ("a", 1, 2, "cut {", False, "changed"), ("b", 3, 3, "{}", True, "kept"),
        ("c", 1, 1, "{}", True, "kept"), ("d", None, 0, "{}", True, "new"),
    ]
    again = sync_changes(stored_snapshot(spark, folder), late)
    assert {r.change for r in again.collect()} == {"kept"}


def test_refreshing_merges_into_the_stored_snapshot(spark):
    tables, folder = new_output_dir(spark, "export"), new_output_dir(spark, "snapshot")
    for number, rows in enumerate([[("a", 2, "{}"), ("b", 1, "{}")], [("a", 1, "[]"), ("c", 1, "{}")]]):
        records(spark, *rows).write.parquet(f"{tables}/{number}/record_json.parquet")
        found = ep.refresh_record_snapshot_job(spark, f"{tables}/{number}", folder)
    assert sorted((r.uri, r.lock_version) for r in found.collect()) == [("a", 2), ("b", 1), ("c", 1)]


def test_record_stream_reads_the_same_after_compaction(spark):
    base = new_output_dir(spark, "stream")
    for turn in range(5):
        records(spark, ("a", 5 - turn, "{}"), (f"n{turn}", turn, "{}")).write.mode("append").parquet(f"{base}/in")
        start_record_stream(spark, f"{base}/in", f"{base}/table", f"{base}/checkpoint", compact_every=2).awaitTermination()
    assert list_names(spark, f"{base}/table/compacted") == ["000000001", "000000003"]
    found = sorted((r.uri, r.lock_version) for r in current_snapshot(spark, f"{base}/table").collect())
    assert found == [("a", 5), *[(f"n{turn}", turn) for turn in range(5)]]


def test_lookups_deal_hot_keys_over_many_tasks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("key"), "id")
    table = spark.createDataFrame([("hot", 1), ("10", 2)], "key string, value int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = lookup(rows, table.hint("shuffle_merge"), "key", hot_rows=5000).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 20_000 and all(r.value == {"hot": 1, "10": 2}.get(r.key) for r in found)
    assert max(Counter(r.task for r in found).values()) < 5000


def test_edits_of_records_changed_since_they_were_read_are_refused(spark):
    read = records(spark, ("a", 1, '{"title":"old"}'), ("b", 1, '{"title":"old"}'))
    late = records(spark, ("a", 2, '{ "title": "theirs" }'), ("b", 1, '{"title":"old"}'), ("n", 0, "{}"))
    rows = edits(spark, ("a", "ours"), ("b", "ours"), ("n", "ours"), (None, "ours"))
    objects = spark.createDataFrame([], TABLE_SCHEMAS["digital_object"])
    paths = run_bulk_update(spark, rows, read, objects, new_output_dir(spark, "guarded"), "one", arrivals=late)
    found = spark.read.parquet(paths.outcomes).orderBy("row_no").collect()
    assert [(r.status, r.read_version, r.current_version) for r in found] == [
        ("stale", 1, 2), ("updated", 1, 1), ("not_found", None, None), ("not_found", None, None),
    ]
    stored = {r.uri: (r.lock_version, r.json) for r in spark.read.parquet(paths.snapshot).collect()}
    assert stored == {"a": (2, '{ "title": "theirs" }'), "b": (2, '{"title":"ours"}'), "n": (0, "{}")}
    assert [r.path for r in spark.read.parquet(paths.requests).collect()] == ["b"]


def test_hot_records_need_more_than_one_round(spark):
    rows = edits(spark, *[("a", "x")] * 5, *[("b", "x")] * 2, *[("gone", "x")] * 9)
    found = hot_record_report(rows, records(spark, ("a", 1, "{}"), ("a", 2, "{}"), ("b", 1, "{}")), rows_per_round=2)
    assert [tuple(r) for r in found.collect()] == [("a", 5, 1, 3)]


def test_calendar_counts_the_notes_that_expire(spark, tables_mid):
    calendar = ep.access_review_calendar(spark, tables_mid).where("month < date'2025-01-01'")
    assert sum(r.n_notes for r in calendar.collect()) == ep.restriction_expiry(spark, tables_mid).count()
