"""A record named by many update rows is folded in bounded chunks, all at the same time.

The chunked fold must give exactly what folding each record's rows as one
sequence gives: the same final document, totals, statuses and write requests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from fondspark import SHEET_COLUMNS
from fondspark.plans import update
from fondspark.plans.update import final_folds, fold_edits, outcomes_from, update_requests
from fondspark.schemas import TABLE_SCHEMAS
from fondspark.sources.records import refresh_record_snapshot
from tests.helpers import assert_same, spark_rows

T0 = dt.datetime(2024, 1, 1)
HOT = "/repositories/2/archival_objects/1"
WARM = "/repositories/2/archival_objects/2"
BROKEN = "/repositories/2/archival_objects/3"
MISSING = "/repositories/2/archival_objects/99"


def edit(uri, row_no, source_file="a_update.csv", **cells):
    row = {c: None for c in SHEET_COLUMNS}
    row.update(source_file=source_file, row_no=row_no, archival_object_uri=uri)
    row.update(cells)
    return row


def note(t, text):
    return {"jsonmodel_type": "note_multipart", "type": t,
            "subnotes": [{"jsonmodel_type": "note_text", "content": text}]}


def inputs(spark):
    untyped = {"jsonmodel_type": "note_multipart", "subnotes": []}
    hot_doc = {"title": "Old", "dates": [], "extents": [], "notes": [note("scopecontent", "s"), untyped], "x": 1}
    warm_doc = {"title": "W", "dates": [{"begin": "1"}, {"begin": "2"}], "extents": [], "notes": []}
    date = {"date_type": "inclusive", "date_label": "creation", "begin_date": "1900"}
    ext = {"extent_number_1": "1", "extent_type_1": "files", "extent_portion_1": "whole"}
    hot_rows = [
        edit(HOT, 0, title="A"),
        edit(HOT, 1, title="A"),                      # same title again: unchanged
        edit(HOT, 2, scope_content="x"),              # single scope note beside an untyped note: rejected
        edit(HOT, 3, **date),
        edit(HOT, 4, **date),
        edit(HOT, 5),                                 # blank row
        edit(HOT, 6, title=" "),
        edit(HOT, 7, **ext),
        edit(HOT, 8, arrangement="arr"),
        edit(HOT, 9, arrangement="arr2"),             # single arrangement note beside an untyped note: rejected
        edit(HOT, 10, title="Z", scope_content="y"),  # rejected: document keeps title A
        edit(HOT, 0, "b_update.csv", title="B"),
        edit(HOT, 1, "b_update.csv", title="B"),
    ]
    rows = hot_rows + [
        edit(WARM, 0, "w_update.csv", **date), edit(WARM, 1, "w_update.csv", **date),
        edit(WARM, 2, "w_update.csv", title="W2"),
        edit(BROKEN, 0, "x_update.csv", title="n"), edit(BROKEN, 1, "x_update.csv", title="m"),
        edit(BROKEN, 2, "x_update.csv"),
        edit(MISSING, 0, "y_update.csv", title="gone"),
    ]
    records = spark.createDataFrame(
        [(HOT, 3, T0, json.dumps(hot_doc)), (WARM, 1, T0, json.dumps(warm_doc)), (BROKEN, 1, T0, '{"title": ')],
        TABLE_SCHEMAS["record_json"],
    )
    edits = spark.createDataFrame(rows, TABLE_SCHEMAS["edit_row"])
    dobj = spark.createDataFrame([], TABLE_SCHEMAS["digital_object"])
    return edits, refresh_record_snapshot(records), dobj


def test_chunked_fold_equals_whole_fold(spark):
    edits, snap, dobj = inputs(spark)
    whole = fold_edits(edits, snap, dobj).cache()
    chunked = fold_edits(edits, snap, dobj, chunk_rows=3).cache()
    assert whole.count() == 3
    assert chunked.where(chunked.uri == HOT).count() == 5 and chunked.where(chunked.uri == WARM).count() == 1 and chunked.where(chunked.uri == BROKEN).count() == 1
    cols = ["uri", "lock_version", "n_rows", "n_applied", "changed", "new_json", "last_applied"]
    assert_same(spark_rows(final_folds(chunked), cols), spark_rows(final_folds(whole), cols))
    assert_same(spark_rows(outcomes_from(chunked, edits)), spark_rows(outcomes_from(whole, edits)))
    assert_same(spark_rows(update_requests(chunked)), spark_rows(update_requests(whole)))


def test_chunked_fold_results(spark):
    edits, snap, dobj = inputs(spark)
    folded = fold_edits(edits, snap, dobj, chunk_rows=2)
    final = {r.uri: r for r in final_folds(folded).collect()}
    hot = json.loads(final[HOT].new_json)
    assert hot["title"] == "B" and hot["x"] == 1 and len(hot["dates"]) == 1
    assert final[HOT].n_rows == 13 and final[HOT].n_applied == 10
    assert final[HOT].last_applied.asDict() == {"source_file": "b_update.csv", "row_no": 1}
    assert final[BROKEN].n_applied == 0 and not final[BROKEN].changed
    status = {(r.source_file, r.row_no, r.uri): r.status for r in outcomes_from(folded, edits).collect()}
    assert status[("a_update.csv", 1, HOT)] == "unchanged"
    assert status[("a_update.csv", 2, HOT)] == "invalid_record"
    assert status[("a_update.csv", 9, HOT)] == "invalid_record"
    assert status[("y_update.csv", 0, MISSING)] == "not_found"
    assert status[("b_update.csv", 1, HOT)] == "unchanged" and len(status) == 20


def random_inputs(spark, dice, records=40, rows_each=14):
    """Documents in every state that changes what an edit does, and rows that write any parts of them."""
    types = ["scopecontent", "arrangement", "processinfo", "otherfindaid", "accessrestrict"]
    documents, rows = [], []
    for i in range(records):
        notes = [note(t, dice.choice("ab")) for t in types for _ in range(dice.choice([0, 0, 1, 1, 2]))]
        if dice.random() < 0.3:
            notes.append({"subnotes": []})
        if notes and dice.random() < 0.2:
            notes[0]["subnotes"] = []
        if dice.random() < 0.2:
            notes.append({**note("accessrestrict", "r"), "rights_restriction": dice.choice([{"begin": "1", "k": 2}, "none"])})
        document = {
            "title": "a", "notes": notes, "dates": [{"label": str(k)} for k in range(dice.randint(0, 3))],
            "extents": [{"number": str(k)} for k in range(dice.randint(0, 3))],
        }
        for key in ("notes", "dates", "extents"):
            if dice.random() < 0.08:
                del document[key]
        uri = f"/repositories/2/archival_objects/{i}"
        documents.append((uri, 1, T0, json.dumps(document) if dice.random() < 0.95 else "[1]"))
        for row_no in range(rows_each):
            cells = {}
            for names in (
                ["title"], ["extent_number_1", "extent_type_1", "extent_portion_1"], ["extent_number_2", "extent_type_2", "extent_portion_2"],
                ["date_type", "date_label"], ["scope_content"], ["arrangement"], ["process_info"], ["other_find_aid"], ["access_restrict"],
            ):
                if dice.random() < 0.17:
                    cells |= {name: dice.choice("abc") for name in names}
            for name in ("machine_actionable_restriction_type", "timebound_restriction_begin_date", "timebound_restriction_end_date"):
                if dice.random() < 0.4:
                    cells[name] = dice.choice("xyz")
            if dice.random() < 0.05:
                cells["use_standard_access_note"] = "Y"
            rows.append(edit(uri, row_no, dice.choice(["a_update.csv", "b_update.csv"]), **cells))
    records = spark.createDataFrame(documents, TABLE_SCHEMAS["record_json"])
    objects = spark.createDataFrame([], TABLE_SCHEMAS["digital_object"])
    return spark.createDataFrame(rows, TABLE_SCHEMAS["edit_row"]), refresh_record_snapshot(records), objects


@pytest.mark.parametrize("corrected", [False, True])
def test_chunks_equal_one_sequence_on_random_records(spark, corrected):
    inputs = random_inputs(spark, random.Random(11 + corrected))
    whole = fold_edits(*inputs, corrected).cache()
    chunked = fold_edits(*inputs, corrected, chunk_rows=3).cache()
    assert chunked.groupBy("uri").count().where("count = 5").count() == 40
    cols = ["uri", "n_rows", "n_applied", "changed", "new_json", "last_applied"]
    assert_same(spark_rows(final_folds(chunked), cols), spark_rows(final_folds(whole), cols))
    assert_same(spark_rows(outcomes_from(chunked, inputs[0])), spark_rows(outcomes_from(whole, inputs[0])))


def test_jobs_do_not_grow_with_the_hottest_record(spark):
    edits, snap, dobj = inputs(spark)
    tracker = spark.sparkContext.statusTracker()

    def jobs(chunk_rows):
        group = f"chunks of {chunk_rows}"
        spark.sparkContext.setJobGroup(group, group)
        fold_edits(edits, snap, dobj, chunk_rows=chunk_rows).collect()
        spark.sparkContext.setJobGroup("other", "other")
        return len(tracker.getJobIdsForGroup(group))

    assert jobs(1) <= jobs(3) + 2


def test_a_fold_parses_each_document_once(spark):
    fold = update.fold_column(F.col("json"), F.col("edits"), F.col("title"))
    assert fold._jc.toString().count("try_parse_json") == 1


def test_few_rows_in_several_sheets_are_folded_whole(spark, monkeypatch):
    """Only records with very many rows are cut into chunks; the document after each sheet comes from one fold."""
    monkeypatch.setattr(update, "_hot_chunks", lambda *_: pytest.fail("cut into chunks"))
    docs = spark.createDataFrame([(WARM, 1, T0, '{"title":"old"}')], "uri string, lock_version long, system_mtime timestamp, json string")
    rows = [edit(WARM, 0, title="A"), edit(WARM, 1, title="B"), edit(WARM, 0, "b_update.csv", title="B"), edit(WARM, 0, "c_update.csv", title="C")]
    edits = spark.createDataFrame(rows, ", ".join(["source_file string", "row_no long", *(f"{c} string" for c in SHEET_COLUMNS)]))
    objects = spark.createDataFrame([], TABLE_SCHEMAS["digital_object"])
    folded = fold_edits(edits, refresh_record_snapshot(docs), objects, by_sheet=True).orderBy("chunk").collect()
    found = [(r.chunk, r.final, r.n_rows, json.loads(r.new_json)["title"], [s.status for s in r.statuses]) for r in folded]
    assert found == [
        (0, False, 2, "B", ["updated", "updated"]), (2, False, 3, "B", ["unchanged"]), (3, True, 4, "C", ["updated"]),
    ]
