"""Golden cases for the record merge, on small documents built by the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fondspark import SHEET_COLUMNS
from fondspark.plans.update import fold_edits, outcomes_from
from fondspark.schemas import TABLE_SCHEMAS
from fondspark.sources.records import refresh_record_snapshot

URI = "/repositories/12/archival_objects/7"
T0 = dt.datetime(2024, 1, 1)


def edit(row_no=0, source_file="s_update.csv", **cells):
    row = {c: None for c in SHEET_COLUMNS}
    row.update(source_file=source_file, row_no=row_no, archival_object_uri=URI)
    row.update(cells)
    return row


def doc(**keys):
    base = {"jsonmodel_type": "archival_object", "title": "Old", "extents": [], "dates": [], "notes": [], "instances": []}
    base.update(keys)
    return base


def run(spark, document, edits, corrected=False, digital=()):
    text = document if isinstance(document, str) else json.dumps(document)
    records = spark.createDataFrame([(URI, 1, T0, text)], TABLE_SCHEMAS["record_json"])
    rows = spark.createDataFrame(edits, TABLE_SCHEMAS["edit_row"])
    dobj = spark.createDataFrame(list(digital), TABLE_SCHEMAS["digital_object"])
    snap = refresh_record_snapshot(records)
    folded_df = fold_edits(rows, snap, dobj, corrected).cache()
    folded = folded_df.collect()
    outcomes = sorted((r.row_no, r.status) for r in outcomes_from(folded_df, rows).collect())
    final = folded[0].new_json if folded and folded[0].changed else text
    try:
        parsed = json.loads(final)
    except ValueError:
        parsed = None
    return [s for _, s in outcomes], parsed


def note(t, text, **extra):
    n = {"jsonmodel_type": "note_multipart", "type": t, "publish": True,
         "subnotes": [{"jsonmodel_type": "note_text", "content": text, "publish": True}]}
    n.update(extra)
    return n


EXT = {"extent_number_1": "1", "extent_type_1": "files", "extent_portion_1": "whole"}
EXT2 = {"extent_number_2": "2", "extent_type_2": "gigabytes", "extent_portion_2": "part"}
E1 = {"jsonmodel_type": "extent", "number": "1", "portion": "whole", "extent_type": "files"}
E2 = {"jsonmodel_type": "extent", "number": "2", "portion": "part", "extent_type": "gigabytes"}


def test_title_blank_and_space(spark):
    st, d = run(spark, doc(), [edit(0, title=""), edit(1, title=" ")])
    assert st == ["unchanged", "updated"] and d["title"] == " "


def test_blank_row_is_unchanged_and_unknown_keys_survive(spark):
    original = doc(custom={"deep": [1, {"k": "v"}]}, notes=[note("odd", "x", persistent_id="p1")])
    st, d = run(spark, original, [edit(0)])
    assert st == ["unchanged"]
    st, d = run(spark, original, [edit(0, title="New")])
    assert d["custom"] == {"deep": [1, {"k": "v"}]} and d["notes"][0]["persistent_id"] == "p1"


def test_extent_slot_two_alone_lands_first(spark):
    _, d = run(spark, doc(), [edit(0, **EXT2)])
    assert d["extents"] == [E2]
    _, d = run(spark, doc(), [edit(0, **EXT2), edit(1, **EXT2)])
    assert d["extents"] == [E2, E2]


def test_extent_both_slots_overwrite(spark):
    a, b, c = ({"number": str(i), "x": i} for i in range(3))
    _, d = run(spark, doc(extents=[a, b, c]), [edit(0, **EXT, **EXT2)])
    assert d["extents"] == [E1, E2, c]


def test_extent_half_filled_is_ignored(spark):
    st, d = run(spark, doc(extents=[{"number": "9"}]), [edit(0, extent_number_1="1", extent_type_1="files")])
    assert st == ["unchanged"] and d["extents"] == [{"number": "9"}]


DATE = {"date_type": "single", "date_label": "creation", "date_begin": "1999"}
D = {"jsonmodel_type": "date", "expression": "", "begin": "1999", "date_type": "single", "label": "creation"}


@pytest.mark.parametrize("before,after", [([], [D]), ([{"begin": "1"}], [D]), ([{"begin": "1"}, D], [{"begin": "1"}, D, D])])
def test_date_replace_or_append(spark, before, after):
    _, d = run(spark, doc(dates=before), [edit(0, **DATE)])
    assert d["dates"] == after


def test_date_corrected_skips_equal(spark):
    st, d = run(spark, doc(dates=[{"begin": "1"}, D]), [edit(0, **DATE)], corrected=True)
    assert st == ["unchanged"] and d["dates"] == [{"begin": "1"}, D]


def test_note_single_match_edits_first_subnote_only(spark):
    n = note("scopecontent", "a", publish=False)
    n["subnotes"].append({"jsonmodel_type": "note_text", "content": "second"})
    _, d = run(spark, doc(notes=[n]), [edit(0, scope_content="new")])
    assert d["notes"][0]["subnotes"][0]["content"] == "new"
    assert d["notes"][0]["subnotes"][1]["content"] == "second" and d["notes"][0]["publish"] is False


def test_note_two_matches_append(spark):
    _, d = run(spark, doc(notes=[note("scopecontent", "a"), note("scopecontent", "b")]), [edit(0, scope_content="c")])
    assert [x["subnotes"][0]["content"] for x in d["notes"]] == ["a", "b", "c"]
    st, d = run(spark, doc(notes=[note("scopecontent", "a"), note("scopecontent", "b")]), [edit(0, scope_content="b")],
                corrected=True)
    assert st == ["unchanged"]


def test_untyped_note_rejects_single_match_row(spark):
    untyped = {"jsonmodel_type": "note_multipart", "subnotes": []}
    st, d = run(spark, doc(notes=[note("scopecontent", "a"), untyped]), [edit(0, title="T", scope_content="x")])
    assert st == ["invalid_record"] and d["title"] == "Old"
    st, d = run(spark, doc(notes=[untyped]), [edit(0, scope_content="x")])
    assert st == ["updated"] and d["notes"][1]["type"] == "scopecontent"


def test_note_order_of_appends(spark):
    cells = dict(scope_content="s", arrangement="a", process_info="p", other_find_aid="o", access_restrict="r")
    _, d = run(spark, doc(), [edit(0, **cells)])
    assert [n["type"] for n in d["notes"]] == ["scopecontent", "arrangement", "processinfo", "otherfindaid", "accessrestrict"]


def test_custom_access_note_blank_type(spark):
    _, d = run(spark, doc(), [edit(0, access_restrict="Closed")])
    assert d["notes"][0]["rights_restriction"] == {"local_access_restriction_type": [""]}
    _, d = run(spark, doc(), [edit(0, access_restrict="Closed")], corrected=True)
    assert d["notes"][0]["rights_restriction"] == {}


def test_single_access_note_is_forced(spark):
    existing = note("accessrestrict", "old", rights_restriction={"end": "2030", "local_access_restriction_type": ["X"]})
    row = edit(0, access_restrict="new", machine_actionable_restriction_type="T", timebound_restriction_end_date="2040")
    _, d = run(spark, doc(notes=[existing]), [row])
    n = d["notes"][0]
    assert n["subnotes"][0]["content"] == "new"
    assert n["rights_restriction"] == {"end": "2030", "local_access_restriction_type": ["RestrictedFragileSpecColl"]}
    _, d = run(spark, doc(notes=[existing]), [row], corrected=True)
    assert d["notes"][0]["rights_restriction"] == {"end": "2040", "local_access_restriction_type": ["T"]}


def test_access_modes(spark):
    _, d = run(spark, doc(component_id="C"), [edit(0, use_standard_access_note="Y", access_restrict="mine")])
    text = d["notes"][0]["subnotes"][0]["content"]
    assert "subject=Digital Copy Request: C\"" in text and d["notes"][0]["rights_restriction"] == {
        "local_access_restriction_type": ["RestrictedFragileSpecColl"]}
    _, d = run(spark, doc(), [edit(0, use_standard_access_note="y", access_restrict="mine")])
    assert d["notes"][0]["subnotes"][0]["content"] == "mine"
    st, _ = run(spark, doc(), [edit(0, use_standard_access_note="y")])
    assert st == ["unchanged"]


def test_request_title_from_digital_objects(spark):
    inst = [{"digital_object": {"ref": "/repositories/12/digital_objects/1"}},
            {"digital_object": {"ref": "/repositories/12/digital_objects/2"}}, {"instance_type": "text"}]
    digital = [(1, 12, "x", "d2", True), (2, 12, "y", "d10", True)]
    _, d = run(spark, doc(instances=inst, component_id="C"), [edit(0, use_standard_access_note="Y")], digital=digital)
    assert "subject=Digital Copy Request: d10-d2\"" in d["notes"][0]["subnotes"][0]["content"]
    dangling = inst + [{"digital_object": {"ref": "/repositories/12/digital_objects/99"}}]
    _, d = run(spark, doc(instances=dangling, component_id="C"), [edit(0, use_standard_access_note="Y")], digital=digital)
    assert "subject=Digital Copy Request: C\"" in d["notes"][0]["subnotes"][0]["content"]


def test_rows_fold_in_order(spark):
    st, d = run(spark, doc(), [edit(1, title="b"), edit(0, title="a")])
    assert st == ["updated", "updated"] and d["title"] == "b"


def test_invalid_document(spark):
    st, _ = run(spark, '{"title": "trunc', [edit(0, title="x")])
    assert st == ["invalid_record"]
