"""Jobs over a small hand-written catalogue, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fondspark import SHEET_COLUMNS
from fondspark import entrypoints as ep
from fondspark.schemas import TABLE_SCHEMAS
from fondspark.session import new_output_dir

DAY = dt.datetime(2024, 1, 1)
HOME = "/repositories/12/archival_objects/"


def note(kind: str, text: str, **more) -> dict:
    return {"jsonmodel_type": "note_multipart", "type": kind, "publish": True, **more,
            "subnotes": [{"jsonmodel_type": "note_text", "content": text, "publish": True}]}


def date(label: str, **more) -> dict:
    return {"jsonmodel_type": "date", "label": label, "date_type": "single", "expression": "", "begin": "", **more}


def extent(number: str) -> dict:
    return {"jsonmodel_type": "extent", "number": number, "extent_type": "files", "portion": "whole"}


ONE = {
    "title": "Old", "component_id": "C-1", "extents": [extent("1")], "dates": [date("a")], "notes": [note("scopecontent", "s")],
    "instances": [{"digital_object": {"ref": "/repositories/12/digital_objects/2"}}, {"x": 1}, {"digital_object": {"ref": "/gone"}}],
}
TWO = {
    "title": "Two", "component_id": "C-2", "extents": [], "dates": [date("a"), date("b")], "instances": [],
    "notes": [note("accessrestrict", "closed", rights_restriction={"begin": "1999", "local_access_restriction_type": ["Old"]})],
}
EDITS = [
    (HOME + "1", {"title": "New", "extent_number_2": "2", "extent_type_2": "files", "extent_portion_2": "whole", "scope_content": "t"}),
    (HOME + "2", {"date_label": "b", "date_type": "single", "arrangement": "by year", "access_restrict": "ask",
                  "machine_actionable_restriction_type": "Donor"}),
    (HOME + "1", {"use_standard_access_note": "Y"}),
    (HOME + "9", {"title": "nobody"}),
]
TABLES = {
    "enumeration_value": [(1, "archival_record_level", "file", 0), (2, "date_label", "creation", 0), (3, "date_type", "single", 0),
                          (4, "extent_extent_type", "files", 0), (5, "extent_portion", "whole", 0)],
    "resource": [(7, 12, '["MS 343",null,null,null]', "Papers", None)],
    "archival_object": [(1, 12, 7, None, 0, 1, 'The "big" café', "C-1", "r1", True, 0, DAY), (2, 12, 7, 1, 0, 1, None, None, "r2", False, 3, DAY)],
    "object_date": [(1, 1, 3, 2, None, "1999", None)],
    "extent": [(1, 1, 4, 5, "1", "a box"), (2, 1, 4, 5, "2.50", None)],
    "note": [(1, 1, json.dumps(note("scopecontent", "s")).encode(), True), (2, 1, b"cut {", True)],
    "object_instance": [(1, 1, "digital_object", 2), (2, 1, "box", None)],
    "digital_object": [(2, 12, "d", "Scan", True)],
    "record_json": [(HOME + "1", 1, DAY, json.dumps(ONE)), (HOME + "2", 4, DAY, json.dumps(TWO)), (HOME + "2", 3, DAY, "{}")],
    "edit_row": [("a_update.csv", i, *[{**cells, "archival_object_uri": uri, "repository": "/repositories/12", "resource": "/r/7"}.get(c) for c in SHEET_COLUMNS])
                 for i, (uri, cells) in enumerate(EDITS)]
    + [("b_create.csv", 0, *[{"archival_object_uri": HOME + "1", "repository": "/repositories/12", "resource": "/r/7"}.get(c) for c in SHEET_COLUMNS])],
}


@pytest.fixture(scope="module")
def folder(spark) -> str:
    path = new_output_dir(spark, "catalogue")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def by_row(df, *columns):
    return {r.row_no: tuple(r[c] for c in columns) for r in df.collect()}


def lists(df, column):
    return {r.row_no: json.loads(r[column]) for r in df.collect() if r.ok}


def test_titles(spark, folder):
    assert by_row(ep.patch_title(spark, folder), "title", "changed") == {0: ("New", True), 1: ("Two", False), 2: ("Old", False)}


def test_extents_and_dates(spark, folder):
    assert lists(ep.merge_extents(spark, folder), "extents") == {0: [extent("1"), extent("2")], 1: [], 2: [extent("1")]}
    assert lists(ep.merge_date(spark, folder), "dates") == {0: [date("a")], 1: [date("a"), date("b"), date("b")], 2: [date("a")]}


def test_notes(spark, folder):
    assert lists(ep.upsert_note(spark, folder), "notes") == {0: [note("scopecontent", "t")]}
    assert lists(ep.merge_plain_notes(spark, folder), "notes") == {
        0: [note("scopecontent", "t")], 1: [*TWO["notes"], note("arrangement", "by year")], 2: ONE["notes"]}
    forced = {"begin": "1999", "local_access_restriction_type": ["RestrictedFragileSpecColl"]}
    found = lists(ep.merge_access_note(spark, folder), "notes")
    assert found[0] == ONE["notes"] and found[1] == [note("accessrestrict", "ask", rights_restriction=forced)]
    assert [n["type"] for n in found[2]] == ["scopecontent", "accessrestrict"]
    # One link is broken, so the request names the component.
    assert "Request: C-1\">" in found[2][1]["subnotes"][0]["content"]


def test_whole_edits(spark, folder):
    found = {r.row_no: (r.status, json.loads(r.json)) for r in ep.apply_edit(spark, folder).collect()}
    assert {row: status for row, (status, _) in found.items()} == {0: "updated", 1: "updated", 2: "updated"}
    assert found[0][1] == {**ONE, "title": "New", "extents": [extent("1"), extent("2")], "notes": [note("scopecontent", "t")]}
    # The corrected merge adds no second equal date and keeps the row's own restriction.
    outcomes = {r.row_no: r.status for r in ep.bulk_update_corrected(spark, folder).collect()}
    assert outcomes == {0: "updated", 1: "updated", 2: "updated", 3: "not_found"}


def test_new_records(spark, folder):
    [row] = ep.new_record(spark, folder).collect()
    assert json.loads(row.json) == {
        "jsonmodel_type": "archival_object", "publish": True, "level": "file", "resource": {"ref": "/r/7"}, "parent": {"ref": HOME + "1"},
        "repository": {"ref": "/repositories/12"}, "extents": [], "dates": [], "notes": [], "instances": []}


def test_digital_objects(spark, folder):
    links = sorted(tuple(r) for r in ep.lookup_digital_objects(spark, folder).collect())
    assert links == [(HOME + "1", 0, "/repositories/12/digital_objects/2", True, "Scan"), (HOME + "1", 2, "/gone", False, None)]
    assert {r.uri: r.request_title for r in ep.request_title(spark, folder).collect()} == {HOME + "1": "C-1", HOME + "2": "C-2"}
    texts = {r.uri: (r.note_text, r.restriction_types) for r in ep.standard_access_note(spark, folder).collect()}
    assert texts[HOME + "2"][0].endswith('Request: C-2">access@example.org</ref> to request access')
    assert texts[HOME + "2"][1] == ["RestrictedFragileSpecColl"]


def test_assembled_records(spark, folder):
    found = {r.uri: json.loads(r.json) for r in ep.assemble_records(spark, folder).collect()}
    one = found[HOME + "1"]
    assert one["title"] == 'The "big" café' and one["level"] == "file" and one["notes"] == [note("scopecontent", "s")]
    assert one["dates"] == [{"jsonmodel_type": "date", "begin": "1999", "date_type": "single", "label": "creation"}]
    assert one["extents"] == [{**extent("1"), "container_summary": "a box"}, extent("2.50")]
    assert [i.get("digital_object") for i in one["instances"]] == [{"ref": "/repositories/12/digital_objects/2"}, None]
    assert found[HOME + "2"]["parent"] == {"ref": HOME + "1"} and found[HOME + "2"]["extents"] == []


def test_written_sheets_and_drift(spark, folder):
    rows = {r.sheet_row: r for r in ep.write_edit_sheet(spark, folder).collect()}
    assert (rows[0].title, rows[0].extent_number_2, rows[0].encoding, rows[1].title) == ("The 'big' café", "2.50", "ISO-8859-1", "")
    drift = {r.uri: (r.status, r.changed_keys) for r in ep.round_trip_drift(spark, folder).collect()}
    assert drift == {HOME + "1": ("updated", ["dates", "extents", "title"]), HOME + "2": ("unchanged", [])}
