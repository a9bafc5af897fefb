"""Sheet files taken in whole: headers, malformed rows, restarts, and the stream that applies them."""

from __future__ import annotations

import csv
import io
import json
import os

from fondspark import SHEET_COLUMNS
from fondspark.schemas import TABLE_SCHEMAS
from fondspark.session import new_output_dir
from fondspark.sources.sheetfiles import FILE_SCHEMA, csv_rows, malformed_rows, parse_sheets, refused_files, sheet_rows, start_intake
from fondspark.sources.sheets import read_edit_sheet
from fondspark.streaming.sheets import start_sheet_stream, stream_outcomes, stream_snapshot
from tests.test_changes import records


def sheet(*rows, header=SHEET_COLUMNS, end="\n") -> bytes:
    """A CSV file; rows are dicts of cells, or lists taken as they are."""
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(header)
    writer.writerows([row.get(c, "") for c in header] if isinstance(row, dict) else row for row in rows)
    return out.getvalue().encode()


FILES = {
    "a update [1].csv": sheet({"title": 'He said "so", twice'}, ["short", "row"], {"title": "two\r\nlines"}, {"title": " café "}, end="\r\n"),
    "b_update.csv": sheet({"title": "last"}, header=[*reversed(SHEET_COLUMNS), "remark", "remark"]) + b"\n\r\n",
    "c_update.csv": sheet({"title": "x"}, header=SHEET_COLUMNS[1:]),
    "d_update.csv": sheet({"title": "x"}, header=[*SHEET_COLUMNS, "title"]),
    "e_update.csv": sheet(),
    "f_update.csv": b"",
}


def test_cells_bind_by_each_header(spark):
    parsed = parse_sheets(spark.createDataFrame(list(FILES.items()), FILE_SCHEMA)).cache()
    found = {(r.source_file, r.row_no): (r.malformed, r.title) for r in sheet_rows(parsed).collect()}
    first = "a update [1].csv"
    assert found == {
        (first, 0): (False, 'He said "so", twice'), (first, 1): (True, None), (first, 2): (False, "two\r\nlines"),
        (first, 3): (False, " cafÃ© "), ("b_update.csv", 0): (False, "last"),
    }
    assert sheet_rows(parsed).where("not malformed and repository is null").count() == 0
    refused = {r.source_file: (r.missing, r.repeated) for r in refused_files(parsed).collect()}
    assert refused == {
        "c_update.csv": (["repository"], []), "d_update.csv": ([], ["title"]), "f_update.csv": (list(SHEET_COLUMNS), []),
    }
    assert [(r.row_no, r.cells) for r in malformed_rows(parsed).collect()] == [(1, ["short", "row"])]


def test_reader_takes_names_as_they_are(spark):
    base = new_output_dir(spark, "sheets").removeprefix("file:")
    os.makedirs(base)
    for name in ("update [1].csv", "update 1*.csv"):
        with open(f"{base}/{name}", "wb") as file:
            file.write(sheet({"title": name}, ["short"]))
    rows = read_edit_sheet(spark, [base], source_root=base).orderBy("source_file", "row_no").collect()
    assert [(r.source_file, r.malformed, r.title) for r in rows] == [
        ("update 1*.csv", False, "update 1*.csv"), ("update 1*.csv", True, None),
        ("update [1].csv", False, "update [1].csv"), ("update [1].csv", True, None)]
    assert read_edit_sheet(spark, f"{base}/update [1].csv").count() == 2


def test_a_return_alone_ends_no_line():
    assert list(csv_rows(b'a\rb,c\r\n\n"d\re\n",f')) == [["a\rb", "c"], ["d\re\n", "f"]]


def test_restarts_and_order_change_nothing(spark):
    out = new_output_dir(spark, "intake")
    for name, content in sorted(FILES.items(), reverse=True):
        spark.createDataFrame([(name, content)], FILE_SCHEMA).write.mode("append").parquet(f"{out}/in")
        files = spark.readStream.schema(FILE_SCHEMA).parquet(f"{out}/in")
        start_intake(files, out, f"{out}/checkpoint").awaitTermination()
    rows = spark.read.parquet(f"{out}/rows").drop("batch")
    whole = sheet_rows(parse_sheets(spark.createDataFrame(list(FILES.items()), FILE_SCHEMA)))
    assert sorted(map(str, rows.collect())) == sorted(map(str, whole.collect()))
    assert spark.read.parquet(f"{out}/refused").count() == 3


def test_malformed_rows_never_reach_a_record(spark):
    base = new_output_dir(spark, "stream").removeprefix("file:")
    os.makedirs(f"{base}/in")
    with open(f"{base}/in/x update [2].csv", "wb") as file:
        file.write(sheet(["", "", "a", "short row"], {"archival_object_uri": "a", "title": "new"}))
    records(spark, ("a", 1, '{"title":"old"}'), ("b", 1, "{}")).write.parquet(f"{base}/records")
    objects = spark.createDataFrame([], TABLE_SCHEMAS["digital_object"])
    start_sheet_stream(spark, f"{base}/in", f"{base}/records", objects, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert [(r.source_file, r.row_no, r.status) for r in stream_outcomes(spark, f"{base}/out").collect()] == [("x update [2].csv", 1, "updated")]
    stored = {r.uri: json.loads(r.json) for r in stream_snapshot(spark, f"{base}/out", f"{base}/records").collect()}
    assert stored == {"a": {"title": "new"}, "b": {}}


def test_waiting_files_share_runs_and_apply_as_they_arrived(spark):
    base = new_output_dir(spark, "stream").removeprefix("file:")
    os.makedirs(f"{base}/in")
    for second, name in enumerate(["b", "c", "d", "a"]):  # the last to arrive comes first by name
        path = f"{base}/in/{name} update.csv"
        with open(path, "wb") as file:
            file.write(sheet({"archival_object_uri": "r", "title": name}))
        os.utime(path, (1_700_000_000 + second,) * 2)
    records(spark, ("r", 1, '{"title":"old"}')).write.parquet(f"{base}/records")
    objects = spark.createDataFrame([], TABLE_SCHEMAS["digital_object"])
    start_sheet_stream(spark, f"{base}/in", f"{base}/records", objects, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert sorted(r.status for r in stream_outcomes(spark, f"{base}/out").collect()) == ["updated"] * 4
    stored = stream_snapshot(spark, f"{base}/out", f"{base}/records").first()
    assert (json.loads(stored.json), stored.lock_version) == ({"title": "a"}, 3)
    assert sorted(os.listdir(f"{base}/out/snapshots")) == ["stream-00000000", "stream-00000000-000001"]
