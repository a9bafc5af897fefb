"""The edit-sheet export against its DuckDB statement, plus golden cases."""

from __future__ import annotations
from fondspark.plans.export import export_edit_sheet
from fondspark.sources.catalogue import Catalogue


def test_export_sheet_rows_are_dense(spark, tables_small):
    df = export_edit_sheet(Catalogue(spark, tables_small))
    rows = sorted(r[0] for r in df.select("sheet_row").collect())
    assert rows == list(range(len(rows)))


def test_all_collections_written_per_folder_in_order(spark, tables_mid, tmp_path):
    import csv
    import glob
    import os

    from fondspark.plans.export import export_collections, export_collections_to_csv

    sheets = export_collections(Catalogue(spark, tables_mid)).cache()
    expected = {}
    for r in sheets.select("collection_id", "sheet_row", "archival_object_uri").collect():
        expected.setdefault(r.collection_id, []).append((r.sheet_row, r.archival_object_uri))
    assert len(expected) > 1
    out = str(tmp_path / "sheets")
    export_collections_to_csv(sheets, out)
    folders = sorted(glob.glob(f"{out}/collection_id=*"))
    assert len(folders) == len(expected)
    for folder in folders:
        cid = int(os.path.basename(folder).split("=", 1)[1])
        uris = []
        for part in sorted(glob.glob(f"{folder}/part-*.csv")):
            with open(part, newline="", encoding="utf-8") as fh:
                uris += [row["archival_object_uri"] for row in csv.DictReader(fh)]
        rows = sorted(expected[cid])
        assert [s for s, _ in rows] == list(range(len(rows)))
        assert uris == [u for _, u in rows]
