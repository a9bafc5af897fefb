"""Jobs compared with their DuckDB statements over the mid-size tables."""

from __future__ import annotations

import pytest

from fondspark import entrypoints as ep
from fondspark.oracles import load_sql

from helpers import assert_same, duck_rows, spark_rows

OPERATOR_SQL = [
    "build_uris", "normalise_title", "select_objects", "classify_notes", "decode_enums", "scope_children",
    "rollup_dates", "rollup_extents", "extent_slots", "rollup_scope_notes", "rollup_process_notes",
    "rollup_finding_aid_notes", "rollup_arrangement_notes", "rollup_access_notes", "sibling_order",
    "route_edits", "edit_gates", "lookup_records", "classify_responses", "edit_outcomes", "outcome_summary",
    "reject_stale", "duplicate_edit_targets", "validate_edit_sheet", "vocabulary_usage", "catalogue_integrity",
    "multivalued_profile", "minimum_description_gaps", "collection_summary", "restriction_index",
]


def test_snapshot_matches_sql(spark, tables_mid):
    df = ep.refresh_record_snapshot_job(spark, tables_mid)
    sql = load_sql("fondspark.sources", "refresh_record_snapshot")
    assert_same(spark_rows(df), duck_rows(tables_mid, sql, df.columns))


def test_all_collections_export_matches_sql(spark, tables_mid):
    df = ep.export_all_collections(spark, tables_mid)
    sql = load_sql("fondspark.plans", "export_all_collections")
    assert_same(spark_rows(df), duck_rows(tables_mid, sql, df.columns))
