"""Logged answers of an earlier submission: classes, final outcomes, replays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondspark.functions import jsonv

SUCCESS_CLASSES = ("updated", "created")


def distinct_responses(write_response: DataFrame) -> DataFrame:
    """One row per (source_file, row_no, attempt); repeated log rows are copies."""
    return write_response.dropDuplicates(["source_file", "row_no", "attempt"])


def response_class(body) -> F.Column:
    m = jsonv.as_object(jsonv.parse(body))
    first_db = jsonv.as_string(F.try_variant_get(jsonv.parse(body), "$.error.db_error[0]", "variant"))
    db_list = jsonv.is_array(F.try_variant_get(jsonv.parse(body), "$.error.db_error", "variant"))
    err = jsonv.string_field(m, "error")
    status = jsonv.string_field(m, "status")
    return (
        F.when(m.isNull(), F.lit("error"))
        .when(db_list & F.coalesce(first_db.contains("Deadlock found"), F.lit(False)), F.lit("deadlock"))
        .when(F.coalesce(err.contains("modified since you fetched it"), F.lit(False)), F.lit("stale"))
        .when(F.coalesce(status == "Updated", F.lit(False)), F.lit("updated"))
        .when(F.coalesce(status == "Created", F.lit(False)), F.lit("created"))
        .otherwise(F.lit("error"))
    )


def classify_responses(write_response: DataFrame) -> DataFrame:
    r = distinct_responses(write_response)
    return r.select("source_file", "row_no", "attempt", "uri", "received_at", response_class(F.col("body")).alias("class"))


def edit_outcomes(edit_row: DataFrame, write_response: DataFrame) -> DataFrame:
    """Each edit row's final class: highest attempt, ties broken by latest received_at.

    Repeated log rows are copies, so the aggregate reads the log as it is
    (max_by and a distinct count are unaffected by copies) and skips a
    de-duplicating shuffle.
    """
    classed = write_response.select("source_file", "row_no", "attempt", "received_at", response_class(F.col("body")).alias("class"))
    final = classed.groupBy("source_file", "row_no").agg(
        F.max_by(F.col("class"), F.struct("attempt", "received_at")).alias("status"),
        F.countDistinct("attempt").cast("int").alias("attempts"),
    )
    rows = edit_row.select("source_file", "row_no", F.col("archival_object_uri").alias("uri"))
    j = rows.join(final, ["source_file", "row_no"], "left")
    return j.select(
        "source_file", "row_no", "uri", F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        F.coalesce("status", F.lit("no_response")).alias("status"),
    )


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("source_file", "status").agg(F.count(F.lit(1)).alias("n"))


def deadlocked_only(updates: DataFrame, write_response: DataFrame) -> DataFrame:
    """Update rows with at least one deadlock answer and no success answer."""
    classed = write_response.select("source_file", "row_no", response_class(F.col("body")).alias("class"))
    per_row = classed.groupBy("source_file", "row_no").agg(
        F.max((F.col("class") == "deadlock").cast("int")).alias("_dl"),
        F.max(F.col("class").isin(*SUCCESS_CLASSES).cast("int")).alias("_ok"),
    ).where((F.col("_dl") == 1) & (F.col("_ok") == 0))
    return updates.join(per_row.select("source_file", "row_no"), ["source_file", "row_no"], "left_semi")


def reject_stale(updates: DataFrame, record_json: DataFrame, read_time: str = "2024-07-01 00:00:00") -> DataFrame:
    """Rows whose record has a newer version than the one read at ``read_time`` (UTC)."""
    rt = F.to_timestamp(F.lit(f"{read_time}+00:00"))
    versions = record_json.groupBy("uri").agg(
        F.max(F.when(F.col("system_mtime") <= rt, F.col("lock_version"))).alias("read_version"),
        F.max("lock_version").alias("current_version"),
    ).where(F.col("read_version").isNotNull())
    j = updates.join(versions, updates["archival_object_uri"] == versions["uri"])
    return j.select(
        "source_file", "row_no", F.col("archival_object_uri").alias("uri"), "read_version", "current_version",
        (F.col("read_version") != F.col("current_version")).alias("stale"),
    )
