"""Record documents: the raw export, the current snapshot and its summary.

The raw export may hold a URI several times (exact copies, or older lock
versions).  The current snapshot keeps, per URI, the row with the highest
``lock_version``; the reduction is a ``max_by`` aggregate, which combines map
side before the shuffle.  Document text is copied unchanged: untouched records
stay byte-identical through every job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondspark.functions import jsonv
from fondspark.session import read_text_file, write_text_file

SNAPSHOT_COLUMNS = ("uri", "lock_version", "system_mtime", "json", "valid")
CURRENT_POINTER = "_CURRENT"


def is_json_object(text):
    return F.coalesce(jsonv.is_object(jsonv.parse(text)), F.lit(False))


def latest_per_uri(records: DataFrame) -> DataFrame:
    """One row per uri: the row with the highest lock_version."""
    best = F.max_by(F.struct("lock_version", "system_mtime", "json"), "lock_version").alias("_r")
    return records.groupBy("uri").agg(best).select("uri", "_r.lock_version", "_r.system_mtime", "_r.json")


def refresh_record_snapshot(records: DataFrame) -> DataFrame:
    """The current snapshot with a ``valid`` flag for documents that parse as objects."""
    return latest_per_uri(records).withColumn("valid", is_json_object(F.col("json")))


def merge_into_snapshot(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming rows into a stored snapshot by uri, keeping the higher lock_version."""
    cols = ["uri", "lock_version", "system_mtime", "json"]
    return refresh_record_snapshot(stored.select(*cols).unionByName(incoming.select(*cols)))


def sync_changes(snapshot: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Bring a snapshot up to date with later documents, and say what became of each record.

    A document that arrived wins by a higher lock_version; at equal versions the snapshot's row stays.  Adds
    ``before_version`` (NULL for new records) and ``change``: 'new', 'changed' or 'kept'.
    """
    old = snapshot.select("uri", F.struct("lock_version", "system_mtime", "json").alias("_old"))
    new = latest_per_uri(arrivals).select("uri", F.struct("lock_version", "system_mtime", "json").alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "new")
        .when(F.col("_new.lock_version") > F.col("_old.lock_version"), "changed")
        .otherwise("kept")
    )
    won = old.join(new, "uri", "full").withColumn("change", change)
    won = won.withColumn("_row", F.when(F.col("change") == "kept", F.col("_old")).otherwise(F.col("_new")))
    return won.select(
        "uri", F.col("_old.lock_version").alias("before_version"), "_row.lock_version", "_row.system_mtime", "_row.json",
        is_json_object(F.col("_row.json")).alias("valid"), "change",
    )


def store_snapshot(spark: SparkSession, folder: str, snapshot: DataFrame) -> DataFrame:
    """Write a snapshot beside earlier ones, then make it the current one of ``folder``.

    A run that fails while writing leaves the earlier snapshot current.
    """
    path = f"{folder}/snapshot-{uuid.uuid4().hex[:12]}"
    snapshot.write.parquet(path)
    write_text_file(spark, f"{folder}/{CURRENT_POINTER}", path)
    return spark.read.parquet(path)


def has_snapshot(spark: SparkSession, folder: str) -> bool:
    """Whether :func:`store_snapshot` has left a snapshot in ``folder``."""
    return read_text_file(spark, f"{folder}/{CURRENT_POINTER}") is not None


def stored_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot that the last :func:`store_snapshot` left in ``folder``."""
    path = read_text_file(spark, f"{folder}/{CURRENT_POINTER}")
    if path is None:
        raise FileNotFoundError(f"no snapshot is stored in {folder}")
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


def read_records(snapshot: DataFrame) -> DataFrame:
    """A typed summary of each current document; NULLs for unreadable documents."""
    m = jsonv.as_object(jsonv.parse(F.col("json")))

    def n(key: str):
        return F.size(jsonv.as_array(m.getItem(key))).cast("int")

    def length_or_null(key: str):
        items = jsonv.as_array(m.getItem(key))
        return F.when(items.isNotNull(), F.size(items)).cast("int")

    instances = jsonv.as_array(m.getItem("instances"))
    n_refs = F.size(F.filter(instances, lambda i: jsonv.is_string(F.try_variant_get(i, "$.digital_object.ref", "variant"))))
    valid = m.isNotNull()
    return snapshot.select(
        "uri",
        "lock_version",
        valid.alias("valid"),
        F.when(valid, jsonv.string_field(m, "title")).alias("title"),
        F.when(valid, jsonv.string_field(m, "component_id")).alias("component_id"),
        F.when(valid, jsonv.string_field(m, "level")).alias("level"),
        F.when(valid, length_or_null("extents")).alias("n_extents"),
        F.when(valid, length_or_null("dates")).alias("n_dates"),
        F.when(valid, length_or_null("notes")).alias("n_notes"),
        F.when(valid, length_or_null("instances")).alias("n_instances"),
        F.when(valid & instances.isNotNull(), n_refs).cast("int").alias("n_do_refs"),
    )
