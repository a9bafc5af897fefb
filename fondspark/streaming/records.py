"""Keep the record snapshot current from a stream of exported documents.

Documents arrive as parquet files in any order, repeated or late.  Each
micro-batch is reduced to one row per URI (highest lock_version) and written
under its own batch id, so a batch replayed after a restart overwrites its own
output instead of adding to it.  The current snapshot is the highest
lock_version per URI over all written batches: a late arrival with a lower
version never wins, and a repeated row changes nothing.  Every
``COMPACT_EVERY`` batches the log is folded into one snapshot, so reading never
takes more than that many batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fondspark.schemas import TABLE_SCHEMAS
from fondspark.session import list_names
from fondspark.sources.records import latest_per_uri, refresh_record_snapshot

COMPACT_EVERY = 20


def start_record_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the upserting stream; with ``available_now`` it stops once caught up."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["record_json"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest_per_uri(batch).write.mode("overwrite").parquet(f"{table_dir}/changes/{batch_id:09d}")
        if batch_id % compact_every == compact_every - 1:
            # The folder is named for the last batch it holds; it counts once Spark has marked it as complete.
            upserted = latest_per_uri(stored_rows(batch.sparkSession, table_dir, batch_id))
            upserted.write.mode("overwrite").parquet(f"{table_dir}/compacted/{batch_id:09d}")

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_rows(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The last snapshot compacted (before batch ``before``), and the batches after it."""
    done = [name for name in list_names(spark, f"{table_dir}/compacted")
            if "_SUCCESS" in list_names(spark, f"{table_dir}/compacted/{name}") and (before is None or int(name) < before)]
    last = max(done, default="")
    paths = [f"{table_dir}/compacted/{last}"] if last else []
    paths += [f"{table_dir}/changes/{name}" for name in list_names(spark, f"{table_dir}/changes") if name > last]
    schema = TABLE_SCHEMAS["record_json"]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained snapshot: one row per uri at its highest lock_version, with ``valid``."""
    return refresh_record_snapshot(stored_rows(spark, table_dir))
