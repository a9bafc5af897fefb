"""Process edit sheets continuously as files arrive in a folder.

Each micro-batch takes all files that wait, binds their cells by each file's own
header and runs the bulk update against the snapshot left by the previous batch.
So the number of runs follows from how often files are looked for, not from how
many there are.  Files apply in the order of their arrival: an update run takes
files by name, so files that arrived in another order are dealt to several runs.
Malformed rows and refused files never reach a record; they are set aside under
``quarantine`` and ``refused``.  The batch's run ids are derived from the
stream's batch id and every step of a run leaves a marker, so a batch replayed
after a restart skips work already committed and never applies an edit twice;
the snapshot a batch reads and the order of its files are recorded on its first
attempt and reused on replay.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fondspark.plans.update import run_bulk_update
from fondspark.session import path_exists, read_text_file, write_text_file
from fondspark.sources.sheetfiles import PARSED, malformed_rows, parse_sheets, refused_files, sheet_rows
from fondspark.sources.sheets import DEFAULT_ENCODING, decoded_name

BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
CURRENT_POINTER = "_CURRENT_SNAPSHOT"


def _run_id(batch_id: int) -> str:
    return f"stream-{batch_id:08d}"


def name_ordered_runs(names: list[str]) -> list[list[str]]:
    """Split names, given by arrival, where one comes before its predecessor by code point."""
    runs: list[list[str]] = []
    for name in names:
        if runs and runs[-1][-1] <= name:
            runs[-1].append(name)
        else:
            runs.append([name])
    return runs


def start_sheet_stream(spark: SparkSession, source_dir: str, initial_snapshot: str, digital_object: DataFrame,
                       out_root: str, checkpoint_dir: str, encoding: str = DEFAULT_ENCODING,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``source_dir``; ``initial_snapshot`` is a parquet record snapshot."""
    root = source_dir.rstrip("/")
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE)
    stream = reader.option("recursiveFileLookup", "true").load(root).select("path", "modificationTime", "content")

    def process(batch: DataFrame, batch_id: int) -> None:
        run_id = _run_id(batch_id)
        marker = f"{out_root}/runs/{run_id}/_INPUT_SNAPSHOT"
        source = read_text_file(spark, marker)
        if not source:
            source = read_text_file(spark, f"{out_root}/{CURRENT_POINTER}") or initial_snapshot
            write_text_file(spark, marker, source.strip())
        source = source.strip()
        name = F.regexp_extract(decoded_name(F.col("path")), r"^.*?" + _path_tail(root) + r"/(.*)$", 1)
        parsed_path = f"{out_root}/parsed/{run_id}"
        files = batch.withColumn("path", name)
        order = f"{out_root}/runs/{run_id}/_FILE_ORDER"
        if not path_exists(spark, order):
            # Names only; the files' contents stay with the tasks.
            arrived = files.select("modificationTime", "path").collect()
            write_text_file(spark, order, json.dumps(name_ordered_runs([row.path for row in sorted(arrived)])))
        runs = json.loads(read_text_file(spark, order))
        parse_sheets(files, encoding).write.mode("overwrite").parquet(parsed_path)
        parsed = spark.read.schema(PARSED).parquet(parsed_path)
        refused_files(parsed).write.mode("overwrite").parquet(f"{out_root}/refused/{run_id}")
        malformed_rows(parsed).write.mode("overwrite").parquet(f"{out_root}/quarantine/{run_id}")
        rows = sheet_rows(parsed).where("not malformed").drop("malformed")
        for place, names in enumerate(runs):
            mine = rows if len(runs) == 1 else rows.where(F.col("source_file").isin(names))
            records = spark.read.parquet(source).select("uri", "lock_version", "system_mtime", "json")
            own_id = f"{run_id}-{place:06d}" if place else run_id
            source = run_bulk_update(spark, mine, records, digital_object, out_root, own_id, updates=mine).snapshot
        write_text_file(spark, f"{out_root}/{CURRENT_POINTER}", source)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _path_tail(root: str) -> str:
    import re

    tail = root.split(":", 1)[-1] if root.startswith("file:") else root
    return re.escape(tail)


def stream_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    """All outcome rows written by the stream's batches."""
    if not path_exists(spark, f"{out_root}/runs"):
        schema = "source_file string, row_no bigint, uri string, status string, reason string"
        return spark.createDataFrame([], schema)
    return spark.read.option("recursiveFileLookup", "false").parquet(f"{out_root}/runs/stream-*/outcomes")


def stream_snapshot(spark: SparkSession, out_root: str, initial_snapshot: str) -> DataFrame:
    current = read_text_file(spark, f"{out_root}/{CURRENT_POINTER}")
    return spark.read.parquet(current.strip() if current else initial_snapshot)
