"""Takes in edit-sheet files whole, each bound by its own header, and sets aside what can't be used.

Every file is one row of a table or stream: a path and the file's bytes.  A file whose header lacks a sheet column, or
names one twice, is refused.  A row with too few or too many cells is malformed: it keeps its number and goes to
quarantine with the cells as found.  All other cells are bound by header name, as text.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fondspark import SHEET_COLUMNS
from fondspark.sources.sheets import DEFAULT_ENCODING

FILE_SCHEMA = "path string, content binary"
ROWS_AT_ONCE = 4096
LONE_RETURN = re.compile("\r(?!\n)")  # it ends no line
STAND_IN = "\udfff"  # for a lone return; no decoded text holds this character
LISTS = ("missing", "repeated", "found")
PARSED = ", ".join(
    ["source_file string", "row_no bigint", "malformed boolean"]
    + [f"{name} string" for name in SHEET_COLUMNS]
    + [f"{name} array<string>" for name in LISTS]
)


def csv_rows(content: bytes, encoding: str = DEFAULT_ENCODING) -> Iterator[list[str]]:
    """The rows of a CSV file, without empty lines; lines end in LF or CRLF."""
    csv.field_size_limit(sys.maxsize)
    text = LONE_RETURN.sub(STAND_IN, content.decode(encoding, errors="replace"))
    for row in csv.reader(io.StringIO(text, newline="\n")):
        if row:
            yield [cell.replace(STAND_IN, "\r") for cell in row]


def bound_rows(path: str, content: bytes, encoding: str) -> Iterator[tuple]:
    """A file's data rows as in ``PARSED``, or one row without a number that says which columns are at fault."""
    rows = csv_rows(content, encoding)
    header = next(rows, [])
    named = Counter(header)
    missing = [name for name in SHEET_COLUMNS if not named[name]]
    repeated = [name for name in SHEET_COLUMNS if named[name] > 1]
    none = [None] * len(SHEET_COLUMNS)
    if missing or repeated:
        yield path, None, None, *none, missing, repeated, None
        return
    places = [header.index(name) for name in SHEET_COLUMNS]
    for row_no, row in enumerate(rows):
        if len(row) == len(header):
            yield path, row_no, False, *[row[place] for place in places], None, None, None
        else:
            yield path, row_no, True, *none, None, None, row


def parse_sheets(files: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """All rows of some files (path, content), with refused files and malformed rows marked as in :func:`bound_rows`."""
    texts = pa.list_(pa.string())
    kinds = [pa.string(), pa.int64(), pa.bool_(), *[pa.string()] * len(SHEET_COLUMNS), *[texts] * len(LISTS)]
    names = ["source_file", "row_no", "malformed", *SHEET_COLUMNS, *LISTS]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(column.to_pylist() for column in batch.columns)):
                for rows in batched(bound_rows(path, content or b"", encoding), ROWS_AT_ONCE):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return files.select("path", "content").mapInArrow(parse, PARSED)


def sheet_rows(parsed: DataFrame) -> DataFrame:
    """The data rows of the files that weren't refused."""
    return parsed.where("row_no is not null").drop(*LISTS)


def refused_files(parsed: DataFrame) -> DataFrame:
    """Files that were refused, with the sheet columns that their header lacks or repeats."""
    return parsed.where("row_no is null").select("source_file", "missing", "repeated")


def malformed_rows(parsed: DataFrame) -> DataFrame:
    """Rows with too few or too many cells, and the cells found."""
    return parsed.where("malformed").select("source_file", "row_no", F.col("found").alias("cells"))


def start_intake(files: DataFrame, out_root: str, checkpoint_dir: str, encoding: str = DEFAULT_ENCODING,
                 available_now: bool = True) -> StreamingQuery:
    """Take in a stream of files into the tables ``rows``, ``refused`` and ``quarantine`` under ``out_root``.

    Each batch has its own folder in each table.  A batch that is run again after a stop writes the same folder, so no
    row is lost or there twice.
    """
    tables = {"rows": sheet_rows, "refused": refused_files, "quarantine": malformed_rows}

    def take_in(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_root}/parsed/batch={batch_id}"
        parse_sheets(batch, encoding).write.mode("overwrite").parquet(path)
        parsed = batch.sparkSession.read.schema(PARSED).parquet(path)
        for name, part in tables.items():
            part(parsed).write.mode("overwrite").parquet(f"{out_root}/{name}/batch={batch_id}")

    writer = files.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
