"""Edit sheets as CSV files: a header-bound reader and a lossless writer.

The reader binds cells by header name (column order is free and extra columns
are ignored), keeps every cell as text, numbers rows from 0 within each file
and marks rows with the wrong number of cells as malformed instead of failing.
The default encoding is ISO-8859-1, the encoding edit sheets have always been
read with; UTF-8 text read that way shows up as mojibake ('cafÃ©').

The writer keeps whitespace, quotes cells that need it, and switches to UTF-8
(recording the choice next to the file) when a cell cannot be written in the
requested encoding, so that nothing is silently replaced.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from fondspark import SHEET_COLUMNS
from fondspark.session import new_output_dir, read_text_file, write_text_file

DEFAULT_ENCODING = "ISO-8859-1"
ENCODING_SIDECAR = "_ENCODING"
_CORRUPT = "_corrupt_record"

# Characters each supported single-byte encoding can hold (as a regex class of
# what it cannot).  UTF-8 holds everything.
_UNREPRESENTABLE = {"ISO-8859-1": "[^\\x{0000}-\\x{00FF}]", "US-ASCII": "[^\\x{0000}-\\x{007F}]"}


class MissingHeaderError(ValueError):
    """A sheet file lacks one of the columns the import needs."""


def _normalise_encoding(encoding: str) -> str:
    e = encoding.upper().replace("_", "-")
    return {"LATIN1": "ISO-8859-1", "LATIN-1": "ISO-8859-1", "UTF8": "UTF-8"}.get(e, e)


def _csv_reader(spark: SparkSession, encoding: str):
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def file_headers(spark: SparkSession, paths: list[str], encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """The header line of each CSV file, found in one distributed pass."""
    lines = (
        spark.read.option("recursiveFileLookup", "true").text([_exact(path) for path in paths])
        .select(F.input_file_name().alias("file"), F.col("value"), F.monotonically_increasing_id().alias("_mid"))
    )
    return lines.groupBy("file").agg(F.min_by("value", "_mid").alias("header"))


def _malformed(cells) -> "F.Column":
    """True for a row Spark could not split into the header's cells.

    The test also reads the cells (it can never be true through them), because
    Spark rejects queries that read only the corrupt-record column of a CSV scan.
    """
    width = F.length(F.concat_ws("", *[F.col(f"`{c}`") for c in cells]))
    return F.col(_CORRUPT).isNotNull() | (width < 0)


def _split_header(header: str) -> list[str]:
    import csv

    return next(csv.reader([header]))


def _exact(path: str) -> str:
    """The path as a pattern that matches only itself, also if it holds brackets or stars."""
    return re.sub(r"([\\[\]{}*?])", r"\\\1", path)


def decoded_name(file_col):
    """A file URI with its escapes undone, so that names with spaces read as they are."""
    return F.url_decode(F.replace(file_col, F.lit("+"), F.lit("%2B")))


def relative_to(file_col, root: str):
    """A file URI as a path relative to ``root`` (unchanged when outside it)."""
    import re

    tail = root.rstrip("/")
    tail = tail.split(":", 1)[1] if tail.startswith("file:") else tail
    tail = "/" + tail.lstrip("/")
    file_col = decoded_name(file_col)
    rel = F.regexp_extract(file_col, r"^(?:file:)?/*" + re.escape(tail.lstrip("/")) + r"/(.*)$", 1)
    return F.when(rel != "", rel).otherwise(file_col)


def read_edit_sheet(
    spark: SparkSession,
    paths: list[str] | str,
    encoding: str = DEFAULT_ENCODING,
    required: tuple[str, ...] = SHEET_COLUMNS,
    source_root: str | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Read edit-sheet CSV files into ``source_file, row_no, malformed`` plus the 26 cells.

    Files are grouped by their header line; each group is read with a schema
    built from that header, so cells bind by name.  A file whose header lacks
    a required column fails the job before any row is read.  With
    ``source_root`` each ``source_file`` is the file's path below that folder.
    Paths may be files or folders (read recursively).

    The parsed, numbered rows are written once to ``stage_dir`` (a fresh
    folder under the work folder by default) and returned as a scan of that
    copy: CSV parsing and row numbering then run once however the rows are
    used, and the plan handed on is a plain parquet scan.
    """
    encoding = _normalise_encoding(encoding)
    paths = [paths] if isinstance(paths, str) else list(paths)
    groups = file_headers(spark, paths, encoding).groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    parts: list[DataFrame] = []
    for g in groups:
        names = _split_header(g["header"] or "")
        missing = [c for c in required if c not in names]
        if missing:
            raise MissingHeaderError(f"sheet header lacks {missing} in {sorted(g['files'])[:3]}")
        seen: dict[str, int] = {}
        fields = []
        for n in names:
            k = seen.get(n, 0)
            seen[n] = k + 1
            fields.append(StructField(n if k == 0 else f"{n}__dup{k}", StringType(), True))
        schema = StructType(fields + [StructField(_CORRUPT, StringType(), True)])
        df = _csv_reader(spark, encoding).schema(schema).csv([_exact(unquote(f)) for f in g["files"]])
        name = decoded_name(F.input_file_name()) if source_root is None else relative_to(F.input_file_name(), source_root)
        parts.append(
            df.select(
                name.alias("source_file"),
                F.monotonically_increasing_id().alias("_mid"),
                _malformed(SHEET_COLUMNS).alias("malformed"),
                *[F.col(f"`{c}`").alias(c) for c in SHEET_COLUMNS],
            )
        )
    if not parts:
        schema = StructType(
            [StructField("source_file", StringType()), StructField("row_no", LongType()), StructField("malformed", BooleanType())]
            + [StructField(c, StringType()) for c in SHEET_COLUMNS]
        )
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("source_file").orderBy("_mid")
    out = out.withColumn("row_no", (F.row_number().over(w) - 1).cast("bigint"))
    cells = [
        F.when(F.col("malformed"), F.lit(None).cast("string")).otherwise(F.coalesce(F.col(c), F.lit(""))).alias(c)
        for c in SHEET_COLUMNS
    ]
    staged = stage_dir or new_output_dir(spark, "sheet-rows")
    out.select("source_file", "row_no", "malformed", *cells).write.mode("overwrite").parquet(staged)
    return spark.read.parquet(staged)


def unrepresentable(df: DataFrame, columns: list[str], encoding: str) -> bool:
    """Whether some cell holds a character the encoding cannot write (one distributed check)."""
    pattern = _UNREPRESENTABLE.get(encoding)
    if pattern is None or not columns:
        return False
    hit = F.max(F.greatest(*[F.coalesce(F.col(c).rlike(pattern), F.lit(False)).cast("int") for c in columns]))
    return bool(df.agg(hit).first()[0] or 0)


def write_edit_sheet(
    df: DataFrame,
    path: str,
    encoding: str = DEFAULT_ENCODING,
    columns: tuple[str, ...] = SHEET_COLUMNS,
    order_by: str | None = None,
    range_partitioned: bool = False,
    partition_by: str | None = None,
    one_file: bool = False,
) -> str:
    """Write sheet rows as CSV with a header; returns the encoding used.

    With ``one_file`` the folder holds a single CSV file, for people to open; one task then writes all rows, sorted.

    Output is a folder of CSV parts in row order (when ``order_by`` is given),
    written by many tasks.  With ``range_partitioned`` the rows are already
    range-partitioned by ``order_by`` (partition i before partition i+1), so
    only a sort within each part is needed.  With ``partition_by`` each value
    of that column gets its own sub-folder of parts, still in row order.  The
    encoding actually used is recorded in ``_ENCODING`` next to the parts.
    """
    encoding = _normalise_encoding(encoding)
    cols = list(columns)
    used = "UTF-8" if unrepresentable(df, cols, encoding) else encoding
    keep = cols + ([partition_by] if partition_by else [])
    order = ([partition_by] if partition_by else []) + ([order_by] if order_by else [])
    out = df.select(*keep)
    if order:
        if one_file:
            ordered = df.repartition(1).sortWithinPartitions(*order)
        else:
            ordered = df.sortWithinPartitions(*order) if range_partitioned else df.orderBy(*order)
        out = ordered.select(*keep)
    writer = out.write.partitionBy(partition_by) if partition_by else out.write
    (
        writer.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("encoding", used)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\n")
        .csv(path)
    )
    write_text_file(df.sparkSession, f"{path.rstrip('/')}/{ENCODING_SIDECAR}", used)
    return used


def sheet_encoding(spark: SparkSession, path: str, default: str = DEFAULT_ENCODING) -> str:
    """The encoding recorded next to a written sheet, or ``default``."""
    text = read_text_file(spark, f"{path.rstrip('/')}/{ENCODING_SIDECAR}")
    return text.strip() if text else default


def sheet_files(spark: SparkSession, path: str) -> list[str]:
    """The CSV part files of a written sheet folder."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.getPath().getName().endswith(".csv"))
