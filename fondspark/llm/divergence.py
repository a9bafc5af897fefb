"""Audits how far the sources of a language differ in their use of words.

The terms that a language keeps are put in an order in which terms with the same counts stand together.  Each source's
counts down that list are then a few long runs.  To compare two sources, their run boundaries are intersected; within a
shared run both shares are constant, so one value times its length stands for all its terms.

Lists are cut into segments, so a vocabulary of any size is compared by many tasks.  All arithmetic is on integers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondspark.llm.staging import staged
from fondspark.operators.common import global_rank

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCALE = 1_000_000_000  # shares are whole numbers of billionths, plus one
FEWEST_DOCUMENTS = 10
TOP_TERMS = 10
SEGMENT = 8192  # terms of one segment
HELD_TERMS = 200_000  # terms a task counts before it hands them on


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up for many documents at a time."""
    uses: dict[tuple[str, str], Counter] = {}
    documents: dict[tuple[str, str], Counter] = {}

    def counted() -> pa.RecordBatch:
        rows = [(lang, source, term, n, documents[lang, source][term]) for (lang, source), terms in uses.items() for term, n in terms.items()]
        names = ["lang", "source", "term", "uses", "documents"]
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 5
        uses.clear()
        documents.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = Counter(TERM.findall(text.lower()))  # lower() of bytes changes A to Z only
            uses.setdefault((lang, source), Counter()).update(terms)
            documents.setdefault((lang, source), Counter()).update(terms.keys())
        if sum(map(len, uses.values())) > HELD_TERMS:
            yield counted()
    yield counted()


def shares(uses: np.ndarray, total: int, kept: int) -> np.ndarray:
    """``1 + floor(SCALE * (uses + 2) / (total + 2 * kept))``, by long division so that no product overflows."""
    whole, rest = np.divmod(uses + 2, total + 2 * kept)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total + 2 * kept)
        whole = whole * 1000 + digit
    return whole + 1


def run_lengths(places: np.ndarray, uses: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and values of the runs of a column that is 0 but for ``uses`` at ascending ``places``."""
    column = np.zeros(length, dtype=np.int64)
    column[places] = uses
    starts = np.flatnonzero(np.diff(column, prepend=-1))
    return starts, column[starts]


def compare_columns(cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """What one segment of terms adds to the difference of each pair of a language's sources."""
    names, columns = [], []
    found = {name: part.sort_values("place") for name, part in cells.groupby("source")}
    none = cells.iloc[:0]
    for row in sources.itertuples():
        part = found.get(row.source, none)
        starts, uses = run_lengths((part["place"] - row.first).to_numpy(), part["uses"].to_numpy(), row.length)
        names.append(row.source)
        columns.append((starts, shares(uses, row.total, row.kept) if row.length else uses))
    rows = []
    length = int(sources["length"].iloc[0])
    for i, (starts, p) in enumerate(columns):
        for j in range(i + 1, len(columns)):
            others, q = columns[j]
            bounds = np.union1d(starts, others)
            left = p[np.searchsorted(starts, bounds, side="right") - 1]
            right = q[np.searchsorted(others, bounds, side="right") - 1]
            value = int(np.sum((left - right) ** 2 // (left + right) * np.diff(bounds, append=length)))
            rows += [(names[i], names[j], value), (names[j], names[i], value)]
    found = pd.DataFrame(rows, columns=["source", "item", "value"])
    found.insert(0, "lang", sources["lang"].iloc[0])
    return found


def share(uses: str, total: str) -> Column:
    """The share of a term as :func:`shares` has it, as a column."""
    return F.expr(f"1 + ({SCALE} * cast({uses} + 2 as decimal(28, 0))) div cast({total} + 2 * kept as decimal(28, 0))")


def source_divergence(documents: DataFrame) -> DataFrame:
    """How the sources of each language differ, and the terms that each source uses more than its language does.

    ``documents`` has text, lang and source; nulls count as empty.  A language keeps the terms of at least 10 of its
    documents.  Rows of part ``pair`` compare a source with each other one of its language; rows of part ``term`` give
    its ten most overused terms.  A source without terms is compared too; a language that keeps no term has pairs of
    value 0.  An empty table gives no rows.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count_terms, "lang string, source string, term binary, uses long, documents long"
    )
    # One exchange by term serves both groupings.
    sums = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("n"))
    terms = sums.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "uses"))).alias("cells"), F.sum("n").alias("n"))
    terms = terms.where(F.col("n") >= FEWEST_DOCUMENTS).select("lang", F.col("term").cast("string").alias("term"), "cells")
    alike = global_rank(terms, [F.col("lang"), F.col("cells"), F.col("term")], "place")
    alike = alike.withColumn("segment", F.floor(F.col("place") / SEGMENT))
    cells = alike.select("lang", "segment", "place", "term", F.aggregate("cells", F.lit(0).cast("long"), lambda n, c: n + c["uses"]).alias("all_uses"), F.inline("cells"))
    cells = staged(cells, "term-counts")

    segments = alike.groupBy("lang", "segment").agg(F.min("place").alias("first"), F.count("*").alias("length"))
    kept = segments.groupBy("lang").agg(F.sum("length").alias("kept"))
    totals = cells.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
    sources = staged(sources.fillna(0, ["total", "kept"]), "sources")
    lists = sources.join(segments, "lang", "left").fillna(0, ["segment", "first", "length"])

    partial = cells.select("lang", "segment", "source", "place", "uses").groupBy("lang", "segment").cogroup(
        lists.groupBy("lang", "segment")
    ).applyInPandas(compare_columns, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    whole = sources.groupBy("lang").agg(F.sum("total").alias("all_total"))
    used = cells.join(sources, ["lang", "source"]).join(whole, "lang")
    used = used.withColumn("p", share("uses", "total")).withColumn("q", share("all_uses", "all_total")).where("p > q")
    used = used.select("lang", "source", F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(used, "term").where(F.col("rank") <= TOP_TERMS))
