"""Running totals over groups of any size, in two levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fondspark.llm.staging import staged

#: Cells over which the rows of one group are spread by their order.
CELLS = 1024


def running_total(
    df: DataFrame, group: list[str], order: str, ties: list[str], value: str, name: str
) -> DataFrame:
    """Add the running total of ``value`` within each group, by ``order`` (0 to 1, spread evenly), then ``ties``.

    A group may hold most of the rows: they are cut into cells by their order, the cells' totals are added up first,
    and each cell then counts on from the total before it.
    """
    cut = df.withColumn("_cell", F.floor(F.least(F.col(order), F.lit(1 - 1e-12)) * CELLS).cast("int"))
    totals = cut.groupBy(*group, "_cell").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(totals.withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"), "cells")
    starts = starts.select(*[F.col(c).alias(f"_of_{c}") for c in (*group, "_cell")], "_start")
    same = cut["_cell"] == starts["_of__cell"]
    for c in group:
        same &= cut[c].eqNullSafe(starts[f"_of_{c}"])
    within = Window.partitionBy(*group, "_cell").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (
        cut.join(starts, same)
        .drop(*[f"_of_{c}" for c in (*group, "_cell")])
        .withColumn(name, F.col("_start") + F.sum(value).over(within))
        .drop("_cell", "_start")
    )
