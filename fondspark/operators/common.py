"""Small planning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondspark.session import work_dir


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows over all task slots before CPU-heavy per-row work.

    Adaptive execution sizes partitions by bytes, which puts a small but
    expensive input (documents being merged) into one task.  The count is at
    least twice the task slots, and follows ``spark.sql.shuffle.partitions``, which
    is set to the size of the data.
    """
    spark = df.sparkSession
    n = max(2, spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)


#: Rows of one key from which a lookup deals them over several tasks, and over how many.
HOT_KEY_ROWS = 10_000
SALTS = 64


def lookup(rows: DataFrame, table: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Left join of ``rows`` to a table with unique keys, in which no task gets all rows of a hot key.

    Rows of a key named by more than ``hot_rows`` rows are dealt over ``SALTS`` copies of that key's entry.  There are
    few such keys, at most one for every ``hot_rows`` rows.
    """
    hot = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > hot_rows).select(key, F.lit(True).alias("_hot"))
    # Spark sends the short list of hot keys to all tasks, so this join moves no rows.
    deal = F.when(F.col("_hot"), (F.monotonically_increasing_id() % SALTS).cast("int")).otherwise(F.lit(0)).alias("_salt")
    dealt = rows.join(hot, key, "left").select(*rows.columns, deal)
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    entries = table.join(hot, key, "left").select(*table.columns, F.explode(copies).alias("_salt"))
    return dealt.join(entries, [key, "_salt"], "left").drop("_salt")


def distinct_concat(value: Column, sep: str = "; ") -> Column:
    """Aggregate: distinct non-NULL values sorted by code point and joined; NULL when none."""
    values = F.array_sort(F.collect_set(value))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def ordered_concat(order: Column, value: Column, sep: str) -> Column:
    """Aggregate: non-NULL values in ascending ``order``, duplicates kept; NULL when none."""
    items = F.array_sort(F.collect_list(F.when(value.isNotNull(), F.struct(order.alias("k"), value.alias("v")))))
    return F.when(F.size(items) > 0, F.array_join(F.transform(items, lambda x: x["v"]), sep))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows from 0 in a total order, without moving all rows to one task.

    Rows are range-partitioned and sorted by ``order`` (which must be total), the
    sorted result is checkpointed so both passes see the same partitions, and each
    partition's offset comes from a count per partition: a table with one row
    per partition, small by construction.
    """
    work_dir(df.sparkSession)
    sorted_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    ranked = sorted_df.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")).drop(
        "_pid", "_mid", "_offset", "_first"
    )
