"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words, each document an expected number of copies.  Whole expected copies are
taken for certain.  The rest of a source's target is drawn: documents are ranked by their random odds divided by their
inclusion odds, and taken in that order until the words are used up, so the sample's size is fixed though
documents have unequal chances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondspark.llm.numbering import running_total
from fondspark.llm.staging import staged

#: Words: longest runs without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 2.0


def fill_to_caps(df: DataFrame, group: list[str], total: Column, weight: Column, cap: Column) -> DataFrame:
    """Share ``total`` over the rows of each group by weight; none gets more than its cap, the excess is shared again.

    Rows are ordered by the level at which their cap is reached.  The final level is the highest of "what is left
    when all rows before this one stand at their caps, over the weights from this one on".
    """
    order = Window.partitionBy(*group).orderBy("_reached", "_weight", "_cap")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    return (
        df.withColumns({"_weight": weight.cast("double"), "_cap": cap.cast("double"), "_total": total.cast("double")})
        .withColumn("_reached", F.col("_cap") / F.col("_weight"))
        .withColumn("_left", F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_level", F.max(F.col("_left") / F.sum("_weight").over(onward)).over(Window.partitionBy(*group)))
        .withColumn("target", F.least("_cap", F.col("_weight") * F.greatest("_level", F.lit(0.0))))
        .drop("_weight", "_cap", "_total", "_reached", "_left", "_level")
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """Targets of all sources from (source, source_size): one row a source, so the table is as small as their list."""
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    numbered = sizes.withColumn("_given", weight).withColumn("_all", F.sum("source_size").over(everything) * share)
    filled = fill_to_caps(numbered, [], F.col("_all"), F.col("_given"), F.col("source_size") * MOST_COPIES)
    return filled.drop("_given", "_all")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    Sources, ordered by code point with null last, weigh ``weights`` in turn and share ``share`` times all words; no
    source gets more than twice its words.  Within a source, documents of more words have a higher chance, by the
    logarithm of their size class.  Returns doc_id, text_hash, size, source_size, target, copies (0 to 2) and taken
    (words).  A null or wordless text has size 0 and is taken 0 or more times at no cost.  Reruns give the same mix;
    rows equal in id and text are alike, so any of them may be the one that is drawn.  Other columns are not read.
    """
    read = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = staged(read.withColumn("size_class", F.floor(F.log2(F.col("size") + 1)).cast("int")), "mix-sizes")

    classes = sized.groupBy("source", "size_class").agg(F.sum("size").alias("class_size"))
    sources = classes.groupBy("source").agg(F.sum("class_size").alias("source_size"))
    targets = source_targets(sources, weights, share).withColumnRenamed("target", "source_target")
    by_class = classes.join(targets, classes.source.eqNullSafe(targets.source)).drop(targets.source)
    wanted = fill_to_caps(
        by_class,
        ["source"],
        F.col("source_target"),
        F.greatest(F.col("class_size") * (F.col("size_class") + 1), F.lit(1e-9)),
        F.col("class_size") * MOST_COPIES,
    ).withColumn("expected", F.when(F.col("class_size") > 0, F.col("target") / F.col("class_size")).otherwise(1.0))
    wanted = staged(
        wanted.withColumn("certain", F.floor(F.col("expected") + 1e-9).cast("int"))
        .withColumn("chance", F.greatest(F.col("expected") - F.col("certain"), F.lit(0.0)))
        .withColumn(
            "to_draw",
            F.col("source_target") - F.sum(F.col("certain") * F.col("class_size")).over(Window.partitionBy("source")),
        )
        .drop("target", "class_size", "expected"),
        "mix-classes",
    ).withColumnRenamed("source", "_source").withColumnRenamed("size_class", "_class")

    same = sized.source.eqNullSafe(wanted._source) & (sized.size_class == wanted._class)
    # Both odds are kept as logarithms; the logistic function then maps the ranking variable to 0..1.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 11) + 0.5) / F.lit(2.0**53)
    odds = F.log(uniform / (1 - uniform)) - F.log(F.col("chance") / (1 - F.col("chance")))
    ranked = (
        sized.join(wanted, same)
        .drop("_source", "_class", "size_class")
        .withColumn("order", F.when(F.col("chance") > 1e-9, 1 / (1 + F.exp(-odds))).otherwise(uniform))
        .withColumn("_drawn_size", F.when(F.col("chance") > 1e-9, F.col("size")).otherwise(0))
    )
    summed = running_total(ranked, ["source"], "order", ["doc_id", "text_hash"], "_drawn_size", "drawn")
    # The document that crosses the target is taken if that comes nearer to it.
    drawn = (F.col("chance") > 1e-9) & (F.col("drawn") - F.col("_drawn_size") / 2 <= F.col("to_draw"))
    return (
        summed.withColumn("copies", F.col("certain") + drawn.cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(
            "doc_id", "text_hash", "size", "source_size", F.col("source_target").alias("target"), "copies", "taken"
        )
    )
