"""Shards of near-equal bytes by a k-d tree over document metadata.

Starting from one cell with all documents, each cell is cut in two at the weighted median of its widest
dimension, until there is a cell for each shard.  The medians are found by Spark for all cells of a level at
once: sums over a coarse scale tell the step in which a cut falls, and only that step is looked at more closely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark.llm.numbering import running_total
from fondspark.llm.staging import staged

#: A key holds a dimension's value, then a hash of the text, then one of the row: 20 bits each.
PART_BITS, STEP_BITS = 20, 12
KEY_BITS = 3 * PART_BITS
#: A cut may miss its median by this share of a shard, if it then leaves equal texts together.
TOLERANCE = 0.01
ROW_OVERHEAD = 16


@dataclass
class Cell:
    """A part of the tree: the shards it will hold, and where it is to be cut."""

    first: int
    shards: int
    dimension: int = 0
    at: int = 0


def shard_by_tree(docs: DataFrame, dimensions: dict[str, Column], shards: int = 40) -> DataFrame:
    """Put all documents into ``shards`` shards of near-equal bytes.

    ``dimensions`` are numeric columns that follow from the text alone, so equal texts stay together unless they
    outweigh the tolerance.  A text's size is its UTF-8 bytes (null: none) plus 16 for its row.  Returns doc_id, size,
    text_crc32 (null for a null text), shard and slot, which counts a shard's documents from 0.  Repeated rows each
    get a slot.  An empty table gives no rows.  Other columns are not read.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD
    measured = staged(
        docs.select(
            F.col("doc_id").cast("long"),
            size.alias("size"),
            F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
            F.xxhash64("text").alias("text_hash"),
            *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"value{i}") for i, c in enumerate(dimensions.values())],
        ),
        "shard-sizes",
    )
    names = range(len(dimensions))
    span = measured.agg(
        F.sum("size").alias("all"), *[f(f"value{i}").alias(f"{f.__name__}{i}") for i in names for f in (F.min, F.max)]
    ).first()
    row_hash = F.xxhash64("doc_id", "text_hash")
    top = (1 << PART_BITS) - 1
    low = F.col("text_hash").bitwiseAND(top) * (1 << PART_BITS) + row_hash.bitwiseAND(top)
    keyed = measured.withColumn("order", (F.shiftrightunsigned(row_hash, 11) + 0.5) / F.lit(2.0**53))
    for i in names:
        least, most = span[f"min{i}"] or 0.0, span[f"max{i}"] or 0.0
        scaled = F.floor((F.col(f"value{i}") - least) / max(most - least, 1e-300) * top).cast("long")
        keyed = keyed.withColumn(f"key{i}", scaled * (1 << 2 * PART_BITS) + low)
    keyed = keyed.drop(*[f"value{i}" for i in names])

    placed, cuts = keyed.withColumn("shard", F.lit(0)), [Cell(0, shards)] if shards > 1 else []
    while cuts:
        placed = staged(placed, "shard-cells")
        _cut_at_medians(placed, cuts, len(dimensions), (span["all"] or 0) / shards)
        key = F.element_at(F.array(*[f"key{i}" for i in names]), _by_shard({c.first: c.dimension + 1 for c in cuts}))
        moved = F.when(key >= _by_shard({c.first: c.at for c in cuts}), _by_shard({c.first: c.shards // 2 for c in cuts}))
        placed = placed.withColumn("shard", F.col("shard") + F.coalesce(moved, F.lit(0)))
        halves = [Cell(c.first + x * (c.shards // 2), c.shards // 2 + x * (c.shards % 2)) for c in cuts for x in (0, 1)]
        cuts = [c for c in halves if c.shards > 1]
    placed = placed.withColumn("_one", F.lit(1))
    numbered = running_total(placed, ["shard"], "order", ["doc_id", "text_hash"], "_one", "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def _by_shard(values: dict[int, int]) -> Column:
    """A number for each cell, which is named by its first shard; null for others."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("shard"))


def _cut_at_medians(placed: DataFrame, cuts: list[Cell], dimensions: int, shard_bytes: float) -> None:
    """Set dimension and place of each cut; the driver only sees sums over the steps of a scale."""
    of = {c.first: c for c in cuts}
    keys = [f"key{i}" for i in range(dimensions)]
    spans = placed.groupBy("shard").agg(
        F.sum("size").alias("size"), *[(F.max(k) - F.min(k)).alias(f"{k}_span") for k in keys]
    )
    wanted, before = {}, {}
    for row in spans.collect():
        if cell := of.get(row["shard"]):
            cell.dimension = max(range(dimensions), key=lambda i: row[f"key{i}_span"])
            wanted[cell.first] = row["size"] * (cell.shards // 2) / cell.shards
            before[cell.first] = 0  # bytes below the step that holds the cut; the step starts at cell.at
    still, bits = set(wanted), KEY_BITS
    while still:
        bits -= STEP_BITS
        key = F.element_at(F.array(*keys), _by_shard({first: of[first].dimension + 1 for first in still}))
        beyond = key - _by_shard({first: of[first].at for first in still})
        steps = (
            placed.select("shard", "size", beyond.alias("beyond"), F.shiftright(beyond, bits).alias("step"))
            .where(F.col("step").between(0, (1 << STEP_BITS) - 1))
            .groupBy("shard", "step")
            .agg(F.sum("size").alias("size"), F.min("beyond").alias("least"), F.max("beyond").alias("most"))
        )
        found: dict[int, list] = {}
        for row in steps.collect():  # at most 2^STEP_BITS steps for each cell
            found.setdefault(row["shard"], []).append(row)
        for first, rows in found.items():
            cell = of[first]
            for row in sorted(rows, key=lambda x: x["step"]):
                if before[first] + row["size"] >= wanted[first]:
                    break
                before[first] += row["size"]
            if row["size"] <= TOLERANCE * shard_bytes or row["least"] == row["most"] or not bits:
                # Cut at the nearer edge of the step.
                above = 2 * (wanted[first] - before[first]) > row["size"]
                cell.at += row["step"] + 1 << bits if above else row["step"] << bits
                still.remove(first)
            else:
                cell.at += row["step"] << bits
