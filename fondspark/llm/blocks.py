"""Searches of a query set against all vectors, block by block.

Queries and vectors are dealt into blocks of bounded size by a hash of their id.  Each pair of a query block and a
vector block is one group, so no task holds more than two blocks, and a lost one is simply done again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, VECTOR_BLOCK = 4096, 8192

#: Takes ids and vectors of queries, ids and vectors to search, and k; returns positions of queries, ids and scores.
Kernel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _own_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")


def _every_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def search_in_blocks(vectors: DataFrame, is_query: Column, kernel: Kernel, k: int, score_type: str) -> DataFrame:
    """The ``k`` best rows for each query from (vec_id, vector), best first, ties to the smaller vec_id.

    ``vector`` holds arrays of doubles of one length.  A row never finds its own vec_id.  Returns query_id, rank (from
    1), vec_id and score.
    """
    sizes = vectors.agg(F.count(F.lit(1)).alias("all"), F.count_if(is_query).alias("queries")).first()
    query_blocks, vector_blocks = -(-sizes["queries"] // QUERY_BLOCK) or 1, -(-sizes["all"] // VECTOR_BLOCK) or 1
    queries = vectors.where(is_query).select(
        "vec_id", "vector", F.lit(True).alias("asks"), _own_block(query_blocks).alias("q"), _every_block(vector_blocks).alias("v")
    )
    rows = vectors.select(
        "vec_id", "vector", F.lit(False).alias("asks"), _every_block(query_blocks).alias("q"), _own_block(vector_blocks).alias("v")
    )

    def search(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        asks = table["asks"].to_numpy()
        values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        at, found, scores = kernel(ids[asks], values[asks], ids[~asks], values[~asks], k)
        return pa.table({"query_id": ids[asks][at], "vec_id": found, "score": scores})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = queries.unionByName(rows).groupBy("q", "v").applyInArrow(search, f"query_id long, vec_id long, score {score_type}")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best_of_each(
    at: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores for each query position, ties to the smaller id."""
    order = np.lexsort((ids, -scores, at))
    at = at[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    order = order[place < k]
    return at[place < k], ids[order], scores[order]
