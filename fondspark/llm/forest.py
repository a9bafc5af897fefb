"""Approximate nearest neighbours by a forest of hash prefixes.

Every tree gives each vector a long string of hash bits and keeps the strings sorted, so all strings with a common
prefix lie side by side.  A query descends each tree to the longest prefix it shares with a vector, and then ascends
all trees together, one bit at a time, until they offer enough candidates, and enough different ones besides the query
itself.  Those are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark.llm.blocks import best_of_each, search_in_blocks, usable

TREES, BITS = 48, 20
#: Vectors offered by all trees together, repeats counted, before a query stops ascending, as a share of a block.
OFFERED = 0.8
SEED = 20


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        norms = (vectors**2).sum(axis=1)
        # One more component gives all vectors one length, so that the nearest by angle has the largest product.
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
        self.planes = np.random.default_rng(SEED).standard_normal((lifted.shape[1], TREES * BITS))
        codes = self._codes(lifted)
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(codes, self.order.T, axis=0).T.copy()

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1))

    def candidates(self, queries: np.ndarray, wanted: float, k: int, own: Callable[[int, np.ndarray], np.ndarray]):
        """For each query in turn, the positions of the vectors that its trees offer, without the query's own.

        There are at least ``k``, or all.  ``own`` tells which of some positions hold the given query itself.
        """
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        low = np.zeros((len(queries), TREES), dtype=np.int64)
        high, open_queries = low.copy(), np.arange(len(queries))
        given_up = np.full(len(queries), BITS)
        for free in range(BITS + 1):  # bits given up so far
            prefix = codes[open_queries] >> free
            for tree in range(TREES):
                low[open_queries, tree] = np.searchsorted(self.sorted[tree], prefix[:, tree] << free)
                high[open_queries, tree] = np.searchsorted(self.sorted[tree], prefix[:, tree] + 1 << free)
            enough = (high - low)[open_queries].sum(axis=1) >= wanted
            given_up[open_queries[enough]] = free
            open_queries = open_queries[~enough]
            if not len(open_queries):
                break
        offered = np.zeros(self.order.shape[1], dtype=bool)
        for i, (a, b) in enumerate(zip(low, high, strict=True)):
            for free in range(given_up[i], BITS + 1):
                if free > given_up[i]:
                    prefix = codes[i] >> free
                    a = [np.searchsorted(s, p << free) for s, p in zip(self.sorted, prefix, strict=True)]
                    b = [np.searchsorted(s, p + 1 << free) for s, p in zip(self.sorted, prefix, strict=True)]
                offered[:] = False
                for tree in range(TREES):
                    offered[self.order[tree, a[tree] : b[tree]]] = True
                near = np.flatnonzero(offered)
                near = near[~own(i, near)]
                if len(near) >= k:
                    break
            yield near


def search_forest(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of each query among the vectors that a forest offers."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(ids) and len(query_ids):
        forest = PrefixForest(vectors)
        wanted = max(OFFERED * len(ids), k + 1)
        for i, near in enumerate(forest.candidates(queries, wanted, k, lambda i, near: ids[near] == query_ids[i])):
            scores = vectors[near] @ queries[i]
            if len(near) > k:
                near = near[scores >= np.partition(scores, -k)[-k] - 1e-9 * (1 + np.abs(scores).max())]
            # Summed in one fixed order, so that equal vectors score exactly alike.
            scores = (vectors[near] * queries[i]).sum(axis=1)
            found.append(best_of_each(np.full(len(near), i), ids[near], scores, k))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """About the ``k`` rows with the largest inner product with each query row, in double precision.

    Takes vec_id and embedding, all of one length; other columns are not read.  Embeddings that are null, empty, zero
    or hold null or non-finite components take no part.  Returns query_id, rank, vec_id and score (exact); equal scores
    go by the smaller vec_id.
    """
    vectors = embeddings.where(usable("embedding") & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )
    return search_in_blocks(vectors, is_query, search_forest, k, "double")
