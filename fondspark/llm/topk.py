"""Exact top-k search over quantised vectors with multi-resolution segment statistics.

A vector is cut into segments, and each segment is known by its mean and deviation.  Those bound the distance
between two vectors from below, and so their inner product from above: first with few long segments, then with more
short ones.  Only vectors that pass every level are compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondspark.llm.blocks import best_of_each, search_in_blocks, usable

LEVELS = (2, 8, 16)
TILE = 1024


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that products of rows bound inner products.

    Within a segment, the inner product is length x mean x mean plus what the deviations allow at most.
    """
    pieces = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) * np.sqrt(p.shape[1]) for p in pieces]
    deviations = [p.std(axis=1) * np.sqrt(p.shape[1]) for p in pieces]
    return np.stack(means + deviations, axis=1)


def search_by_segments(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of each query among ``vectors``; components are whole numbers."""
    least = np.full(len(query_ids), -np.inf)  # the k-th best score so far
    at, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    asked = [segment_statistics(queries, n) for n in LEVELS]
    for start in range(0, len(ids) if len(query_ids) else 0, TILE):
        tile, tile_ids = vectors[start : start + TILE], ids[start : start + TILE]
        keep = np.arange(len(tile))
        for wanted, segments in zip(asked, LEVELS, strict=True):
            bound = wanted @ segment_statistics(tile[keep], segments).T
            slack = 1e-9 * (1 + np.abs(bound))
            keep = keep[(bound + slack >= least[:, None]).any(axis=0)]
        exact = queries @ tile[keep].T
        exact[query_ids[:, None] == tile_ids[keep]] = -np.inf
        row, column = np.nonzero((exact >= least[:, None]) & (exact > -np.inf))
        at, found, scores = best_of_each(
            np.concatenate([at, row]),
            np.concatenate([found, tile_ids[keep][column]]),
            np.concatenate([scores, exact[row, column]]),
            k,
        )
        full = np.flatnonzero(np.bincount(at, minlength=len(query_ids)) == k)
        least[full] = scores[np.searchsorted(at, full, side="right") - 1]
    return at, found, scores.astype(np.int64)


def exact_top_k(embeddings: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` rows with the largest inner product of floor(scale x component) for each query row.

    Takes vec_id and embedding, all of one length; other columns are not read.  Embeddings that are null, empty or
    hold null or non-finite components take no part.  A query with fewer other rows gets them all.  Returns query_id,
    rank, vec_id and score; equal scores go by the smaller vec_id.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    vectors = embeddings.where(usable("embedding")).select(F.col("vec_id").cast("long"), whole.alias("vector"))
    return search_in_blocks(vectors, is_query, search_by_segments, k, "long")
