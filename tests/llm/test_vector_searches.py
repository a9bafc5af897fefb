"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fondspark.llm.forest import nearest_neighbours, search_forest
from fondspark.llm.topk import exact_top_k

def asks():
    return F.col("vec_id") % 10 == 0


@pytest.fixture(scope="module")
def vectors(spark):
    values = np.random.default_rng(3).standard_normal((600, 16))
    values[100:160] = values[100]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(1000, None, "x"), (1010, [float("nan")] * 16, "x"), (1020, [None] * 16, "x")]
    return values, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")


def brute(values, k=20):
    out = {}
    for i in range(0, len(values), 10):
        scores = (values * values[i]).sum(axis=1)
        order = [j for j in np.lexsort((np.arange(len(values)), -scores)) if j != i]
        out[i] = [int(j) for j in order[:k]]
    return out


def by_query(rows):
    out = {}
    for x in sorted(rows, key=lambda x: x["rank"]):
        out.setdefault(x.query_id, []).append(x.vec_id)
    return out


def test_exact_search_equals_brute_force(vectors):
    values, table = vectors
    assert by_query(exact_top_k(table, asks()).collect()) == brute(np.floor(64 * values))
    assert exact_top_k(table.limit(0), asks()).count() == 0


def test_forest_finds_most_neighbours(vectors):
    values, table = vectors
    found, wanted = by_query(nearest_neighbours(table, asks()).collect()), brute(values)
    assert found.keys() == wanted.keys()
    assert np.mean([len(set(found[q]) & set(wanted[q])) / 20 for q in wanted]) >= 0.9
    assert nearest_neighbours(table.limit(0), asks()).count() == 0


@pytest.mark.parametrize("size", [1, 10, 30, 80, 1000])
def test_forest_fills_every_rank_of_unit_vectors(size):
    values = np.random.default_rng(size).standard_normal((size, 64))
    values[:3] = values[0]  # exact copies
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    ids = np.arange(size)
    at, _, _ = search_forest(ids, values, ids, values, 20)
    assert (np.bincount(at, minlength=size) == min(20, size - 1)).all()
