"""Neighbours found against distances to all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gtmforge.llm.vector_search import embedding_neighbours, search


def by_comparison(vectors: dict[int, np.ndarray], query: int, k: int = 10) -> list[tuple[int, float]]:
    others = [(float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query]
    return [(i, d) for d, i in sorted(others)[:k]]


def test_recall_on_given_vectors(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.array(r.embedding) for r in rows}
    found = {(r.query_id, r.vec_id): r.score for r in embedding_neighbours(spark, sf01).collect()}
    expected = {(q, i): d for q in vectors if q % 100 == 0 for i, d in by_comparison(vectors, q)}
    assert len(found) == len(expected)
    assert len(found.keys() & expected.keys()) >= 0.9 * len(expected)


@pytest.mark.parametrize("limits", [{}, {"block_vectors": 300, "block_queries": 3}, {"max_sample": 800}])
def test_recall_on_spread_vectors(spark, limits):
    points = np.random.default_rng(3).normal(size=(3000, 16))
    points[:1000] = points[0] + 0.001 * points[:1000]  # a third lies close together
    vectors = dict(enumerate(points))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    rows = search(frame, F.col("vec_id") % 100 == 0, **limits).collect()
    found = {(r.query_id, r.vec_id) for r in rows}
    expected = {(q, i) for q in range(0, 3000, 100) for i, _ in by_comparison(vectors, q)}
    assert len(rows) == len(found) == len(expected) and len(found & expected) >= 0.9 * len(expected)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [1.0]), (None, [1.0, 0.0]), (9, []), (100, [4.0, 4.0])]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, part string")
    found = search(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 2), (0, 4, 100),
                                             (100, 1, 1), (100, 2, 2), (100, 3, 2), (100, 4, 0)]
    assert [r.score for r in found[:4]] == [1.0, 1.0, 1.0, 5.0]
    assert search(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_rows_with_one_id_are_apart(spark):
    rows = [(0, [1.0, 1.0]), (0, [3.0, 1.0]), (0, [3.0, 1.0]), (1, [1.0, 2.0])]
    found = search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=2)
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect()) == sorted(
        [(0, 1, 1, 1.0), (0, 2, 0, 2.0)] + 2 * [(0, 1, 0, 0.0), (0, 2, 0, 2.0)])
