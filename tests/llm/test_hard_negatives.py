"""Hard negatives against a comparison of all rows with all."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gtmforge.llm.documents import table
from gtmforge.llm.hard_negatives import CoverTree, hard_negatives


def compare_all(rows: list[tuple], every: int) -> list[tuple]:
    usable = [(v, [math.floor(256 * x) for x in e], label) for v, e, label in rows
              if None not in (v, e, label) and all(x is not None and math.isfinite(x) for x in e)]
    out = []
    for i, (anchor, query, label) in enumerate(usable):
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, point)), v, other)
                        for j, (v, point, other) in enumerate(usable) if i != j)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(anchor, positive, rank, v, -p, -n) for rank, (n, v, _) in enumerate(fitting, 1)]
    return sorted(out)


def clustered(n: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    points = centres[rng.integers(12, size=n)] * rng.uniform(0.2, 2, size=(n, 1)) + rng.normal(size=(n, 8)) * 0.1
    return [(i, [float(x) for x in p], int(label)) for i, (p, label) in enumerate(zip(points, rng.integers(4, size=n)))]


@pytest.mark.parametrize("tree_rows", [60, 5000])
def test_equals_a_comparison_of_all_rows(spark, tree_rows):
    rows = clustered(700, tree_rows)
    rows += [(10, rows[10][1], 1), (901, rows[20][1], 2), (902, rows[20][1], 2), (910, [0.0] * 8, 1), (920, [], 1), (930, [1.0, 2.0], 0),
             (940, None, 1), (950, rows[3][1], None), (960, [float("nan")] * 8, 1), (970, [None, 1.0], 1), (None, rows[4][1], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("row", F.lit("x"))
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0, tree_rows=tree_rows)
    assert sorted(map(tuple, found.collect())) == compare_all(rows, 10)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_given_vectors(spark, odd_dir):
    frame = table(spark, odd_dir, "embeddings").select("vec_id", "embedding", "label")
    assert sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 50 == 0).collect())) == compare_all(
        [tuple(r) for r in frame.collect()], 50)


def test_a_tree_skips_what_its_window_excludes(monkeypatch):
    points = np.floor(256 * np.array([p for _, p, _ in clustered(3000, 1)]))
    ids = np.arange(len(points))
    tree = CoverTree.plant(points, ids, ids, np.zeros(len(points), int), float(np.linalg.norm(points, axis=1).max()) * 1.001)
    scored, plain = [], CoverTree.scores
    monkeypatch.setattr(CoverTree, "scores", lambda self, places, query: scored.append(len(places)) or plain(self, places, query))
    for query in range(0, 3000, 300):
        found = tree.search(points[query], query, 0, True, -2**62, 2**62, 5)
        expected = sorted((-int(s), i) for i, s in enumerate(points @ points[query]) if i != query)[:5]
        assert [(-s, v) for s, v, _ in found] == expected
    assert sum(scored) < 10 * len(points) / 3


def test_very_large_components(spark):
    rows = [(i, [3e18 * (i + 1), 1e30, -1e38][: 1 + i % 3], i % 2) for i in range(12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert hard_negatives(frame, F.col("vec_id") % 5 == 0).count() >= 0
