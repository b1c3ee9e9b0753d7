"""Approximate nearest neighbours through learned partitions.

A sample of the vectors gives a graph of nearest neighbours, which is divided
into parts of about equal size that cut few edges.  A small classifier learns
which parts a vector's neighbours lie in.  It then files every vector under its
most probable part and sends each query to several parts, where the distances
to all vectors are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gtmforge.llm.documents import table
from gtmforge.session import cut_lineage

# The index is fitted on at most so many vectors, chosen by a hash of their ids.
MAX_SAMPLE = 4_000
MIN_PER_PART = 50
# A query searches so many of the parts.  Vectors with clear clusters need fewer; these numbers
# find over nine tenths of the neighbours even among nearly evenly spread ones.
PARTS, PROBES = 16, 12
# Most vectors and most queries of a part that meet in one task; larger parts are dealt into blocks.
BLOCK_VECTORS, BLOCK_QUERIES = 50_000, 2_000


def usable(embeddings: DataFrame) -> DataFrame:
    """``row, vec_id, vector`` (doubles) of the rows that can take part.

    Left out are rows without an id, null and zero vectors, those with null or
    non-finite components, and those whose length is not the commonest.  ``row``
    is a number that tells rows with one id apart; it holds once the result is written.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = (embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
             .where("vec_id is not null").where(finite & F.exists("vector", lambda x: x != 0)))
    length = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == (length["length"] if length else 0)).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "vector")


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The positions of each vector's ``k`` nearest others."""
    k = min(k, len(vectors) - 1)
    squares, found = (vectors**2).sum(axis=1), []
    for start in range(0, len(vectors), 100):
        block = vectors[start:start + 100]
        away = squares - 2 * block @ vectors.T
        away[np.arange(len(block)), np.arange(start, start + len(block))] = np.inf
        found.append(np.argpartition(away, max(k - 1, 0), axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20, seed: int = 0) -> np.ndarray:
    """A part for each vertex, none larger than a tenth above the mean.

    Vertices begin with the nearest of some random ones and then move, those
    that gain most first, to the part that holds most of their neighbours and
    has room.
    """
    n, room = len(vectors), -(-11 * len(vectors) // (10 * parts))
    seeds = vectors[np.random.default_rng(seed).permutation(n)[:parts]]
    wishes = 2 * vectors @ seeds.T - (seeds**2).sum(axis=1)
    sources = np.repeat(np.arange(n), graph.shape[1])
    chosen = np.full(n, -1)
    for _ in range(rounds):
        best = np.sort(wishes, axis=1)
        free, new = np.full(parts, room), np.empty(n, int)
        for i in np.argsort(best[:, -2] - best[:, -1], kind="stable"):
            new[i] = np.argmax(np.where(free > 0, wishes[i], -np.inf))
            free[new[i]] -= 1
        if (new == chosen).all():
            break
        chosen = new
        wishes = np.zeros((n, parts))
        np.add.at(wishes, (sources, chosen[graph.ravel()]), 1)
        np.add.at(wishes, (graph.ravel(), chosen[sources]), 1)
        wishes[np.arange(n), chosen] += 0.5
    return chosen


def train_router(vectors: np.ndarray, targets: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of a softmax regression from a vector, with a constant added, to shares of parts."""
    x = np.column_stack([vectors, np.ones(len(vectors))])
    weights = np.zeros((x.shape[1], targets.shape[1]))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        gradient = x.T @ (part_shares(vectors, weights) - targets) / len(x)
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return weights


def part_shares(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = vectors @ weights[:-1] + weights[-1]
    shares = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def fit_router(vectors: np.ndarray, parts: int = PARTS, neighbours: int = 10) -> np.ndarray:
    """Divide the sample's neighbour graph and learn where neighbours lie; inputs are scaled by their spread."""
    parts = min(parts, max(1, len(vectors) // MIN_PER_PART))
    if parts == 1:
        return np.zeros((vectors.shape[1] + 1, 1))
    spread = vectors.std() or 1.0
    vectors = vectors / spread
    graph = neighbour_graph(vectors, neighbours)
    chosen = balanced_parts(vectors, graph, parts)
    targets = np.zeros((len(vectors), parts))
    np.add.at(targets, (np.repeat(np.arange(len(graph)), graph.shape[1]), chosen[graph.ravel()]), 1 / graph.shape[1])
    weights = train_router(vectors, targets)
    weights[:-1] /= spread
    return weights


def file_vectors(vectors: DataFrame, router: np.ndarray, probes: int) -> DataFrame:
    """``row, vec_id, vector, part`` with a row for each of a vector's ``probes`` most probable parts."""
    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                shares = part_shares(np.stack(frame["vector"]), router)
                frame["part"] = list(np.argsort(-shares, axis=1, kind="stable")[:, :probes])
                yield frame.explode("part")
    return vectors.mapInPandas(route, "row long, vec_id long, vector array<double>, part int")


def nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """``query, query_id, vec_id, row, score``: the ``k`` nearest other rows of each query row, ties to smaller ids."""
    found = []
    if len(queries) and len(vectors):
        points, ids, rows = np.stack(vectors["vector"]), vectors["vec_id"].to_numpy(), vectors["row"].to_numpy()
        squares = (points**2).sum(axis=1)
        for query_row, query_id, query in zip(queries["row"], queries["vec_id"], queries["vector"]):
            # A fast formula finds who can be among the nearest; their distances are then computed plainly.
            away = np.where(rows == query_row, np.inf, squares - 2 * points @ query)
            limit = np.partition(away, min(k, len(away)) - 1)[min(k, len(away)) - 1]
            close = np.flatnonzero((away <= limit + 1e-9 * (squares.max() + query @ query)) & (away < np.inf))
            exact = np.sqrt(((points[close] - query) ** 2).sum(axis=1))
            order = close[np.lexsort((rows[close], ids[close], exact))[:k]]
            found += zip([query_row] * k, [query_id] * k, ids[order], rows[order], np.sort(exact))
    return pd.DataFrame(found, columns=["query", "query_id", "vec_id", "row", "score"])


def search(embeddings: DataFrame, is_query: Column, k: int = 10, max_sample: int = MAX_SAMPLE, probes: int = PROBES,
           block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each row where ``is_query``.

    ``embeddings`` has ``vec_id, embedding``; see ``usable`` for rows that take no
    part.  Rows with one id are searched and found apart.  ``score`` is the Euclidean distance.  All vectors are searched, in the
    parts that a query is sent to.  Parts are dealt into blocks by their sizes (one
    number a part), and every block of queries meets every block of vectors of
    its part, so no task grows with the largest part.
    """
    vectors = cut_lineage(usable(embeddings))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(max_sample).select("vector").toArrow()["vector"]
    router = fit_router(sample.combine_chunks().flatten().to_numpy().reshape(len(sample), -1) if len(sample)
                        else np.zeros((0, 1)))
    filed = cut_lineage(file_vectors(vectors, router, 1))
    asked = cut_lineage(file_vectors(vectors.where(is_query), router, probes))
    parts = router.shape[1]

    def blocks(rows: DataFrame, most: int) -> list[int]:
        counts = {r.part: r["count"] for r in rows.groupBy("part").count().collect()}
        return [-(-counts.get(p, 1) // most) for p in range(parts)]

    def dealt(rows: DataFrame, own: str, own_blocks: list[int], other: str, other_blocks: list[int]) -> DataFrame:
        number = [F.element_at(F.array(*map(F.lit, b)), F.col("part") + 1) for b in (own_blocks, other_blocks)]
        return rows.withColumns({own: F.pmod(F.xxhash64("row"), number[0]).cast("int"),
                                 other: F.explode(F.sequence(F.lit(0), number[1] - 1))})

    sizes = blocks(filed, block_vectors), blocks(asked, block_queries)
    cell = ["part", "vector_block", "query_block"]
    found = (dealt(asked, "query_block", sizes[1], "vector_block", sizes[0]).groupBy(*cell)
             .cogroup(dealt(filed, "vector_block", sizes[0], "query_block", sizes[1]).groupBy(*cell))
             .applyInPandas(lambda q, v: nearest(q, v, k), "query long, query_id long, vec_id long, row long, score double"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth id of ``embeddings``."""
    return search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
