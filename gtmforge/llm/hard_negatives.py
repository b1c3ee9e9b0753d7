"""Mining hard negatives: rows of another label that are nearly as similar as the positives.

Similarity is the inner product.  The index is a forest of cover trees: every
node has a centre and a radius that covers its whole subtree, and radii at least
halve from level to level.  A further coordinate lifts all vectors to the same
norm, which makes the largest inner products the smallest distances.  Centre and
radius then bound the products of a whole subtree from both sides, so a search
descends into the most promising node first, skips those outside its window of
scores, stops when no other node can do better, and scores what it reaches
exactly.  Results are those of a comparison with all rows.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gtmforge.session import cut_lineage

# Rows of one tree, and most searches that meet it in one task.
TREE_ROWS, TASK_SEARCHES = 4_096, 2_000
# Trees are planted around at most so many centres; each centre has as many trees as its rows need.
MOST_CENTRES = 1_000
LEAF_ROWS = 16
FAR = 2**62
SEARCH = "search long, own_row long, label int, same boolean, low long, high long, point array<double>"
FOUND = "search long, score long, vec_id long, row long"


def bounds(scores: np.ndarray, radii: np.ndarray, norm: float, lifted: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of a query of ``norm`` with anything within ``radii`` of the centres.

    ``scores`` are the centres' own products and ``lifted`` the norm of all
    lifted vectors.  By the inequality of Cauchy and Schwarz a product differs from the
    centre's by at most norm times radius; by that of the triangle the distance differs by at most the radius.
    """
    squares = norm**2 + lifted**2
    away = np.sqrt(np.maximum(squares - 2 * scores, 0))
    slack = 1e-9 * (squares + 1)
    most = np.minimum(scores + norm * radii, (squares - np.maximum(away - radii, 0) ** 2) / 2)
    least = np.maximum(scores - norm * radii, (squares - (away + radii) ** 2) / 2)
    return least - slack, most + slack


def lift(points: np.ndarray, lifted: float) -> np.ndarray:
    return np.column_stack([points, np.sqrt(np.maximum(lifted**2 - (points**2).sum(axis=1), 0))])


@dataclass
class CoverTree:
    """Rows with a tree over them; a node is (centres of its children, their radii, the children), a leaf its rows."""

    points: np.ndarray
    rows: np.ndarray
    vec_ids: np.ndarray
    labels: np.ndarray
    lifted: float
    nodes: list

    @classmethod
    def plant(cls, points, rows, vec_ids, labels, lifted) -> CoverTree:
        tree = cls(points, rows, vec_ids, labels, lifted, [])
        space = lift(points, lifted)
        squares = (space**2).sum(axis=1)

        def away(members: np.ndarray, centre: int) -> np.ndarray:
            found = np.sqrt(np.maximum(squares[members] + squares[centre] - 2 * space[members] @ space[centre], 0))
            found[members == centre] = 0
            return found

        def grow(members: np.ndarray, near: np.ndarray) -> int:
            """Cover the members by balls of half the radius around some of them, the farthest first."""
            place, radius = len(tree.nodes), near.max()
            tree.nodes.append(members)
            if len(members) > LEAF_ROWS and radius > 1e-6 * lifted:
                near, ball, centres = near.copy(), np.zeros(len(members), int), [members[near.argmin()]]
                while near.max() > radius / 2:
                    centres.append(members[near.argmax()])
                    distance = away(members, centres[-1])
                    closer = distance < near
                    near[closer], ball[closer] = distance[closer], len(centres) - 1
                # Balls of a single row need no node: the centre is the row.
                order = np.argsort(ball, kind="stable")
                parts = np.split(order, np.flatnonzero(np.diff(ball[order])) + 1)
                tree.nodes[place] = (np.array([centres[ball[p[0]]] for p in parts]), np.array([near[p].max() for p in parts]),
                                     np.array([grow(members[p], near[p]) if len(p) > 1 else -1 for p in parts]))
            return place
        everything = np.arange(len(points))
        grow(everything, away(everything, 0))
        return tree

    def scores(self, places: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products of whole-numbered vectors, held within 64 bits."""
        if self.lifted * np.linalg.norm(query) < 2**53:
            return self.points[places] @ query
        whole = [int(x) for x in query]
        return np.array([float(max(-FAR, min(FAR, sum(int(a) * b for a, b in zip(self.points[p], whole))))) for p in places])

    def search(self, query: np.ndarray, own_row: int, label: int, same: bool, low: int, high: int, k: int) -> list[tuple]:
        """``(score, vec_id, row)`` of the ``k`` best rows with the same or another label and a score within the window."""
        norm, best = float(np.linalg.norm(query)), []
        waiting = [(-np.inf, 0)]

        def verify(places: np.ndarray, scores: np.ndarray) -> None:
            nonlocal best, low
            fit = (scores >= low) & (scores <= high) & ((self.labels[places] == label) == same) & (self.rows[places] != own_row)
            if fit.any():
                places, scores = places[fit], scores[fit]
                if len(places) > k:  # all that tie with the k-th stay
                    top = scores >= np.partition(scores, -k)[-k]
                    places, scores = places[top], scores[top]
                new = zip((-scores).tolist(), self.vec_ids[places].tolist(), self.rows[places].tolist())
                best = heapq.nsmallest(k, [*best, *new])
                if len(best) == k:
                    low = max(low, -best[-1][0])
        while waiting:
            most, place = heapq.heappop(waiting)
            if -most < low:
                break
            node = self.nodes[place]
            if isinstance(node, tuple):
                centres, radii, children = node
                scores = self.scores(centres, query)
                verify(centres[children < 0], scores[children < 0])
                least, most = bounds(scores, radii, norm, self.lifted)
                for i in np.flatnonzero((children >= 0) & (most >= low) & (least <= high)):
                    heapq.heappush(waiting, (-most[i], children[i]))
            else:
                verify(node, self.scores(node, query))
        return [(int(-score), vec_id, row) for score, vec_id, row in best]


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``row, vec_id, label, point, squares`` of the rows that take part, components scaled and rounded down.

    Left out are rows with a null id, label or vector and those with null or
    non-finite components.  Vectors may differ in length; components that one lacks count as 0.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = (embeddings.where("vec_id is not null and label is not null").where(finite)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("int"), point.alias("point")))
    return rows.select(F.monotonically_increasing_id().alias("row"), "*", F.aggregate(
        "point", F.lit(0.0), lambda a, x: a + x * x).alias("squares"), F.size("point").alias("width"))


def _stack(points: pd.Series, width: int) -> np.ndarray:
    return np.stack([np.pad(p, (0, width - len(p))) for p in points]) if len(points) else np.zeros((0, width))


class Forest:
    """Cover trees over all ``rows``, each in one row of a stored table, around centres known to the driver."""

    def __init__(self, rows: DataFrame, tree_rows: int = TREE_ROWS, most_centres: int = MOST_CENTRES):
        size, squares, self.width = rows.agg(F.count("*"), F.max("squares"), F.max("width")).first()
        self.width, self.lifted = self.width or 0, float(np.sqrt(squares or 0)) * (1 + 1e-12)
        sample = rows.orderBy(F.xxhash64("row"), "row").limit(max(1, min(most_centres, -(-size // tree_rows)))).toPandas()
        self.centres = _stack(sample["point"], self.width)
        centres, lifted, width = lift(self.centres, self.lifted), self.lifted, self.width

        def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                space = lift(_stack(frame["point"], width), lifted)
                away = np.sqrt(np.maximum((space**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * space @ centres.T, 0))
                yield frame[["row", "vec_id", "label", "point"]].assign(centre=away.argmin(axis=1), away=away.min(axis=1))
        filed = cut_lineage(rows.mapInPandas(file, "row long, vec_id long, label int, point array<double>, centre int, away double"))
        spread = {r.centre: r for r in filed.groupBy("centre").agg(F.count("*").alias("n"), F.max("away").alias("away")).collect()}
        self.radii = np.array([spread[c].away if c in spread else 0.0 for c in range(len(centres))])
        self.trees_of = [-(-spread[c].n // tree_rows) if c in spread else 0 for c in range(len(centres))]

        def plant(frame: pd.DataFrame) -> pd.DataFrame:
            tree = CoverTree.plant(_stack(frame["point"], width), *(frame[c].to_numpy() for c in ("row", "vec_id", "label")), lifted)
            return pd.DataFrame({"centre": frame["centre"][:1], "tree": frame["tree"][:1], "planted": [pickle.dumps(tree)]})
        number = F.pmod(F.xxhash64("row"), self._of_centre(self.trees_of)).cast("int")
        self.trees = cut_lineage(filed.withColumn("tree", number).groupBy("centre", "tree").applyInPandas(
            plant, "centre int, tree int, planted binary"))

    @staticmethod
    def _of_centre(numbers: list) -> Column:
        return F.element_at(F.array(*map(F.lit, numbers or [1])), F.col("centre") + 1)

    def route(self, searches: DataFrame, first: bool) -> DataFrame:
        """A row for each search and centre: the most promising one, or all others that its window can reach."""
        centres, radii, lifted, width = self.centres, self.radii, self.lifted, self.width

        def reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                queries = _stack(frame["point"], width)
                scores = queries @ centres.T
                least, most = bounds(scores, radii, np.linalg.norm(queries, axis=1)[:, None], lifted)
                high = frame["high"].to_numpy()[:, None]
                home = np.where(scores <= high, scores, -np.inf).argmax(axis=1)
                if first:
                    yield frame.assign(centre=home)
                else:
                    open_to = (most >= frame["low"].to_numpy()[:, None]) & (least <= high)
                    open_to[np.arange(len(home)), frame["home"]] = False
                    search, centre = np.nonzero(open_to)
                    yield frame.drop(columns="home").iloc[search].assign(centre=centre)
        return searches.mapInPandas(reach, f"{SEARCH}, centre int")

    def visit(self, routed: DataFrame, k: int) -> DataFrame:
        """The ``k`` best rows of each search in each tree of the centres it was sent to."""
        counts = {r.centre: r["count"] for r in routed.groupBy("centre").count().collect()}
        parts = [-(-counts.get(c, 1) // TASK_SEARCHES) for c in range(len(self.centres))]
        width = self.width

        def descend(searches: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
            found = []
            for planted in trees["planted"] if len(searches) else ():
                tree = pickle.loads(planted)
                for s, query in zip(searches.itertuples(), _stack(searches["point"], width)):
                    found += [(s.search, *f) for f in tree.search(query, s.own_row, s.label, s.same, s.low, s.high, k)]
            return pd.DataFrame(found, columns=["search", "score", "vec_id", "row"])
        asked = routed.where(self._of_centre(self.trees_of) > 0).withColumns({
            "part": F.pmod(F.xxhash64("search"), self._of_centre(parts)).cast("int"),
            "tree": F.explode(F.sequence(F.lit(0), self._of_centre(self.trees_of) - 1))})
        trees = self.trees.withColumn("part", F.explode(F.sequence(F.lit(0), self._of_centre(parts) - 1)))
        cell = ["centre", "tree", "part"]
        return asked.groupBy(*cell).cogroup(trees.groupBy(*cell)).applyInPandas(descend, FOUND)

    def best(self, searches: DataFrame, k: int) -> DataFrame:
        """``search, rank, score, vec_id, row``: the ``k`` best rows of each search, ties to smaller ids.

        The most promising centre comes first.  With ``k`` rows from there, only
        centres that can hold better ones are visited.
        """
        rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "vec_id", "row"))

        def top(found: DataFrame) -> DataFrame:
            return found.withColumn("rank", rank).where(F.col("rank") <= k)
        homes = cut_lineage(self.route(searches, True))
        near = cut_lineage(top(self.visit(homes, k)))
        known = near.where(F.col("rank") == k).select("search", F.col("score").alias("known"))
        further = homes.join(known, "search", "left").withColumn("low", F.greatest("low", "known")).drop("known")
        others = cut_lineage(self.route(further.withColumnRenamed("centre", "home"), False))
        return top(near.drop("rank").unionByName(self.visit(others, k)))


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256, tree_rows: int = TREE_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id, embedding, label``; see ``whole_vectors`` for
    rows that take no part.  The positives of each row where ``is_anchor`` are
    its best other rows of the same label.  For each of them, the negatives are the best
    rows of other labels whose score is within ``window`` percent of the
    positive's.  Ties go to smaller ids.  Rows with equal ids are separate rows and
    separate anchors.  An empty table gives no rows; other columns are ignored.
    """
    rows = cut_lineage(whole_vectors(embeddings, scale))
    forest = Forest(rows, tree_rows)
    anchors = rows.where(is_anchor)
    own = ["row AS own_row", "label"]
    found = cut_lineage(forest.best(anchors.selectExpr(
        "row AS search", *own, "true AS same", f"{-FAR}L AS low", f"{FAR}L AS high", "point"), positives))
    pairs = cut_lineage(found.select(F.monotonically_increasing_id().alias("search"), F.col("search").alias("row"),
                                     F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    low, high = (F.expr(f"{f}(positive_score * {percent}D / 100)") for f, percent in zip(("ceil", "floor"), window))
    searches = pairs.withColumns({"low": low, "high": high}).where("low <= high").join(anchors, "row")
    worst = forest.best(searches.selectExpr("search", *own, "false AS same", "low", "high", "point"), negatives)
    named = pairs.join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row").drop("row")
    return worst.join(named, "search").select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                              "positive_score", F.col("score").alias("negative_score"))
