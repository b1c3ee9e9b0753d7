"""Groups of records that are linked directly or through others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmforge.operators.setops import union_all
from gtmforge.session import cut_lineage


def shared_key_links(records: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    """Link each record to the first one that shares a match key with it: ``a, b``, NULL keys linking nothing.

    A match key of n records gives n - 1 links, not one for each pair.
    """
    def links(column: str) -> DataFrame:
        keyed = records.select(F.col(key).alias("a"), F.col(column).alias("__key")).where("__key IS NOT NULL")
        return keyed.join(keyed.groupBy("__key").agg(F.min("a").alias("b")), "__key").where("a <> b").select("a", "b")
    return union_all([links(c) for c in by])


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Two steps alternate until nothing changes.  First every node passes its
    larger neighbours on to its smallest one, then its smaller ones.  Links
    never increase in number, chains halve in length, and a node with very many neighbours only takes part in
    minima and joins with one row, so no task gathers its neighbours.
    """
    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("__least"))

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # From here on ``a`` is the larger end of a link.
    pairs = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before, now = None, state(pairs)
    while now != before:
        around = both_ways(pairs)
        larger = (around.where("b > a").join(smallest(around), "a")
                  .select(F.col("b").alias("a"), F.least("a", "__least").alias("b")).distinct())
        larger = cut_lineage(larger)
        least = smallest(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("__least").alias("b")).where("a <> b")
        pairs = cut_lineage(smaller.unionByName(least.withColumnRenamed("__least", "b")).distinct())
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
