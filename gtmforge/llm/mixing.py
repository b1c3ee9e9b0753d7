"""Mixing sources to target weights by capped water-filling.

The mix shares a number of words among sources by weight.  A source can give
at most ``max_epochs`` times its own words; what it cannot give is shared again
among the others by weight, until every source is within its limit.  Each
source then repeats all its documents as often as its target covers it whole,
and a seeded choice of them once more for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gtmforge.llm.documents import SPACES, table
from gtmforge.session import cut_lineage

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """``source, source_size, target`` for each source of ``source, size``.

    Sources take the weights in turn in code-point order, null last.  Filling
    all sources at a rate of their weight, the first one full is that with the
    least limit per weight.  So in that order a source is clamped if its limit
    is below its share of what the ones before it leave over; this gives the
    end of the repeated clamping and sharing in one pass over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("place", F.row_number().over(order) - 1)
              .select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_epochs).alias("limit")))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = totals.withColumns({"turn": F.row_number().over(filling), "rate": left / open_weight}).withColumn(
        "clamped", F.col("limit") <= F.col("rate") * F.col("weight"))
    # The first source within its limit sets the rate of all after it.
    level = F.min(F.when(~F.col("clamped"), F.struct("turn", "rate"))).over(everything)
    return rated.withColumn("level", level["rate"]).select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def mix(docs: DataFrame, seed: int = 0, blocks: int = 4096, **how) -> DataFrame:
    """``doc_id, text_hash, size, source_size, target, taken`` for every row of ``doc_id, text, source``.

    ``size`` is the text's number of words, 0 for null, ``target`` the words
    that its source gives to the mix and ``taken`` those that it gives itself,
    repeats counted.  Documents of a source stand in the order of a seeded hash;
    those within the target's last, partial repetition are taken once more.  The
    one across its end is taken whole or not at all, whichever brings the source
    nearer to its target, so ``taken`` is always a multiple of ``size``.  Places in that order come from sums over hash ranges
    (``blocks`` a source), so no task needs all rows of a source.  Rows alike
    in ``doc_id`` and text may stand in either order.  Other columns are ignored.
    """
    sized = cut_lineage(docs.select(
        F.col("doc_id").cast("long"), "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("block", F.pmod("draw", F.lit(blocks))))
    targets = source_targets(sized.select("source", "size"), **how)
    starts = sized.groupBy("source", "block").agg(F.sum("size").alias("words")).withColumn(
        "start", F.sum("words").over(Window.partitionBy("source").orderBy("block")) - F.col("words"))
    inside = Window.partitionBy("source", "block").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (_with(_with(sized.withColumn("end", F.sum("size").over(inside)), starts.drop("words"), "source", "block"),
                    targets, "source")
              .withColumn("before", F.col("start") + F.col("end") - F.col("size")))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    partial = F.round("target").cast("long") - whole * F.col("source_size")
    once_more = F.when((partial - F.col("before")) * 2 >= F.col("size"), F.col("size")).otherwise(0)
    return placed.select("doc_id", "text_hash", "size", "source_size", "target",
                         (whole * F.col("size") + once_more).cast("long").alias("taken"))


def _with(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join on keys of which null equals null."""
    right = right.withColumnsRenamed({k: f"other_{k}" for k in keys})
    same = [left[k].eqNullSafe(right[f"other_{k}"]) for k in keys]
    return left.join(right, same).drop(*(f"other_{k}" for k in keys))


def repeated(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, always whole.

    A row without words is never taken.
    """
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    taken = (mix(docs, **how).groupBy(row_id.alias("taken_id"), F.col("text_hash").alias("taken_hash"))
             .agg(F.max("size").alias("size"), F.sum("taken").alias("taken"), F.count("*").alias("rows"))
             .where("taken > 0").withColumn("copies", F.expr("taken div size")))
    rows = docs.select(F.struct("*").alias("row"), row_id.alias("row_id"), F.xxhash64("text").alias("row_hash"))
    joined = rows.join(taken, (rows["row_id"] == taken["taken_id"]) & (rows["row_hash"] == taken["taken_hash"]))
    # Rows alike in id and text share their copies; the first ones give what cannot be shared evenly.
    place = F.row_number().over(Window.partitionBy("row_id", "row_hash").orderBy("row_id"))
    own = F.expr("copies div rows + int(place <= copies % rows)").cast("int")
    return (joined.withColumn("place", place).select("row", F.explode(F.array_repeat(F.lit(0), own)))
            .select("row.*"))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What each row of ``documents`` gives to the mix."""
    return mix(table(spark, folder, "documents")).drop("text_hash")
