"""Aggregates that need more than one pass: exact medians and rank-based statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gtmforge.session import cut_lineage


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median", *, bins: int = 1024,
                 few: int = 10_000) -> DataFrame:
    """Exact median of ``value`` per group (NULL keys form groups; NULL values are ignored).

    The median is the middle value, or the mean of the two middle values for an
    even count.  It is selected by counting: values are counted in ``bins``
    equal ranges, and only the range that holds the middle is kept and counted
    again, until at most ``few`` rows or one value are left.  Nothing is sorted but
    these, no task gathers a group, and each round keeps a small part of the rows.
    """
    group = ["__key", "__side"]
    rows = df.where(F.col(value).isNotNull()).select(F.struct(F.lit(0).alias("__all"), *keys).alias("__key"),
                                                     F.col(value).alias("__v"))
    sizes = rows.groupBy(F.col("__key").alias("__of")).agg(F.count("*").alias("__n"))
    middle = F.array_distinct(F.array(F.floor((F.col("__n") - 1) / 2), F.floor(F.col("__n") / 2)))
    # ``__place`` is how many of the remaining rows come before the wanted one.
    left = (rows.join(sizes.withColumn("__places", middle), F.col("__key").eqNullSafe(F.col("__of")))
            .select("__key", F.posexplode("__places").alias("__side", "__place"), "__v"))

    def holding(counts: DataFrame, step: str) -> DataFrame:
        """The step of each group that the wanted row lies in; there are few steps in a group."""
        before = F.sum("__n").over(Window.partitionBy(*group).orderBy(step)) - F.col("__n")
        return (counts.withColumn("__before", before)
                .where((F.col("__before") <= F.col("__place")) & (F.col("__place") < F.col("__before") + F.col("__n"))))

    def matching(a: DataFrame, b: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        other = b.withColumnsRenamed({c: f"__o{c}" for c in (*group, *extra)})
        return a.join(other, reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"__o{c}")) for c in (*group, *extra)]))
    while True:
        ends = cut_lineage(left.groupBy(*group).agg(F.min("__v").alias("__low"), F.max("__v").alias("__high"),
                                                    F.count("*").alias("__rows")))
        if ends.where((F.col("__low") < F.col("__high")) & (F.col("__rows") > few)).isEmpty():
            break
        low, high = F.col("__low").cast("double"), F.col("__high").cast("double")
        share = F.coalesce(F.try_divide(F.col("__v").cast("double") - low, high - low), F.lit(0.0))
        binned = matching(left, ends).select(*group, "__place", "__v", F.least(F.floor(share * bins), F.lit(bins - 1)).alias("__bin"))
        chosen = holding(binned.groupBy(*group, "__place", "__bin").agg(F.count("*").alias("__n")), "__bin")
        left = cut_lineage(matching(binned.drop("__place"), chosen, ["__bin"]).select(
            *group, (F.col("__place") - F.col("__before")).alias("__place"), "__v"))
    found = holding(left.groupBy(*group, "__place", "__v").agg(F.count("*").alias("__n")), "__v")
    return found.groupBy("__key").agg(F.avg("__v").alias(out)).select(*[F.col("__key")[k].alias(k) for k in keys], out)


def summarize(df: DataFrame, keys: Sequence[str], measures: dict, having=None) -> DataFrame:
    """Group by ``keys`` (NULL is a group) with named aggregate measures, optionally filtering groups."""
    out = df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])
    return out if having is None else out.where(having)


def top_k(df: DataFrame, col: str, n: int, tiebreak: Sequence[str] = ("id",)) -> DataFrame:
    """The ``n`` rows with the largest ``col`` (NULLs last), ties broken by ``tiebreak`` ascending.

    Spark plans an ordered limit as a per-partition top-n followed by a merge
    of at most ``n`` rows per partition, so no full sort happens.
    """
    return df.orderBy(F.col(col).desc_nulls_last(), *[F.col(t).asc() for t in tiebreak]).limit(n)


def preview(df: DataFrame, n: int, order: Sequence[str] = ("id",)) -> DataFrame:
    """The first ``n`` rows by a stable order, for inspecting a table."""
    return df.orderBy(*order).limit(n)
