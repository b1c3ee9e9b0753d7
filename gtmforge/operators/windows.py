"""Per-key window computations that stay balanced when one key holds a large share of the rows.

A window partitioned by a key alone sends every row of that key to one task.
Here a key's rows are first cut into blocks that follow the order, such as
months of a time column.  The window runs inside each block, and a small table
with one row per key and block carries results from block to block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _inside(parts: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*parts).orderBy(*[F.col(o).asc_nulls_last() for o in order])


def _with_blocks(rows: DataFrame, blocks: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Join the table of blocks; NULL keys form one key, as in a window."""
    blocks = blocks.withColumnsRenamed({p: f"__of_{p}" for p in parts})
    cond = [rows[p].eqNullSafe(blocks[f"__of_{p}"]) for p in parts]
    return rows.join(blocks, cond)


def lead_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                  block: Column) -> DataFrame:
    """``lead(value)`` over rows of the same key ordered by ``order`` (unique per key, NULLs last).

    ``block`` must never decrease along the order; NULL is the last block.
    """
    parts = [*keys, "__block"]
    inside = _inside(parts, order)
    # Values travel in a struct, so that a NULL value differs from a missing next row.
    rows = df.withColumn("__block", block).withColumns({
        "__value": F.struct(F.col(value).alias("v")), "__place": F.row_number().over(inside)})
    rows = rows.withColumn("__next", F.lead("__value").over(inside))
    heads = rows.where("__place = 1").select(
        *parts, F.lead("__value").over(_inside(keys, ["__block"])).alias("__later"))
    return _with_blocks(rows, heads, parts).select(*df.columns, F.coalesce("__next", "__later")["v"].alias(out))


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_out: str, count_out: str,
                  block: Column) -> DataFrame:
    """1-based ``row_number`` per key by ``order`` (unique per key), and the key's row count.

    ``block`` must never decrease along the order; NULL is the last block.
    """
    parts = [*keys, "__block"]
    rows = df.withColumn("__block", block)
    sizes = rows.groupBy(*parts).agg(F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(_inside(keys, ["__block"])) - F.col("__rows")
    sizes = sizes.select(*parts, before.alias("__before"), F.sum("__rows").over(Window.partitionBy(*keys)).alias("__all"))
    rows = rows.withColumn("__place", F.row_number().over(_inside(parts, order)))
    return _with_blocks(rows, sizes, parts).select(
        *df.columns, (F.col("__before") + F.col("__place")).cast("int").alias(rank_out),
        F.col("__all").cast("int").alias(count_out))


def last_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                  block: Column) -> DataFrame:
    """The last non-NULL ``value`` at or before each row of the same key, ordered by ``order`` (NULLs last).

    ``block`` must never decrease along the order; NULL is the last block.  Put
    a value that may itself be NULL in a struct.
    """
    parts = [*keys, "__block"]
    inside = _inside(parts, order)
    rows = df.withColumn("__block", block).withColumns({
        "__here": F.last(value, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "__follows": F.lead(F.lit(1)).over(inside)})
    earlier = _inside(keys, ["__block"]).rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.where("__follows IS NULL").select(*parts, F.last("__here", ignorenulls=True).over(earlier).alias("__earlier"))
    return _with_blocks(rows, ends, parts).select(*df.columns, F.coalesce("__here", "__earlier").alias(out))
