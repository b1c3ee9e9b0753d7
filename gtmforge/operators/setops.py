"""Stacking many DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_all(frames: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Stack frames by column name.

    Frames are combined pairwise in a balanced tree, so building a stack of
    many small results (one per check or per table) analyses each branch a
    logarithmic number of times instead of once per later branch.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    while len(frames) > 1:
        nxt = [frames[i].unionByName(frames[i + 1], allowMissingColumns=allow_missing)
               for i in range(0, len(frames) - 1, 2)]
        if len(frames) % 2:
            nxt.append(frames[-1])
        frames = nxt
    return frames[0]


def stack_labelled(frames: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Stack results that share columns, each with a literal label."""
    from pyspark.sql import functions as F
    return union_all([df.select(F.lit(label).alias(label_col), *df.columns) for label, df in frames.items()])


def build_in_parallel(build, items, threads: int = 8) -> list:
    """Build one plan per item from a small thread pool, keeping the item order.

    Constructing a DataFrame reads file footers and analyses its plan; for
    jobs that stack one result per table, doing this for all tables at once
    overlaps those round trips.  No data is computed here.
    """
    from concurrent.futures import ThreadPoolExecutor
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(items)))) as pool:
        return list(pool.map(build, items))
