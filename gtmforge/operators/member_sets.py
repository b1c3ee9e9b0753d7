"""Exact sets of members that can be merged, for distinct counts that roll up.

Distinct counts of parts cannot be added.  Here every member has a number, and
a group's set is a few bitmaps of 32,768 numbers each, which Spark's bitmap
aggregates build, merge and count.  A merge reads bitmaps, never the members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmforge.session import cut_lineage


def member_sets(rows: DataFrame, group: str, member: str, label: str) -> DataFrame:
    """``group, label, part, bits``: the distinct members of each group and label; NULL groups and members have none.

    Members of one group get neighbouring numbers where they can, so that a small group fills few bitmaps.
    """
    pairs = rows.select(group, label, member).where(F.col(group).isNotNull() & F.col(member).isNotNull()).distinct()
    first = pairs.groupBy(member).agg(F.min(group).alias("__first"))
    # Numbers depend on the partitions, so they are written before anything reads them twice.
    numbers = cut_lineage(first.repartitionByRange("__first", member).sortWithinPartitions("__first", member)
                          .select(member, F.monotonically_increasing_id().alias("__number")))
    return pairs.join(numbers, member).groupBy(group, label, F.bitmap_bucket_number("__number").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__number")).alias("bits"))


def subtree_sets(sets: DataFrame, group: str, label: str, nodes: DataFrame, parent_col: str, key: str = "id") -> DataFrame:
    """The ``member_sets`` of every node's subtree, the node included; groups that are no node are left out.

    In round k each node hands its set to its ancestor 2^k steps up.  Merging a set twice changes
    nothing, so nodes on a cycle need no special way: each gets the members of all that lead to it.
    """
    ids = nodes.select(F.col(key).alias(group)).where(F.col(group).isNotNull()).distinct()
    size = ids.count()
    jump = cut_lineage(nodes.select(F.col(key).alias(group), F.col(parent_col).alias("__up"))
                       .join(ids.withColumnRenamed(group, "__up"), "__up", "left_semi"))
    merged, step = cut_lineage(sets.join(ids, group, "left_semi")), 1
    while step <= size and not jump.isEmpty():
        passed = jump.join(merged, group).drop(group).withColumnRenamed("__up", group)
        merged = cut_lineage(merged.unionByName(passed).groupBy(group, label, "part").agg(F.bitmap_or_agg("bits").alias("bits")))
        jump = cut_lineage(jump.join(jump.select(F.col(group).alias("__up"), F.col("__up").alias("__next")), "__up")
                           .select(group, F.col("__next").alias("__up")))
        step *= 2
    return merged


def set_sizes(sets: DataFrame, group: str, label: str, sizes: dict[str, str]) -> DataFrame:
    """``group`` and the number of members under each label; ``sizes`` maps output names to labels."""
    return sets.groupBy(group).agg(*[
        F.sum(F.when(F.col(label) == value, F.bitmap_count("bits")).otherwise(F.lit(0))).alias(name)
        for name, value in sizes.items()])
