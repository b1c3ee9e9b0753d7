"""Join operators: lookups, polymorphic keys, orphans, as-of, fiscal periods and trees.

Broadcasts are used only where the broadcast side has a proven bound (for
example the rows referenced by a top-k result).  Everything else is left to
Catalyst and adaptive execution, which broadcast a side only when its measured
size is under the session's threshold and otherwise shuffle, splitting skewed
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmforge.operators.windows import last_in_group
from gtmforge.session import cut_lineage


def bounded_lookup(small: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left-join ``dim`` (unique on ``key``) onto a result known to be small, such as a top-k.

    The keys of the small side are broadcast to semi-join the dimension, so only
    the dimension rows it references (at most one per small row) are broadcast
    back.  Neither broadcast grows with the dimension.
    """
    keys = small.select(key).where(F.col(key).isNotNull()).distinct()
    referenced = dim.join(F.broadcast(keys), key, "left_semi")
    return small.join(F.broadcast(referenced), key, "left")


def lookup_first(frames: Sequence[DataFrame], key: str = "id") -> DataFrame:
    """Stack lookups with the same columns; for a key present in several, each column's first non-NULL value wins."""
    stacked = reduce(DataFrame.unionByName, [f.withColumn("__priority", F.lit(i)) for i, f in enumerate(frames)])
    return stacked.groupBy(key).agg(*[
        F.min_by(c, F.when(F.col(c).isNotNull(), F.col("__priority"))).alias(c) for c in frames[0].columns if c != key])


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str = "id") -> DataFrame:
    """Child rows whose non-NULL key matches no parent key."""
    parents = parent.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull())
    return (child.where(F.col(fk).isNotNull())
            .join(parents, F.col(fk) == F.col("__pk"), "left_anti"))


def stage_as_of(activities: DataFrame, changes: DataFrame, *, key: str = "opportunity_id",
                at: str = "activity_at", change_at: str = "change_date", change_id: str = "field_history_id",
                value: str = "new_value", out: str = "stage_at_activity", block: str = "month") -> DataFrame:
    """For each activity, the value of the latest change of its key at or before the activity time.

    Activities and changes are stacked into one time line per key and the last
    change is carried forward, so no activity is paired with more than its own
    row.  Time lines are cut into blocks of one ``block`` of time, and one row per
    key and block hands the last change on, so a key with very many activities is
    spread over as many tasks.  A change to NULL is a change.  At equal times a
    change sorts before the activity (a change at the same instant counts); equal
    change times go to the greatest change id.
    """
    act_cols = activities.columns
    change = F.struct(F.col(value).alias("value"))
    acts = activities.withColumns({"__kind": F.lit(1), "__cid": F.lit(None).cast("string"),
                                   "__change": F.lit(None).cast(changes.select(change.alias("c")).schema["c"].dataType)})
    chg = (changes.where(F.col(change_at).isNotNull())
           .select(*[(F.col(change_at) if c == at else F.col(key) if c == key
                      else F.lit(None).cast(activities.schema[c].dataType)).alias(c) for c in act_cols],
                   F.lit(0).alias("__kind"), F.col(change_id).alias("__cid"), change.alias("__change")))
    carried = last_in_group(acts.unionByName(chg), [key], [at, "__kind", "__cid"], "__change", "__last",
                            F.date_trunc(block, F.col(at)))
    return (carried.where(F.col("__kind") == 1)
            .select(*act_cols, F.when(F.col(at).isNotNull(), F.col("__last")["value"]).alias(out)))


def assign_period(df: DataFrame, date_col: str, periods: DataFrame, period_type: str, *,
                  cols: dict[str, str] | None = None, start: str = "start_date", end: str = "end_date",
                  type_col: str = "type", period_key: str = "id", out_key: str = "period_id") -> DataFrame:
    """Assign each row's date to the periods of one type that contain it (both ends inclusive).

    Periods are expanded to one row per day, which turns the range condition
    into an equi-join on the date; a date in no period keeps one row with NULL
    period columns.  Only one period type is used, since months, quarters and
    years overlap.
    """
    cols = cols or {}
    days = (periods.where(F.col(type_col) == F.lit(period_type))
            .where(F.col(start) <= F.col(end))
            .select(F.explode(F.sequence(F.col(start), F.col(end))).alias("__day"),
                    F.col(period_key).alias(out_key), *[F.col(c).alias(a) for c, a in cols.items()]))
    return df.join(days, F.col(date_col) == F.col("__day"), "left").drop("__day")


def closure(nodes: DataFrame, parent_col: str, *, key: str = "id", max_depth: int | None = None) -> DataFrame:
    """Transitive closure of a parent-pointer tree: ``(ancestor_id, descendant_id, depth)``.

    Includes each node with itself at depth 0.  A chain ends at a NULL or
    unknown parent and stops before revisiting a node, so cycles terminate.

    Built by pointer doubling: round k knows every ancestor closer than 2^k
    and each node's ancestor at exactly 2^k, and joins the two to get every
    ancestor closer than 2^(k+1).  A hierarchy of depth D needs about log2(D)
    rounds, each a join on one row per node.  A chain that enters a cycle only
    repeats nodes after its first repeat, so keeping each pair's smallest depth
    (and stopping once 2^k exceeds the node count) gives exactly the chain up
    to the repeat.  Each round is written to the session's checkpoint folder
    when one is named.
    """
    ids = nodes.select(F.col(key).alias("__node")).where(F.col("__node").isNotNull()).distinct()
    jump = (nodes.select(F.col(key).alias("__node"), F.col(parent_col).alias("__jump"))
            .where(F.col("__jump").isNotNull())
            .join(ids.select(F.col("__node").alias("__jump")), "__jump", "left_semi"))
    pairs = cut_lineage(ids.select(F.col("__node").alias("ancestor_id"), F.col("__node").alias("descendant_id"),
                                   F.lit(0).alias("depth")))
    jump = cut_lineage(jump)
    n_nodes = None
    step = 1
    while not jump.isEmpty() and (max_depth is None or step <= max_depth):
        # Ancestors at depth step + d of x are the ancestors at depth d of x's ancestor at distance step.
        further = (jump.join(pairs.withColumnRenamed("descendant_id", "__jump"), "__jump")
                   .select("ancestor_id", F.col("__node").alias("descendant_id"),
                           (F.col("depth") + F.lit(step)).alias("depth")))
        pairs = cut_lineage(pairs.unionByName(further)
                            .groupBy("ancestor_id", "descendant_id").agg(F.min("depth").alias("depth")))
        if n_nodes is None:
            n_nodes = ids.count()
        step *= 2
        if step > n_nodes:
            break
        jump = cut_lineage(jump.join(jump.select(F.col("__node").alias("__jump"), F.col("__jump").alias("__next")),
                                     "__jump")
                           .select("__node", F.col("__next").alias("__jump")))
    if max_depth is not None:
        pairs = pairs.where(F.col("depth") <= max_depth)
    return pairs.select("ancestor_id", "descendant_id", F.col("depth").cast("int"))


def subtree_totals(nodes: DataFrame, parent_col: str, measures: Sequence[str], *, key: str = "id") -> DataFrame:
    """``key, subtree_size`` and the sum of each measure over every node's subtree, the node included.

    ``nodes`` has one row per key with its parent and its own measures (NULL adds
    nothing; a sum over nothing is NULL).  Chains end at a NULL or unknown parent, and a node on a cycle counts
    once for every node that reaches it.

    In round k each node adds its partial sum to its ancestor 2^k steps up, so
    a tree of depth D takes log2(D) rounds over one row per node, however many
    ancestors the nodes have.  Sums would count the nodes of a cycle again and again; these nodes and
    those below them, which are rare faults of the data, go through ``closure`` instead.
    """
    own = nodes.select(F.col(key).alias("__node"), F.col(parent_col).alias("__jump"), F.lit(1).alias("subtree_size"),
                       *measures).where(F.col("__node").isNotNull())
    size = own.count()
    ids = own.select("__node")
    links = cut_lineage(own.select("__node", "__jump").join(ids.withColumnRenamed("__node", "__jump"), "__jump", "left_semi"))
    sums = cut_lineage(own.drop("__jump"))
    totals = ["subtree_size", *measures]
    jump, step = links, 1
    while step <= size and not jump.isEmpty():
        passed = jump.join(sums, "__node").drop("__node").withColumnRenamed("__jump", "__node")
        sums = cut_lineage(sums.unionByName(passed).groupBy("__node").agg(*[F.sum(t).alias(t) for t in totals]))
        jump = cut_lineage(jump.join(jump.select(F.col("__node").alias("__jump"), F.col("__jump").alias("__next")), "__jump")
                           .select("__node", F.col("__next").alias("__jump")))
        step *= 2
    # Whoever still has an ancestor more steps up than there are nodes leads into a cycle.
    looping = jump.select("__node")
    if not looping.isEmpty():
        inside = closure(links.join(looping, "__node", "left_semi"), "__jump", key="__node").select(
            F.col("ancestor_id").alias("__top"), F.col("descendant_id").alias("__node"))
        redone = (inside.join(own.drop("__jump"), "__node").groupBy("__top").agg(*[F.sum(t).alias(t) for t in totals])
                  .withColumnRenamed("__top", "__node"))
        sums = sums.join(looping, "__node", "left_anti").unionByName(redone)
    return sums.select(F.col("__node").alias(key), F.col("subtree_size").cast("bigint").alias("subtree_size"), *measures)


def hierarchy_rollup(nodes: DataFrame, parent_col: str, facts: DataFrame, fact_key: str, measures: dict) -> DataFrame:
    """Totals of fact measures over each node's subtree.

    Facts are first aggregated per node (``fact_key``).  ``measures`` maps an
    output name to an aggregate over the facts; each is summed over the subtree.
    """
    per_node = facts.groupBy(F.col(fact_key).alias("__fact")).agg(*[agg.alias(name) for name, agg in measures.items()])
    tree = nodes.select("id", parent_col).join(per_node, F.col("id") == F.col("__fact"), "left").drop("__fact")
    return subtree_totals(tree, parent_col, list(measures))
