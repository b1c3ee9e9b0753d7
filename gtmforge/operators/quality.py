"""Data checks.  Each returns the failing rows, so an empty result is a pass.

``run_checks`` evaluates many checks as one job: each check's failures are
counted by a distributed aggregate and only the one-row summaries are stacked,
so nothing but a small table of counts ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gtmforge.operators.joins import orphans
from gtmforge.operators.setops import build_in_parallel, union_all


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their counts (``n_records``)."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def duplicates(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once, counting the NULL key as one group (``duplicate_count``)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str = "id",
                  where: Column | None = None) -> DataFrame:
    """Child rows (optionally filtered first) whose non-NULL key matches no parent value."""
    if where is not None:
        child = child.where(where)
    return orphans(child, col, parent, field)


def accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Values outside an accepted list, with row counts (``n_rows``); NULL passes.

    A NULL in the list is removed first: ``NOT IN`` with a NULL member is never
    true, which would make the check impossible to fail.
    """
    allowed = [v for v in values if v is not None]
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_rows")))


def expression_is_true(df: DataFrame, expr: Column | str) -> DataFrame:
    """Rows for which the expression is false; a NULL result passes."""
    e = F.expr(expr) if isinstance(expr, str) else expr
    return df.where(~e)


def row_loss(raw: DataFrame, staged: DataFrame, max_lost: int = 150) -> DataFrame:
    """One row comparing raw and staged counts; status is 'pass' within ``max_lost`` rows, else 'error'.

    Both counts come from one aggregate over the two inputs stacked, so no join is needed.
    """
    sides = (raw.select(F.lit(1).alias("__r"), F.lit(0).alias("__s"))
             .unionByName(staged.select(F.lit(0).alias("__r"), F.lit(1).alias("__s"))))
    counts = sides.agg(F.coalesce(F.sum("__r"), F.lit(0)).cast("bigint").alias("raw_rows"),
                       F.coalesce(F.sum("__s"), F.lit(0)).cast("bigint").alias("staged_rows"))
    return counts.select("raw_rows", "staged_rows", (F.col("raw_rows") - F.col("staged_rows")).alias("lost_rows"),
                         F.when(F.col("staged_rows") >= F.col("raw_rows") - F.lit(max_lost), F.lit("pass"))
                         .otherwise(F.lit("error")).alias("status"))


def exactly_one(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where ``a`` and ``b`` are both NULL or both set; empty strings count as set."""
    return df.where(F.col(a).isNull() == F.col(b).isNull())


@dataclass(frozen=True)
class Check:
    """One declared check: the failing rows of a table, graded by severity when any exist."""

    name: str
    table: str
    kind: str
    failing: Callable[[], DataFrame]
    severity: str = "error"
    # Some checks fail when a count passes a threshold rather than when any row fails.
    failure_count: Callable[[DataFrame], Column] | None = None

    def summary(self) -> DataFrame:
        rows = self.failing()
        counted = rows.agg((self.failure_count(rows) if self.failure_count else F.count(F.lit(1))).alias("failures"))
        return counted.select(F.lit(self.name).alias("check_name"), F.lit(self.table).alias("table_name"),
                              F.lit(self.kind).alias("kind"), F.lit(self.severity).alias("severity"),
                              F.col("failures").cast("bigint").alias("failures"))


@dataclass(frozen=True)
class NotNullChecks:
    """Not-null checks on several columns of one table, counted in a single pass over it."""

    table: str
    frame: Callable[[], DataFrame]
    columns: tuple[str, ...]
    severity: str = "error"
    kind: str = "not_null"

    def summary(self) -> DataFrame:
        df = self.frame()
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"__n{i}") for i, c in enumerate(self.columns)])
        pairs = ", ".join(f"'not_null_{self.table}_{c}', __n{i}" for i, c in enumerate(self.columns))
        return counts.selectExpr(f"stack({len(self.columns)}, {pairs}) AS (check_name, failures)").select(
            "check_name", F.lit(self.table).alias("table_name"), F.lit(self.kind).alias("kind"),
            F.lit(self.severity).alias("severity"), F.col("failures").cast("bigint").alias("failures"))


@dataclass(frozen=True)
class KeyChecks:
    """A table's key checks (not NULL and unique) and not-null checks on other columns, in one pass.

    Rows are first counted per key value with partial aggregation, then the
    per-key counts are summed, so the whole group of checks costs one shuffle
    of at most one row per key and map task.  ``kinds`` limits the group to its
    unique or its not-null checks; the latter alone need no shuffle.
    """

    table: str
    frame: Callable[[], DataFrame]
    key: str = "id"
    not_null: tuple[str, ...] = ()
    severity: str = "error"
    kinds: tuple[str, ...] = ("not_null", "unique")

    @property
    def kind(self) -> str:
        return self.kinds[0] if len(self.kinds) == 1 else "key"

    def summary(self) -> DataFrame:
        df = self.frame()
        required = (self.key, *self.not_null) if "not_null" in self.kinds else ()
        nulls = [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(required)]
        rows = [(f"not_null_{self.table}_{c}", "not_null", f"__n{i}") for i, c in enumerate(required)]
        if "unique" in self.kinds:
            rows.append((f"unique_{self.table}_{self.key}", "unique", "__repeated"))
            per_key = df.groupBy(self.key).agg(F.count(F.lit(1)).alias("__rows"), *nulls)
            totals = per_key.agg(F.count_if(F.col(self.key).isNotNull() & (F.col("__rows") > 1)).alias("__repeated"),
                                 *[F.coalesce(F.sum(f"__n{i}"), F.lit(0)).alias(f"__n{i}") for i in range(len(nulls))])
        else:
            totals = df.agg(*nulls)
        parts = ", ".join(f"'{name}', '{kind}', CAST({col} AS BIGINT)" for name, kind, col in rows)
        return totals.selectExpr(f"stack({len(rows)}, {parts}) AS (check_name, kind, failures)").select(
            "check_name", F.lit(self.table).alias("table_name"), "kind", F.lit(self.severity).alias("severity"),
            "failures")


def choose_checks(checks: Sequence, select: Callable | None = None, kinds: Sequence[str] | None = None) -> list:
    """The checks of the given kinds for which ``select`` is true; a group keeps its matching part.

    ``select`` sees each kind of a group by itself, so ``lambda c: c.kind == "unique"`` works
    on groups too.  A kind that no check has is an error.
    """
    single = [(c, replace(c, kinds=(k,))) for c in checks if isinstance(c, KeyChecks) for k in c.kinds]
    single += [(c, c) for c in checks if not isinstance(c, KeyChecks)]
    known = {part.kind for _, part in single}
    unknown = set(kinds or ()) - known
    if unknown:
        raise ValueError(f"no check is of kind {', '.join(sorted(unknown))}; kinds are {', '.join(sorted(known))}")
    kept = [(c, part) for c, part in single if (kinds is None or part.kind in kinds) and (select is None or select(part))]
    chosen = []
    for c in checks:
        parts = [part for group, part in kept if group is c]
        if parts:
            chosen.append(replace(c, kinds=tuple(p.kind for p in parts)) if isinstance(c, KeyChecks) else c)
    return chosen


def graded(summaries: DataFrame) -> DataFrame:
    """Add ``status``: 'pass' without failures, otherwise the check's severity."""
    return summaries.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def run_checks(checks: Sequence, select: Callable | None = None, kinds: Sequence[str] | None = None) -> DataFrame:
    """Evaluate checks; one row each with failures and 'pass', 'warn' or 'error'.

    ``kinds`` and ``select`` choose among them as in ``choose_checks``, for
    example ``kinds=["unique"]`` or ``lambda c: c.table == "stg_opportunity"``.
    """
    chosen = choose_checks(checks, select, kinds)
    if not chosen:
        raise ValueError("no checks selected")
    return graded(union_all(build_in_parallel(lambda c: c.summary(), chosen)))
