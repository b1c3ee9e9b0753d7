"""Row-level cleaning of replicated tables: deletes, test records and superseded versions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gtmforge.sources.contracts import BUILT_AT, ID, SYNCED

# Name fragments that mark test records in the CRM, matched case-insensitively.
DEFAULT_TEST_PATTERNS = ("hogwarts",)


def drop_deleted(df: DataFrame, flags: Iterable[str]) -> DataFrame:
    """Drop rows where any of the delete flags is true; a NULL flag counts as live.

    Written as ``flag IS NULL OR flag = false`` so the Parquet reader can skip
    row groups whose statistics show only deleted rows.
    """
    for flag in flags:
        df = df.where(F.col(flag).isNull() | (F.col(flag) == F.lit(False)))
    return df


def matches(column: Column | str, pattern: str) -> Column:
    """True when the lower-cased value contains ``pattern``; NULL when the value is NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(c).contains(pattern.lower())


def drop_test_records(df: DataFrame, column: str, patterns: Sequence[str] = DEFAULT_TEST_PATTERNS) -> DataFrame:
    """Drop rows whose name contains any test pattern, and rows whose name is NULL.

    A NULL name makes the exclusion test NULL, which a filter treats as false,
    so unnamed records are dropped along with test records.
    """
    keep = None
    for p in patterns:
        cond = ~matches(column, p)
        keep = cond if keep is None else keep & cond
    return df if keep is None else df.where(keep)


def field_changes(df: DataFrame, field_col: str, value: str) -> DataFrame:
    """Keep change-log rows for exactly one field name (case-sensitive)."""
    return df.where(F.col(field_col) == F.lit(value))


def latest(df: DataFrame, keys: Sequence[str] = (ID,), order_col: str = SYNCED,
           tiebreak: Sequence[str] = ()) -> DataFrame:
    """Keep the newest row per key; a NULL version time ranks below every time.

    ``row_number() == 1`` lets Catalyst insert a partial per-key limit before
    the shuffle, so each map task ships at most one row per key, even for a
    key with very many versions.
    """
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__version_rank", F.row_number().over(w))
              .where(F.col("__version_rank") == 1)
              .drop("__version_rank"))


def latest_whole(df: DataFrame, key: str = ID, order_col: str = SYNCED) -> DataFrame:
    """``latest`` for wide rows that are stored with all their columns.

    The columns move as one struct, so no step before the last handles them one
    by one.  Rows are sorted by the key's hash before the key: record ids begin
    alike, so comparing them would read the rows themselves.  A join by key
    needs another shuffle afterwards, which ``latest`` avoids.
    """
    rows = df.select(F.xxhash64(key).alias("__hash"), F.col(key).alias("__key"), F.col(order_col).alias("__version"),
                     F.struct("*").alias("__row"))
    return latest(rows, ("__hash", "__key"), "__version").select("__row.*")


def stamp(df: DataFrame, built_at: str | None = None) -> DataFrame:
    """Append the build time: one value for the whole table build."""
    value = F.localtimestamp() if built_at is None else F.lit(built_at).cast("timestamp_ntz")
    return df.withColumn(BUILT_AT, value)
