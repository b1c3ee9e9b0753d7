"""The two table shapes of the warehouse: staging and core.

Staging filters a raw replica, keeps the newest surviving version per record and
projects the contract's columns.  Core republishes a staged table with a build
stamp.  Every staging and core table is one of these two functions applied with
a contract, so the warehouse has no per-table code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmforge.operators.cleaning import (DEFAULT_TEST_PATTERNS, drop_deleted, drop_test_records, latest, latest_whole,
                                         stamp)
from gtmforge.sources.contracts import HARD_DELETE, ID, LAST_SYNCED, SYNCED, Contract


def project(df: DataFrame, pairs) -> DataFrame:
    """Keep ``(source, output)`` column pairs in order, renaming where they differ.

    The projection is sent as one list of expressions, which keeps building
    plans for wide tables (more than a hundred columns) cheap.
    """
    return df.selectExpr(*[f"`{src}`" if src == out else f"`{src}` AS `{out}`" for src, out in pairs])


def apply_filters(df: DataFrame, contract: Contract, test_patterns=DEFAULT_TEST_PATTERNS) -> DataFrame:
    """Row filters of a contract: delete flags, test-record names and the optional row filter."""
    df = drop_deleted(df, contract.delete_flags)
    if contract.test_name_column:
        df = drop_test_records(df, contract.test_name_column, test_patterns)
    if contract.row_filter:
        col, value = contract.row_filter
        df = df.where(F.col(col) == F.lit(value))
    return df


def stage(raw: DataFrame, contract: Contract, *, rank_first: bool = False,
          test_patterns=DEFAULT_TEST_PATTERNS, to_store: bool = False) -> DataFrame:
    """Clean a raw replica into its staging table.

    By default filters run before the newest version is chosen, so when the
    newest version is deleted or a test record, the newest surviving older
    version is kept.  ``rank_first=True`` chooses the newest version first and
    then filters, which is the right reading of a true change log.
    ``to_store`` plans the same rows for a write of the whole table.
    """
    pairs = [(c, contract.output_name(c)) for c, _ in contract.business_columns]
    pairs += [(SYNCED, LAST_SYNCED), (HARD_DELETE, HARD_DELETE)]
    if to_store and not rank_first:
        return latest_whole(project(apply_filters(raw, contract, test_patterns), pairs), contract.key, LAST_SYNCED)
    if rank_first:
        df = apply_filters(latest(raw, (ID,), SYNCED), contract, test_patterns)
    else:
        df = latest(apply_filters(raw, contract, test_patterns), (ID,), SYNCED)
    return project(df, pairs)


def to_core(staged: DataFrame, contract: Contract, built_at: str | None = None) -> DataFrame:
    """Publish a staged table as its core table: same rows, build stamp, contract tail."""
    cols = contract.core_columns()
    return project(stamp(staged, built_at), [(c, c) for c in cols])
