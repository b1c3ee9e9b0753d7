"""Extending and combining the warehouse: more test patterns, several sources, new objects, derived labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmforge.functions.columns import email_direction
from gtmforge.operators.layers import stage, to_core
from gtmforge.operators.setops import union_all
from gtmforge.plans.model import DEFAULT_BUILT_AT, Warehouse
from gtmforge.plans.tables import staging_sql, with_models
from gtmforge.sources import contracts as C

# Name fragments that the contributor guide suggests treating as test records.
EXTENDED_TEST_PATTERNS = ("hogwarts", "test")


def stage_accounts_without_tests(wh, patterns: Sequence[str] = EXTENDED_TEST_PATTERNS) -> DataFrame:
    """Stage accounts excluding several test-name patterns at once (substring matches, case-insensitive)."""
    return stage(wh.raw("account"), C.ACCOUNT, rank_first=getattr(wh, "rank_first", False), test_patterns=patterns)


def union_sources(frames: Mapping[str, DataFrame], key_cols: Sequence[str], sep: str = ":") -> DataFrame:
    """Stack one table from several source systems with a ``source_system`` column.

    Primary and foreign keys in ``key_cols`` get the source name as a prefix so
    records of different systems cannot collide; NULL keys stay NULL.  Columns
    missing from a source are filled with NULLs.
    """
    parts = []
    for source, df in frames.items():
        cols = [F.when(F.col(c).isNotNull(), F.concat(F.lit(source + sep), F.col(c))).alias(c)
                if c in key_cols else F.col(c) for c in df.columns]
        parts.append(df.select(F.lit(source).alias("source_system"), *cols))
    if not parts:
        raise ValueError("no sources given")
    return union_all(parts, allow_missing=True)


def custom_object_tables(raw: DataFrame, contract: C.Contract, built_at: str | None = DEFAULT_BUILT_AT,
                         rank_first: bool = False) -> tuple[DataFrame, DataFrame]:
    """Staging and core tables of a new replicated object described by ``contract``."""
    staged = stage(raw, contract, rank_first=rank_first)
    return staged, to_core(staged, contract, built_at)


def mail_task_directions(wh, rules=None) -> DataFrame:
    """Mail tasks labelled Inbound, Outbound or Unknown by ordered rules over subject and call type."""
    label = email_direction() if rules is None else email_direction(rules)
    mail = F.lower(F.regexp_replace(F.col("type"), r"^\s+|\s+$", "")) == F.lit("email")
    return (wh.core("task").where(mail)
            .select(F.col("id").alias("task_id"), "subject", "call_type", label.alias("email_direction")))


# --- Runs over a folder of raw replicas

def filter_test_patterns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stage_accounts_without_tests(Warehouse(spark, raw_dir))


def email_direction_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return mail_task_directions(Warehouse(spark, raw_dir))


FILTER_TEST_PATTERNS_SQL = staging_sql(C.ACCOUNT, EXTENDED_TEST_PATTERNS)

EMAIL_DIRECTION_SQL = with_models(["fct_task"], r"""
SELECT id AS task_id, subject, call_type,
       CASE WHEN coalesce(regexp_matches(subject, '(?i)^\s*(email:\s*)?(re|fw|fwd)\s*:'), false) THEN 'Inbound'
            WHEN coalesce(regexp_matches(subject, '(?i)\b(inbound|received|reply from)\b'), false) THEN 'Inbound'
            WHEN coalesce(regexp_matches(subject, '(?i)^\s*(email|sent|outbound)\s*:'), false) THEN 'Outbound'
            WHEN coalesce(regexp_matches(call_type, '(?i)^\s*inbound\s*$'), false) THEN 'Inbound'
            WHEN coalesce(regexp_matches(call_type, '(?i)^\s*outbound\s*$'), false) THEN 'Outbound'
            ELSE 'Unknown' END AS email_direction
FROM fct_task WHERE lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'email'
""")
