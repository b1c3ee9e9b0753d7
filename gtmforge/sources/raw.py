"""Reading the raw replicas that the replication feed lands as Parquet.

Raw schemas grow on their own as the CRM gains fields, so a reader never
relies on column positions: it checks that every column a contract lists is
present with its declared type, and fails loudly otherwise.  Unlisted columns
are left for Catalyst's column pruning to drop at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gtmforge.sources.contracts import Contract


class ContractError(ValueError):
    """A raw table does not carry a column its contract lists, or carries it with another type."""


def check_columns(schema: T.StructType, required: list[tuple[str, T.DataType]], table: str) -> None:
    have = {f.name: f.dataType for f in schema.fields}
    missing = [c for c, _ in required if c not in have]
    wrong = [f"{c} is {have[c].simpleString()}, declared {t.simpleString()}"
             for c, t in required if c in have and have[c] != t]
    if missing or wrong:
        parts = []
        if missing:
            parts.append("missing columns: " + ", ".join(missing))
        if wrong:
            parts.append("type mismatches: " + "; ".join(wrong))
        raise ContractError(f"{table}: " + "; ".join(parts))


def declared_schema(contract: Contract) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in contract.raw_columns()])


def raw_path(raw_dir: str, contract: Contract) -> str:
    return os.path.join(raw_dir, f"{contract.raw_name}.parquet")


def read_raw(spark: SparkSession, raw_dir: str, contract: Contract) -> DataFrame:
    """Read one raw replica from ``raw_dir`` and check it against its contract."""
    df = spark.read.parquet(raw_path(raw_dir, contract))
    check_columns(df.schema, contract.raw_columns(), contract.raw_name)
    return df


def read_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read a raw table that has no contract, such as a replica read for an audit."""
    return spark.read.parquet(os.path.join(raw_dir, f"{name}.parquet"))
