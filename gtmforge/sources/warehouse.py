"""Writing and reading warehouse tables in the session catalog.

Each layer lives in its own database.  A write replaces the table, also when
the result is empty, and stores table and column descriptions with it.  Every
build goes to a folder of its own under ``<database location>/<table>``; when
it is complete, the catalog entry moves there.  Readers of an earlier build and
other builds of the same table are never disturbed, and a failed build leaves
the table as it was.  Earlier builds stay on disk until a storage policy
expires them.  Databases may be given a shared location; by default they live
under the session's warehouse directory.

Measures such as the row count are taken while a build is written and kept as
properties of its table, so that listing or checking a table reads no data.
"""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gtmforge.operators.setops import union_all

LAYER_DATABASES = {"raw": "gtm_raw", "staging": "gtm_staging", "core": "gtm_core", "mart": "gtm_mart"}

# Table properties: the build that the table shows, and what was measured while it was written.
BUILD = "gtmforge.build"
MEASURE = "gtmforge.measure."
ROWS = "rows"

# Threads of one process change a table's catalog entry one after another.
_catalog_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)


def database(layer: str, prefix: str = "") -> str:
    return prefix + LAYER_DATABASES.get(layer, layer)


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location.rstrip('/')}/{name}.db'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")


def with_column_comments(df: DataFrame, comments: dict[str, str] | None) -> DataFrame:
    """Attach column descriptions as field metadata, which table writes store as column comments."""
    if not comments:
        return df
    fields = [T.StructField(f.name, f.dataType, f.nullable,
                            {**f.metadata, "comment": comments[f.name]} if f.name in comments else f.metadata)
              for f in df.schema.fields]
    return df.to(T.StructType(fields))


def quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _columns(schema: T.StructType) -> list[tuple]:
    return [(f.name, f.dataType, f.metadata.get("comment")) for f in schema.fields]


def publish(spark: SparkSession, qualified: str, path: str, schema: T.StructType, *,
            description: str | None = None, measures: dict[str, int] | None = None) -> None:
    """Let the catalog entry ``qualified`` show the complete Parquet files in ``path``.

    An entry with the same columns is moved in one step.  Otherwise it is
    created anew; only the entry of an external table is ever dropped, which
    leaves its files in place.
    """
    build = path.rstrip("/").rsplit("/", 1)[-1]
    properties = {BUILD: build, **{MEASURE + k: v for k, v in (measures or {}).items()}}
    listed = ", ".join(f"'{k}' = '{quoted(str(v))}'" for k, v in properties.items())
    with _catalog_locks[qualified]:
        exists = spark.catalog.tableExists(qualified)
        if exists and _columns(spark.table(qualified).schema) == _columns(schema):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{quoted(path)}'")
        else:
            if exists:
                if spark.catalog.getTable(qualified).tableType != "EXTERNAL":
                    raise ValueError(f"{qualified} is not an external table; it would lose its files")
                spark.sql(f"DROP TABLE {qualified}")
            spark.catalog.createTable(qualified, path, "parquet", schema)
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({listed})")
        if description:
            spark.sql(f"COMMENT ON TABLE {qualified} IS '{quoted(description)}'")


def write_table(df: DataFrame, layer: str, name: str, *, description: str | None = None,
                column_comments: dict[str, str] | None = None, location: str | None = None,
                prefix: str = "", measures: dict[str, Column] | None = None) -> str:
    """Replace table ``name`` in the layer's database with ``df``; returns the qualified name.

    ``measures`` are aggregates over ``df``, such as counts of NULLs, that Spark
    computes while it writes; ``table_measures`` returns them with the row count.
    """
    spark = df.sparkSession
    db = database(layer, prefix)
    ensure_database(spark, db, location)
    qualified = f"{db}.{name}"
    path = f"{spark.catalog.getDatabase(db).locationUri.rstrip('/')}/{name}/build-{uuid.uuid4().hex}"
    df = with_column_comments(df, column_comments)
    seen = Observation()
    taken = {ROWS: F.count(F.lit(1)), **(measures or {})}
    df.observe(seen, *[m.cast("bigint").alias(k) for k, m in taken.items()]).write.parquet(path)
    publish(spark, qualified, path, df.schema, description=description, measures=seen.get)
    return qualified


def table_measures(spark: SparkSession, qualified: str) -> dict[str, int]:
    """What was measured while the table's present files were written; empty for files written elsewhere."""
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
    where = [r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
             if r.col_name == "Location"]
    if BUILD not in properties or not where or not where[-1].rstrip("/").endswith(f"/{properties[BUILD]}"):
        return {}
    return {k[len(MEASURE):]: int(v) for k, v in properties.items() if k.startswith(MEASURE)}


def read_model(spark: SparkSession, layer: str, name: str, prefix: str = "") -> DataFrame:
    """Read a table that an earlier build wrote."""
    return spark.table(f"{database(layer, prefix)}.{name}")


def table_comments(spark: SparkSession, qualified: str) -> tuple[str | None, dict[str, str]]:
    """The stored table description and column descriptions of a written table."""
    table = spark.catalog.getTable(qualified)
    cols = {c.name: c.description for c in spark.catalog.listColumns(qualified) if c.description}
    return table.description, cols


def row_counts(spark: SparkSession, tables: list[tuple[str, str]], prefix: str = "") -> DataFrame:
    """``(layer, table_name, row_count)`` of stored tables given as (layer, name) pairs.

    Counts come from what the build stored.  Only tables written elsewhere, such
    as registered replicas, are counted now, in one job that reads no columns.
    """
    known, unknown = [], []
    for layer, name in tables:
        qualified = f"{database(layer, prefix)}.{name}"
        rows = table_measures(spark, qualified).get(ROWS)
        if rows is None:
            unknown.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
                           .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"))
        else:
            known.append((layer, name, rows))
    if unknown:
        known += [tuple(r) for r in union_all(unknown).collect()]
    return spark.createDataFrame(known, "layer string, table_name string, row_count bigint")


def stored_tables(spark: SparkSession, layers=("staging", "core"), pattern: str | None = None,
                  prefix: str = "") -> list[tuple[str, str]]:
    """(layer, name) of the tables in the chosen layers, optionally filtered by a ``*`` wildcard pattern."""
    found = []
    for layer in layers:
        db = database(layer, prefix)
        if spark.catalog.databaseExists(db):
            like = f" LIKE '{quoted(pattern)}'" if pattern else ""
            found += sorted((layer, r.tableName) for r in spark.sql(f"SHOW TABLES IN {db}{like}").collect()
                            if not r.isTemporary)
    return found


def inventory(spark: SparkSession, layers=("staging", "core"), pattern: str | None = None,
              prefix: str = "") -> DataFrame:
    """Tables of the chosen layers with their row counts; see ``stored_tables`` and ``row_counts``."""
    return row_counts(spark, stored_tables(spark, layers, pattern, prefix), prefix)
