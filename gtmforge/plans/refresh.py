"""Refresh of the warehouse: stage the carried objects, then publish the core layer.

Each object is an independent chain: its staging table is written (replacing
any earlier one, also when empty), and its core table is built from the
written staging table, so the core layer always equals what staging stored.
Chains run concurrently from a small thread pool; Spark schedules their jobs
side by side on the cluster.  A rerun replaces every table and never appends.

``rebuild`` builds only chosen tables: one table, a table with what it depends
on or with what depends on it, or a whole layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmforge.operators.layers import stage
from gtmforge.operators.setops import union_all
from gtmforge.plans.build import write_core, write_staging
from gtmforge.plans.model import DEFAULT_BUILT_AT, EXTENDED, table_name
from gtmforge.sources import contracts as C
from gtmforge.sources.raw import raw_path, read_raw
from gtmforge.sources.warehouse import database, ensure_database, inventory, row_counts, stored_tables

BUILT_LAYERS = ("staging", "core")


def select_tables(selector: str, contracts: Sequence[C.Contract]) -> list[tuple[str, C.Contract]]:
    """The (layer, contract) pairs that a selector names, dependencies first.

    A selector is a layer (``staging``, ``core``), a table name, ``+table`` for
    the table and what it depends on, or ``table+`` for the table and what
    depends on it.  A core table depends on the staging table of its object.
    """
    tables = [(layer, c) for layer in BUILT_LAYERS for c in contracts if layer == "staging" or c.core_name]
    if selector in BUILT_LAYERS:
        return [t for t in tables if t[0] == selector]
    name = selector.strip("+")
    chosen = [t for t in tables if table_name(t[1], t[0]) == name]
    if not chosen:
        raise ValueError(f"no table or layer is named {name!r}")
    (layer, contract), = chosen
    wanted = {layer} | ({"staging"} if selector.startswith("+") else set()) | (
        {"core"} if selector.endswith("+") else set())
    return [t for t in tables if t[1] is contract and t[0] in wanted]


def build_object(spark: SparkSession, raw_dir: str, contract: C.Contract, layers: Sequence[str] = BUILT_LAYERS, *,
                 built_at: str | None = None, location: str | None = None, prefix: str = "",
                 rank_first: bool = False, raw: DataFrame | None = None) -> list[tuple[str, str]]:
    """Write one object's staging table, then its core table from the stored staging table.

    ``layers`` limits what is written.  Returns (layer, table name) of each table.
    """
    written = []
    if "staging" in layers:
        if raw is None:
            raw = read_raw(spark, raw_dir, contract)
        write_staging(stage(raw, contract, rank_first=rank_first, to_store=True), contract,
                      location=location, prefix=prefix)
        written.append(("staging", table_name(contract, "staging")))
    if "core" in layers and contract.core_name:
        write_core(spark, contract, built_at, location=location, prefix=prefix)
        written.append(("core", table_name(contract, "core")))
    return written


def _carried(objects: Sequence[str], extended: bool) -> list[C.Contract]:
    return [C.contract(o) for o in objects] + [EXTENDED[o] for o in objects if extended and o in EXTENDED]


def rebuild(spark: SparkSession, raw_dir: str, selectors: Sequence[str], objects=C.CARRIED_OBJECTS, *,
            built_at: str | None = None, location: str | None = None, prefix: str = "", threads: int = 8,
            rank_first: bool = False, extended: bool = False,
            raw_frames: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild the tables that any of ``selectors`` names and leave all others untouched.

    Returns (layer, table_name, row_count) per rebuilt table.  See
    ``select_tables`` for selectors; an unknown name is an error before
    anything is written.  ``raw_frames`` supplies replicas that are not files.
    """
    contracts = _carried(objects, extended)
    chosen = {table for s in selectors for table in select_tables(s, contracts)}
    chains = [(c, [layer for layer in BUILT_LAYERS if (layer, c) in chosen]) for c in contracts]
    for layer in BUILT_LAYERS:
        ensure_database(spark, database(layer, prefix), location)

    def run(chain):
        contract, layers = chain
        return build_object(spark, raw_dir, contract, layers, built_at=built_at, location=location, prefix=prefix,
                            rank_first=rank_first, raw=(raw_frames or {}).get(contract.obj))

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        written = [table for tables in pool.map(run, [c for c in chains if c[1]]) for table in tables]
    return row_counts(spark, written, prefix)


def refresh(spark: SparkSession, raw_dir: str, objects=C.CARRIED_OBJECTS, **options) -> DataFrame:
    """Rebuild staging and core for ``objects``; returns (layer, table_name, row_count) per written table.

    Takes the options of ``rebuild``; ``extended`` also builds the tables with
    extra columns that some reports read, so that every report can run on the
    stored warehouse.
    """
    return rebuild(spark, raw_dir, BUILT_LAYERS, objects, **options)


def register_raw(spark: SparkSession, raw_dir: str, objects=C.CARRIED_OBJECTS, prefix: str = "") -> list[str]:
    """Register the raw replicas as external tables of the raw layer (metadata only, no copy)."""
    db = database("raw", prefix)
    ensure_database(spark, db)
    names = []
    for o in objects:
        c = C.contract(o)
        # Dropping an external table removes only its catalog entry, never the replica's files.
        spark.sql(f"DROP TABLE IF EXISTS {db}.{c.raw_name}")
        spark.sql(f"CREATE TABLE {db}.{c.raw_name} USING parquet LOCATION '{raw_path(raw_dir, c)}'")
        names.append(f"{db}.{c.raw_name}")
    return names


# --- Runs over a folder of raw replicas

def refresh_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full rebuild of the 12 carried objects with the published build time; row counts per table."""
    return refresh(spark, raw_dir, C.CARRIED_OBJECTS, built_at=DEFAULT_BUILT_AT)


def table_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw, staging and core tables with their row counts.

    Registers the raw replicas, and builds only those tables that are not stored yet.
    """
    register_raw(spark, raw_dir)
    expected = [(layer, table_name(c, layer)) for s in BUILT_LAYERS
                for layer, c in select_tables(s, _carried(C.CARRIED_OBJECTS, False))]
    stored = set(stored_tables(spark, BUILT_LAYERS))
    missing = [name for layer, name in expected if (layer, name) not in stored]
    if missing:
        rebuild(spark, raw_dir, missing, built_at=DEFAULT_BUILT_AT)
    return inventory(spark, ("raw", "staging", "core"))


# Selections that show each way to rebuild a part of the warehouse.
EXAMPLE_SELECTIONS = ("fct_opportunity", "+fct_opportunity", "stg_account+", "staging", "core")


def refresh_selection(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the whole warehouse, then rebuild parts of it; rows per selection and rebuilt table."""
    refresh(spark, raw_dir, built_at=DEFAULT_BUILT_AT)
    return union_all([rebuild(spark, raw_dir, [s], built_at=DEFAULT_BUILT_AT)
                      .select(F.lit(s).alias("selection"), "table_name", "row_count") for s in EXAMPLE_SELECTIONS])


def _refresh_counts_sql() -> str:
    from gtmforge.plans.tables import with_models
    names, parts = [], []
    for o in C.CARRIED_OBJECTS:
        c = C.contract(o)
        for layer, name in (("staging", c.staging_name), ("core", c.core_name)):
            if name:
                names.append(name)
                parts.append(f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {name}")
    return with_models(names, "\nUNION ALL\n".join(parts))


REFRESH_WAREHOUSE_SQL = _refresh_counts_sql()

REFRESH_SELECTION_SQL = f"""
SELECT s.selection, t.table_name, t.row_count
FROM ({REFRESH_WAREHOUSE_SQL}) AS t
JOIN (VALUES ('fct_opportunity', 'fct_opportunity'), ('+fct_opportunity', 'fct_opportunity'),
             ('+fct_opportunity', 'stg_opportunity'), ('stg_account+', 'stg_account'),
             ('stg_account+', 'dim_account'), ('staging', 'staging'), ('core', 'core')) AS s(selection, covers)
  ON s.covers IN (t.table_name, t.layer)
"""
