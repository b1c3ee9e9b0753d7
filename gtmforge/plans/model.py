"""The warehouse as a set of lazily built DataFrames.

``Warehouse`` derives every staging and core table from a folder of raw
replicas on demand.  Nothing is cached or collected: each accessor returns a
new logical plan, and Catalyst prunes columns, pushes filters to the Parquet
scans and reuses identical exchanges within a query.  ``StoredWarehouse`` has
the same accessors over tables an earlier refresh wrote, so reports run
unchanged on either.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from gtmforge.operators.layers import stage, to_core
from gtmforge.sources import contracts as C
from gtmforge.sources.raw import check_columns, read_raw, read_table
from gtmforge.sources.warehouse import read_model

# Build time and reporting date that the published reports are pinned to.
DEFAULT_BUILT_AT = "2025-01-08 00:00:00"
DEFAULT_AS_OF = "2025-01-01"

EXTENDED = {"opportunity": C.OPPORTUNITY_EXTENDED, "lead": C.LEAD_EXTENDED}


def resolve_contract(obj: str, extended: bool = False) -> C.Contract:
    if extended:
        if obj not in EXTENDED:
            raise KeyError(f"object {obj!r} has no extended contract")
        return EXTENDED[obj]
    return C.contract(obj)


def table_name(contract: C.Contract, layer: str) -> str:
    """The stored table's name; a contract that carries extra columns has a table of its own."""
    return ((contract.core_name if layer == "core" else contract.staging_name)
            + ("_extended" if contract.extension else ""))


class Warehouse:
    """Staging and core tables computed from the raw replicas in ``raw_dir``."""

    def __init__(self, spark: SparkSession, raw_dir: str, built_at: str | None = DEFAULT_BUILT_AT,
                 rank_first: bool = False, raw_frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.built_at = built_at
        self.rank_first = rank_first
        # Raw replicas supplied as DataFrames (for example landed elsewhere) instead of files in raw_dir.
        self.raw_frames = dict(raw_frames or {})
        # DataFrames are immutable plans, so one instance per table serves every report that reads it;
        # this memo holds plans only, never data.
        self._plans: dict[tuple, DataFrame] = {}
        self._locks: dict[tuple, threading.Lock] = {}
        self._guard = threading.Lock()

    def _memo(self, key: tuple, build) -> DataFrame:
        # Plans may be requested from several threads at once; each is built once.
        with self._guard:
            lock = self._locks.setdefault(key, threading.Lock())
        with lock:
            if key not in self._plans:
                self._plans[key] = build()
            return self._plans[key]

    def raw(self, obj: str, extended: bool = False) -> DataFrame:
        c = resolve_contract(obj, extended)

        def build():
            if obj in self.raw_frames:
                df = self.raw_frames[obj]
                check_columns(df.schema, c.raw_columns(), c.raw_name)
                return df
            return read_raw(self.spark, self.raw_dir, c)
        return self._memo(("raw", obj, extended), build)

    def raw_table(self, name: str) -> DataFrame:
        return self._memo(("table", name), lambda: read_table(self.spark, self.raw_dir, name))

    def staged(self, obj: str, extended: bool = False) -> DataFrame:
        c = resolve_contract(obj, extended)
        return self._memo(("staged", obj, extended),
                          lambda: stage(self.raw(obj, extended), c, rank_first=self.rank_first))

    def core(self, obj: str, extended: bool = False) -> DataFrame:
        c = resolve_contract(obj, extended)
        return self._memo(("core", obj, extended), lambda: to_core(self.staged(obj, extended), c, self.built_at))


class StoredWarehouse:
    """The same accessors over staging and core tables written by a refresh."""

    def __init__(self, spark: SparkSession, raw_dir: str | None = None, prefix: str = ""):
        self.spark = spark
        self.raw_dir = raw_dir
        self.prefix = prefix

    def raw(self, obj: str, extended: bool = False) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, resolve_contract(obj, extended))

    def raw_table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.raw_dir, name)

    def staged(self, obj: str, extended: bool = False) -> DataFrame:
        name = table_name(resolve_contract(obj, extended), "staging")
        return read_model(self.spark, "staging", name, self.prefix)

    def core(self, obj: str, extended: bool = False) -> DataFrame:
        name = table_name(resolve_contract(obj, extended), "core")
        return read_model(self.spark, "core", name, self.prefix)
