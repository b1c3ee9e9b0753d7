"""Incremental and streaming refresh equal a full rebuild for any batching, order or replay."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gtmforge.operators.layers import stage
from gtmforge.sources import contracts as C
from gtmforge.streaming.incremental import (
    SYNC_LARGE_FACTS_SQL, refresh_increment, refresh_increment_change_log, refresh_new, refresh_stream,
    staged_from_change_log, staging_state, sync_large_facts,
)
from gtmforge.streaming.state import BucketedState


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _batches(raw):
    # Newest versions arrive first, older versions late, and one batch is replayed.
    ranked = raw.withColumn("__b", F.when(F.col(C.SYNCED) >= F.lit("2024-06-01").cast("timestamp_ntz"), 0)
                            .otherwise(F.abs(F.hash("id")) % 3 + 1))
    parts = [ranked.where(F.col("__b") == i).drop("__b") for i in range(4)]
    return parts + [parts[1]]


def test_incremental_equals_full_rebuild(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/crm_opportunity.parquet")
    full = stage(raw, C.OPPORTUNITY)
    state = stage(raw.limit(0), C.OPPORTUNITY)
    for part in _batches(raw):
        state = refresh_increment(state, part, C.OPPORTUNITY)
    _same(state, full)


def test_change_log_increment_equals_rank_first(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/crm_account.parquet")
    full = stage(raw, C.ACCOUNT, rank_first=True)
    state = raw.limit(0)
    for part in _batches(raw):
        state = refresh_increment_change_log(state, part, C.ACCOUNT)
    _same(staged_from_change_log(state, C.ACCOUNT), full)


def test_stream_refresh_equals_full_rebuild(spark, sf01, tmp_path):
    raw = spark.read.parquet(f"{sf01}/crm_opportunity.parquet")
    src, dst, ckpt = str(tmp_path / "src"), str(tmp_path / "dst"), str(tmp_path / "ckpt")
    for i, part in enumerate(_batches(raw)):
        part.coalesce(1).write.mode("overwrite").parquet(f"{src}/batch_{i}")
    # Files arrive one per trigger, in the order written above.
    flat = str(tmp_path / "flat")
    for i in range(5):
        part = spark.read.parquet(f"{src}/batch_{i}")
        part.coalesce(1).write.mode("append").parquet(flat)
    q = refresh_stream(spark, flat, dst, C.OPPORTUNITY, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    _same(staging_state(spark, dst, C.OPPORTUNITY).read(), stage(raw, C.OPPORTUNITY))


def test_incremental_refresh_query_equals_staging(spark, sf01, odd_dir):
    from gtmforge.plans.tables import STG_OPPORTUNITY_SQL
    from gtmforge.streaming.incremental import incremental_refresh
    from tests.oracle import assert_same
    for d in (sf01, odd_dir):
        assert_same(incremental_refresh(spark, d), d, STG_OPPORTUNITY_SQL)


def test_stored_stream_goes_on_where_it_stopped(spark, sf001, tmp_path):
    from gtmforge.sources.warehouse import read_model
    from gtmforge.streaming.incremental import stream_refresh
    raw = spark.read.parquet(f"{sf001}/crm_task.parquet")
    seen = None
    for i, part in enumerate(_batches(raw)):
        part.write.parquet(str(tmp_path / f"crm_task_{i}.parquet"))
        seen = part if seen is None else seen.unionByName(part)
        stream_refresh(spark, str(tmp_path))
        _same(read_model(spark, "staging", "stg_task_stream").drop("bucket"), stage(seen, C.TASK))
    files = read_model(spark, "staging", "stg_task_stream").inputFiles()
    out = stream_refresh(spark, str(tmp_path))
    assert sorted(out.inputFiles()) == sorted(files)
    assert out.columns[:2] == ["id", "who_id"] and "child_record_c" not in out.columns


def test_a_run_reads_new_versions_and_rewrites_their_buckets(spark, sf01, tmp_path):
    raw = spark.read.parquet(f"{sf01}/crm_opportunity.parquet")
    home = str(tmp_path / "state")
    cutoff = F.lit("2024-07-01").cast("timestamp_ntz")
    assert len(refresh_new(raw.where(F.col(C.SYNCED).isNull() | (F.col(C.SYNCED) < cutoff)),
                           staging_state(spark, home, C.OPPORTUNITY, buckets=8), C.OPPORTUNITY)) == 8
    state = staging_state(spark, home, C.OPPORTUNITY)
    assert state.buckets == 8
    newest = state.read().orderBy(F.desc_nulls_last("last_synced_at"), "id").limit(1)
    one = raw.join(newest.select("id"), "id", "left_semi").limit(1).withColumn(C.SYNCED, cutoff)
    one = one.withColumn(C.HARD_DELETE, F.lit(False)).withColumn(C.SOFT_DELETE, F.lit(False)).withColumn("name", F.lit("One"))
    before = dict(state.folders)
    touched = refresh_new(one, state, C.OPPORTUNITY)
    assert len(touched) == 1 and {b for b in before if state.folders[b] != before[b]} == set(touched)
    assert refresh_new(one, state, C.OPPORTUNITY) == []
    refresh_new(raw, state, C.OPPORTUNITY)
    _same(staging_state(spark, home, C.OPPORTUNITY).read(), stage(raw.unionByName(one.select(raw.columns)), C.OPPORTUNITY))
    assert refresh_new(raw, state, C.OPPORTUNITY) == []


def test_an_update_that_fails_changes_nothing(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/crm_user.parquet")
    state = staging_state(spark, str(tmp_path), C.USER, buckets=2)
    with pytest.raises(Exception):
        state.fold(stage(raw, C.USER), notes=spark.range(1).select(F.raise_error(F.lit("lost")).alias("x")))
    assert staging_state(spark, str(tmp_path), C.USER).read().count() == 0
    state.fold(stage(raw, C.USER))
    _same(state.read(), stage(raw, C.USER))


def test_arriving_rows_are_written_to_their_buckets_only(spark, tmp_path):
    """Of equally new versions the stored one stays, and no copy of the rows is left in the checkpoint folder."""
    def checkpoints():
        return sorted(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    schema, first, second = "id string, at timestamp_ntz, text string", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    state = BucketedState(spark, str(tmp_path), spark.createDataFrame([], schema).schema, "id", "at", buckets=4)
    before = checkpoints()
    for rows in ([("a", first, "old"), ("a", second, "new"), ("b", None, "undated"), (None, first, "no key")],
                 [("a", second, "late"), ("b", None, "late"), (None, first, "late")],
                 [("b", first, "dated"), ("c", None, "first")]):
        touched = state.fold(spark.createDataFrame(rows, schema))
        assert bool(touched) == (rows[0][2] != "late")
    assert {tuple(r) for r in state.read().collect()} == {
        ("a", second, "new"), ("b", first, "dated"), (None, first, "no key"), ("c", None, "first")}
    assert checkpoints() == before


def test_large_facts_are_synced_and_reported_by_month(spark, sf01, odd_dir):
    from tests.oracle import assert_same
    for d in (sf01, odd_dir):
        assert_same(sync_large_facts(spark, d), d, SYNC_LARGE_FACTS_SQL)
        files = spark.table("gtm_staging.stg_event_synced").inputFiles()
        assert_same(sync_large_facts(spark, d), d, SYNC_LARGE_FACTS_SQL)
        assert spark.table("gtm_staging.stg_event_synced").inputFiles() == files
        _same(spark.table("gtm_core.fct_event_synced").select("id", "last_synced_at"),
              stage(spark.read.parquet(f"{d}/crm_event.parquet"), C.contract("event")).select("id", "last_synced_at"))


def test_large_facts_take_in_later_months(spark, sf001, tmp_path):
    from tests.oracle import assert_same
    for until in ("2023-09-01", "2026-01-01"):
        folder = tmp_path / "raw"
        for name in ("crm_task", "crm_event", "crm_campaign_member"):
            raw = spark.read.parquet(f"{sf001}/{name}.parquet")
            raw.where(F.col(C.SYNCED).isNull() | (F.col(C.SYNCED) < F.lit(until).cast("timestamp_ntz"))).coalesce(1).write.mode(
                "overwrite").parquet(f"{folder}/{name}.parquet")
        found = sync_large_facts(spark, str(folder))
    assert_same(found, sf001, SYNC_LARGE_FACTS_SQL)
