"""Incremental and streaming refresh of staging tables from newly landed raw versions.

The full refresh rebuilds every table.  These jobs fold only new raw versions
into the stored staging state instead, and give the same table as a full
rebuild of all versions seen so far:

* With the default semantics (filters before choosing the newest version) the
  state is the staging table itself: the newest surviving row per key of the
  old state and of the new rows is the newest surviving row of all rows.
* With ``rank_first=True`` (the newest version decides, deletes included) the
  state keeps the newest raw version per key, tombstones included, and staging
  is that state filtered.

A late, older version never replaces a newer one, and replaying a batch gives
the same state, because the newest version always wins.  States are kept in
hash buckets (``gtmforge.streaming.state``), and a batch rewrites only the
buckets of the keys that it changes.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gtmforge.operators.cleaning import DEFAULT_TEST_PATTERNS, latest
from gtmforge.operators.layers import apply_filters, project, stage
from gtmforge.operators.setops import union_all
from gtmforge.plans.model import DEFAULT_BUILT_AT
from gtmforge.sources import contracts as C
from gtmforge.sources.descriptions import column_descriptions, table_description
from gtmforge.sources.raw import declared_schema, read_raw
from gtmforge.sources.warehouse import database, ensure_database
from gtmforge.streaming.state import BUCKET, BucketedState


def stage_rows(raw: DataFrame, contract: C.Contract, test_patterns=DEFAULT_TEST_PATTERNS) -> DataFrame:
    """Filter and project raw rows to the staging columns, without choosing versions."""
    pairs = [(c, contract.output_name(c)) for c, _ in contract.business_columns]
    return project(apply_filters(raw, contract, test_patterns), pairs + [(C.SYNCED, C.LAST_SYNCED),
                                                                         (C.HARD_DELETE, C.HARD_DELETE)])


def refresh_increment(state: DataFrame, changes: DataFrame, contract: C.Contract) -> DataFrame:
    """Fold new raw versions into a staging table (default semantics)."""
    merged = state.select(*contract.staging_columns()).unionByName(stage_rows(changes, contract))
    return latest(merged, (contract.key,), C.LAST_SYNCED)


def refresh_increment_change_log(state: DataFrame, changes: DataFrame, contract: C.Contract) -> DataFrame:
    """Fold new raw versions into the newest-version state (``rank_first`` semantics, tombstones kept)."""
    cols = [c for c, _ in contract.raw_columns()]
    return latest(state.select(*cols).unionByName(changes.select(*cols)), (C.ID,), C.SYNCED)


def staged_from_change_log(state: DataFrame, contract: C.Contract) -> DataFrame:
    """The staging table of a newest-version state: filters applied after the choice."""
    return stage(state, contract, rank_first=True)


def staging_state(spark: SparkSession, home: str, contract: C.Contract, rank_first: bool = False,
                  buckets: int = 64) -> BucketedState:
    """The stored state of one object's staging table, in ``home``."""
    empty = spark.createDataFrame([], declared_schema(contract))
    if rank_first:
        return BucketedState(spark, home, empty.schema, C.ID, C.SYNCED, buckets)
    return BucketedState(spark, home, stage(empty, contract).schema, contract.key, C.LAST_SYNCED, buckets)


def refresh_stream(spark: SparkSession, src_dir: str, dst: str, contract: C.Contract, checkpoint: str,
                   *, rank_first: bool = False, max_files_per_trigger: int | None = None, buckets: int = 64):
    """Fold raw files arriving in ``src_dir`` into the staging state in ``dst``.

    Each micro-batch rewrites the buckets of the keys it changes; a replayed
    batch changes none.  Runs until the files present now are processed
    (``availableNow``); the caller waits on the returned query.  No watermark is
    needed: ordering comes from the version times in the rows, not from arrival.
    """
    reader = spark.readStream.schema(declared_schema(contract))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = staging_state(spark, dst, contract, rank_first, buckets)

    def fold(batch: DataFrame, batch_id: int) -> None:
        state.fold(batch if rank_first else stage_rows(batch, contract))

    return (reader.parquet(src_dir).writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def new_versions(raw: DataFrame, state: BucketedState, late_days: int = 0) -> DataFrame:
    """Raw versions synced since the newest stored one; the time filter reaches the Parquet scan.

    ``late_days`` also reads versions synced so long before it, for replicas whose files land out of
    order.  Undated versions are always read; stored keys keep their dated ones.
    """
    if state.synced_to is None:
        return raw
    since = F.lit(state.synced_to).cast("timestamp_ntz") - F.make_dt_interval(F.lit(late_days))
    return raw.where(F.col(C.SYNCED).isNull() | (F.col(C.SYNCED) > since))


def refresh_new(raw: DataFrame, state: BucketedState, contract: C.Contract, late_days: int = 7) -> list[int]:
    """Fold the versions that ``raw`` gained since the last run into ``state``; returns the rewritten buckets."""
    return state.fold(stage_rows(new_versions(raw, state, late_days), contract))


def _home(spark: SparkSession, raw_dir: str, name: str) -> str:
    """A folder beside the staging tables for the state of one source folder."""
    ensure_database(spark, database("staging"))
    location = spark.catalog.getDatabase(database("staging")).locationUri.rstrip("/")
    return f"{location}/{name}_{zlib.crc32(os.path.normpath(raw_dir).encode()):08x}"


def incremental_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged deals, kept in a stored state that each run brings up to date with newly synced versions."""
    state = staging_state(spark, _home(spark, raw_dir, "stg_opportunity_state"), C.OPPORTUNITY)
    refresh_new(read_raw(spark, raw_dir, C.OPPORTUNITY), state, C.OPPORTUNITY)
    return state.read()


# The facts with the most rows.
LARGE_FACTS = ("task", "event", "campaign_member")


def changes_by_month(rows: DataFrame, state: BucketedState) -> DataFrame:
    """``sync_month, inserted, updated``: keys that staged ``rows`` add to ``state`` or change, month by month.

    Months follow each other, undated versions first: a key counts as inserted
    in its first month if it is not stored yet, and as updated in every other.
    """
    month = F.trunc(F.col(state.version).cast("date"), "month")
    pairs = rows.select(F.col(state.key).alias("key"), month.alias("sync_month")).repartition("key").distinct()
    stored = state.read().select(F.col(state.key).alias("key"), F.lit(True).alias("stored"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.col("sync_month").asc_nulls_first()))
    marked = (pairs.withColumn("place", place).join(stored, "key", "left")
              .where("stored is null or sync_month is not null"))
    new = F.col("stored").isNull() & (F.col("place") == 1)
    return marked.groupBy("sync_month").agg(F.count_if(new).alias("inserted"), F.count_if(~new).alias("updated"))


def sync_fact(raw: DataFrame, state: BucketedState, contract: C.Contract, built_at: str | None = None) -> DataFrame:
    """Take newly synced versions of a large fact into its stored state and publish it.

    ``stg_<object>_synced`` shows the state, and the core table's columns are a view on it
    (``<core table>_synced``), so nothing but the touched buckets is written.  Returns what every month changed so far:
    ``object, sync_month, inserted, updated, total_rows``.
    """
    rows = stage_rows(new_versions(raw, state), contract)
    state.fold(rows, changes_by_month(rows, state))
    staged = f"{database('staging')}.{contract.staging_name}_synced"
    state.publish(staged, table_description(contract, "staging"), column_descriptions(contract.staging_columns()))
    spark = state.spark
    ensure_database(spark, database("core"))
    stamp = f"TIMESTAMP_NTZ '{built_at}'" if built_at else "localtimestamp()"
    columns = ", ".join(f"{stamp} AS `{c}`" if c == C.BUILT_AT else f"`{c}`" for c in contract.core_columns())
    spark.sql(f"CREATE OR REPLACE VIEW {database('core')}.{contract.core_name}_synced AS SELECT {columns} FROM {staged}")
    notes = state.notes()
    if notes is None:
        notes = spark.createDataFrame([], "sync_month date, inserted long, updated long")
    months = notes.groupBy("sync_month").agg(F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated"))
    # One row per month, so a single window is bounded.
    total = F.sum("inserted").over(Window.orderBy(F.col("sync_month").asc_nulls_first()))
    return months.select(F.lit(contract.raw_name).alias("object"), "sync_month", "inserted", "updated",
                         total.alias("total_rows"))


def sync_large_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bring tasks, meetings and campaign members up to date and report what each month of syncs changed."""
    return union_all([
        sync_fact(read_raw(spark, raw_dir, C.contract(o)),
                  staging_state(spark, _home(spark, raw_dir, f"stg_{o}_synced"), C.contract(o)), C.contract(o), DEFAULT_BUILT_AT)
        for o in LARGE_FACTS])


# Task columns that ``stream_refresh`` stores but does not return: calendar and mail plug-in fields, and formulas on
# the viewer.
UNREAD_TASK_COLUMNS = """
child_record_c meeting_booked_source_c meeting_conversion_status_c_c prospect_persona_new_c prospect_seniority_c
prospect_region_c sdr_quota_credit_c sdr_quota_credit_details_c booked_by_me_c booker_role_c
weflow_weflow_calendar_event_data_c weflow_weflow_calendar_event_id_c weflow_weflow_calendar_original_event_id_c
weflow_weflow_email_message_id_c weflow_weflow_email_original_message_id_c weflow_weflow_task_email_last_open_date_c
weflow_weflow_task_email_open_count_c assigned_to_me_c assigned_to_role_c assignee_active_c
assignee_weeks_in_business_c created_by_me_c created_by_role_c automated_renewal_notification_c
""".split()


def stream_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fold the task versions that arrived in ``raw_dir`` since the last run into a stored table.

    State and progress lie beside the staging tables, apart for each source
    folder, so a restart goes on where the last run stopped and a run without
    new files changes nothing.  The table ``stg_task_stream`` has every staging
    column and shows the newest state.
    """
    name = f"{C.TASK.staging_name}_stream"
    home = _home(spark, raw_dir, name)
    refresh_stream(spark, os.path.join(raw_dir, f"{C.TASK.raw_name}*.parquet"), f"{home}/state", C.TASK,
                   f"{home}/progress").awaitTermination()
    qualified = f"{database('staging')}.{name}"
    staging_state(spark, f"{home}/state", C.TASK).publish(
        qualified, table_description(C.TASK, "staging"), column_descriptions(C.TASK.staging_columns()))
    return spark.table(qualified).drop(BUCKET, *UNREAD_TASK_COLUMNS)


SYNC_LARGE_FACTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{C.contract(o).raw_name}' AS object, sync_month, count(*) FILTER (WHERE place = 1) AS inserted,
       count(*) FILTER (WHERE place > 1) AS updated,
       sum(count(*) FILTER (WHERE place = 1)) OVER (ORDER BY sync_month NULLS FIRST)::BIGINT AS total_rows
FROM (SELECT sync_month, row_number() OVER (PARTITION BY id ORDER BY sync_month NULLS FIRST) AS place
      FROM (SELECT DISTINCT id, date_trunc('month', _fivetran_synced)::DATE AS sync_month FROM {C.contract(o).raw_name}
            WHERE NOT coalesce(is_deleted, false) AND NOT coalesce(_fivetran_deleted, false)))
GROUP BY sync_month""" for o in LARGE_FACTS)
