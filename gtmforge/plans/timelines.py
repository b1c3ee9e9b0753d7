"""Timelines of single records: how an account changed, and how soon a lead was followed up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmforge.functions.columns import count_if
from gtmforge.operators.aggregates import exact_median
from gtmforge.operators.cleaning import DEFAULT_TEST_PATTERNS, matches
from gtmforge.operators.windows import lead_in_group
from gtmforge.plans.model import Warehouse
from gtmforge.plans.tables import with_models
from gtmforge.sources import contracts as C

# The account columns whose changes start a new interval.
TRACKED = ("owner_id", "parent_id", "name", "type", "industry", "hg_account_segment_c", "current_arr_c")


def account_history_of(wh) -> DataFrame:
    """Validity intervals of each account's tracked columns, from all its replicated versions.

    An interval is a run of live versions that agree in all tracked columns.
    It ends when the next version differs, is deleted or is a test record, so a
    deleted account that returns starts a new interval.  Each version is
    compared with the next one of its account, and only the versions that start
    a new state are kept; both steps run in monthly blocks, so an account with
    very many versions is spread over tasks.
    """
    live = F.lit(True)
    for flag in C.ACCOUNT.delete_flags:
        live &= ~F.coalesce(F.col(flag), F.lit(False))
    for pattern in DEFAULT_TEST_PATTERNS:
        live &= F.coalesce(~matches("name", pattern), F.lit(False))
    # An undated version comes first; the smallest timestamp stands for its missing time.
    undated = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    versions = (wh.raw("account")
                .select("id", F.coalesce(C.SYNCED, undated).alias("at"),
                        F.when(live, F.struct(*TRACKED)).alias("state"))
                .dropDuplicates(["id", "at"]))
    month = F.trunc("at", "month")
    followed = lead_in_group(versions.withColumn("version", F.struct("at", "state")), ["id"], ["at"], "version", "next",
                             month)
    first = versions.groupBy("id").agg(F.min_by(F.struct("at", "state"), "at").alias("next"))
    changed = followed.where(F.col("next").isNotNull() & ~F.col("next.state").eqNullSafe(F.col("state")))
    starts = first.unionByName(changed.select("id", "next")).select("id", "next.at", "next.state")
    return (lead_in_group(starts, ["id"], ["at"], "at", "valid_to", month)
            .where(F.col("state").isNotNull())
            .select("id", "state.*", F.nullif("at", undated).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def lead_response_time_of(wh) -> DataFrame:
    """Per lead source: leads, those followed up by a task, those within a day, and the exact median hours."""
    leads = wh.core("lead", extended=True).select("id", "lead_source", "created_date")
    tasks = (wh.core("task").where(F.col("who_id").isNotNull())
             .select("who_id", F.col("created_date").alias("task_at")))
    after = (F.col("id") == F.col("who_id")) & (F.col("task_at") >= F.col("created_date"))
    hours = F.timestamp_diff("MICROSECOND", F.col("created_date"), F.min("task_at")) / F.lit(3600e6)
    answered = leads.join(tasks, after, "left").groupBy("id", "lead_source", "created_date").agg(hours.alias("hours"))
    counts = answered.groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("leads"), F.count("hours").alias("touched"),
        count_if(F.col("hours") <= 24).alias("touched_in_a_day"))
    median = exact_median(answered, ["lead_source"], "hours", "median_hours")
    return (counts.join(median, counts["lead_source"].eqNullSafe(median["lead_source"]), "left")
            .select(counts["lead_source"], "leads", "touched", "touched_in_a_day", "median_hours"))


# --- Runs over a folder of raw replicas

def account_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return account_history_of(Warehouse(spark, raw_dir))


def lead_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lead_response_time_of(Warehouse(spark, raw_dir))


# --- Reference SQL

ACCOUNT_HISTORY_SQL = f"""
WITH versions AS (
  SELECT DISTINCT id, {', '.join(TRACKED)}, _fivetran_synced AS synced,
         NOT coalesce(is_deleted, false) AND NOT coalesce(_fivetran_deleted, false)
         AND coalesce(lower(name) NOT LIKE '%hogwarts%', false) AS live
  FROM crm_account),
ordered AS (
  SELECT *, row_number() OVER w AS place, lead(synced) OVER w AS next_synced,
         row_number() OVER w - row_number() OVER (PARTITION BY id, live, {', '.join(TRACKED)}
                                                  ORDER BY synced NULLS FIRST) AS run
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY synced NULLS FIRST))
SELECT id, {', '.join(TRACKED)}, arg_min_null(synced, place) AS valid_from, arg_max_null(next_synced, place) AS valid_to,
       arg_max_null(next_synced, place) IS NULL AS is_current
FROM ordered WHERE live GROUP BY id, {', '.join(TRACKED)}, run
"""

LEAD_RESPONSE_TIME_SQL = with_models(["stg_lead_extended", "fct_task"], """
, answered AS (
  SELECT l.id, l.lead_source,
         (SELECT epoch_us(min(t.created_date)) FROM fct_task t WHERE t.who_id = l.id AND t.created_date >= l.created_date)
         - epoch_us(l.created_date) AS waited
  FROM stg_lead_extended l)
SELECT lead_source, count(*) AS leads, count(waited) AS touched,
       count(*) FILTER (waited <= 86400000000) AS touched_in_a_day, median(waited / 3600000000.0) AS median_hours
FROM answered GROUP BY lead_source
""")
