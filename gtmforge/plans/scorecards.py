"""Figures per fiscal period: the monthly scorecard, the bridge of open amounts and the revenue forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gtmforge.functions.columns import opportunity_status
from gtmforge.operators.joins import assign_period
from gtmforge.operators.layers import apply_filters
from gtmforge.operators.setops import union_all
from gtmforge.plans.model import Warehouse
from gtmforge.plans.tables import with_models
from gtmforge.sources import contracts as C
from gtmforge.sources.warehouse import write_table

MONEY = "decimal(28,2)"
COUNTS = ("created_deals", "won_deals", "lost_deals", "tasks", "meetings")


def monthly_scorecard_of(wh) -> DataFrame:
    """Deals, wins, activities and active accounts per fiscal month, for each account segment and in all.

    Everything is first counted per account and day, so an account with very
    many activities is one row a day, and then per account and month; active
    accounts are these rows, without a distinct count.
    """
    deals = wh.core("opportunity")
    closed = deals.where("is_closed")
    won = F.coalesce(F.col("is_won"), F.lit(False))

    def counted(rows: DataFrame, day, **measures) -> DataFrame:
        none = {m: F.lit(0) for m in (*COUNTS, "won_amount")}
        return rows.select("account_id", day.cast("date").alias("day"), *[v.alias(m) for m, v in (none | measures).items()])
    rows = union_all([
        counted(deals, F.col("created_date"), created_deals=F.lit(1)),
        counted(closed, F.col("close_date"), won_deals=won.cast("int"), lost_deals=(~won).cast("int"),
                won_amount=F.when(won, F.coalesce("amount", F.lit(0))).otherwise(F.lit(0))),
        counted(wh.core("task"), F.col("activity_date"), tasks=F.lit(1)),
        counted(wh.core("event"), F.col("activity_date"), meetings=F.lit(1)),
    ])
    sums = [F.sum(m).alias(m) for m in (*COUNTS, "won_amount")]
    days = rows.where("day IS NOT NULL").groupBy("account_id", "day").agg(*sums)
    months = wh.core("period").where("type = 'Month'")
    per_account = (assign_period(days, "day", months, "Month").where("period_id IS NOT NULL")
                   .groupBy("period_id", "account_id").agg(*sums))
    segments = wh.core("account").select(F.col("id").alias("account_id"), F.col("hg_account_segment_c").alias("segment"))
    per_segment = (per_account.join(segments, "account_id", "left").groupBy("period_id", "segment")
                   .agg(*sums, F.count("account_id").alias("active_accounts")))
    measures = (*COUNTS, "won_amount", "active_accounts")
    overall = (months.select(F.col("id").alias("period_id"))
               .join(per_segment.groupBy("period_id").agg(*[F.sum(m).alias(m) for m in measures]), "period_id", "left")
               .fillna(0).withColumns({"level": F.lit("all"), "segment": F.lit(None).cast("string")}))
    return per_segment.withColumn("level", F.lit("segment")).unionByName(overall).select(
        "period_id", "level", "segment", "created_deals", "won_deals", "lost_deals",
        F.coalesce("won_amount", F.lit(0)).cast(MONEY).alias("won_amount"), "tasks", "meetings", "active_accounts")


def open_amount_bridge_of(wh) -> DataFrame:
    """How the open deal amount of each fiscal quarter moved from its opening to its closing balance.

    A deal's state at a moment is its newest live version synced before it.  Only the
    newest version between two balance moments can matter, so versions are reduced to these first.
    """
    quarters = wh.core("period").where("type = 'Quarter'").select(
        F.col("id").alias("period_id"), F.col("fully_qualified_label").alias("period_label"),
        F.col("start_date").alias("opening"), F.date_add("end_date", 1).alias("closing"))
    # The fiscal calendar is small and fixed; its moments travel as one array.
    moments = quarters.select(F.explode(F.array("opening", "closing")).alias("m")).agg(F.sort_array(F.collect_set("m")))
    versions = apply_filters(wh.raw("opportunity"), C.OPPORTUNITY).select(
        "id", C.SYNCED, F.coalesce("amount", F.lit(0)).alias("amount"), opportunity_status().alias("status"))
    versions = versions.withColumn("moments", moments.scalar())
    after = F.size(F.filter("moments", lambda m: F.coalesce(m.cast("timestamp_ntz") <= F.col(C.SYNCED), F.lit(False))))
    known = (versions.groupBy("id", after.alias("place"), "moments")
             .agg(F.max_by(F.struct("amount", "status"), F.coalesce(C.SYNCED, F.lit("0001-01-01").cast("timestamp_ntz"))).alias("s")))
    until = F.lead("place").over(Window.partitionBy("id").orderBy("place"))
    states = (known.withColumn("until", F.coalesce(until, F.size("moments")))
              .select("id", "s.*", F.explode(F.slice("moments", F.col("place") + 1, F.col("until") - F.col("place"))).alias("moment")))
    ends = quarters.select("period_id", F.explode(F.map_from_arrays(
        F.array(F.lit("opening"), F.lit("closing")), F.array("opening", "closing"))).alias("side", "moment"))

    def at(side: str):
        return F.max(F.when(F.col("side") == side, F.struct("status", "amount"))).alias(side)
    deals = states.join(ends, "moment").groupBy("period_id", "id").agg(at("opening"), at("closing"))
    was, now = (F.coalesce(F.col(f"{side}.status") == "Open", F.lit(False)) for side in ("opening", "closing"))
    before, after = F.col("opening.amount"), F.col("closing.amount")
    won = F.col("closing.status") == "Won"
    parts = {"opening_amount": F.when(was, before), "new_amount": F.when(now & ~was, after),
             "changed_amount": F.when(now & was, after - before), "won_amount": F.when(was & won, before),
             "lost_amount": F.when(was & ~now & ~won, before), "closing_amount": F.when(now, after)}
    sums = deals.groupBy("period_id").agg(*[F.sum(v).alias(k) for k, v in parts.items()])
    return quarters.join(sums, "period_id", "left").select(
        "period_id", "period_label", *[F.coalesce(k, F.lit(0)).cast(MONEY).alias(k) for k in parts])


def revenue_forecast_of(wh) -> DataFrame:
    """Open deals per fiscal month of their close date, with amounts weighted by how often their stage was won."""
    deals = wh.core("opportunity").select("id", "stage_name", "amount", "close_date", opportunity_status().alias("status"))
    entered = wh.staged("opportunity_field_history").select(
        F.col("opportunity_id").alias("id"), F.col("new_value").alias("stage_name")).distinct()
    rates = (deals.where("status <> 'Open'").select("id", "status").join(entered, "id").groupBy("stage_name")
             .agg(F.avg((F.col("status") == "Won").cast("double")).alias("rate")))
    months = wh.core("period").where("type = 'Month'")
    opened = assign_period(deals.where("status = 'Open'").join(rates, "stage_name", "left"), "close_date", months, "Month")
    sums = opened.where("period_id IS NOT NULL").groupBy("period_id").agg(
        F.count("*").alias("open_deals"), F.sum("amount").alias("open_amount"),
        F.sum(F.col("amount").cast("double") * F.col("rate")).alias("expected_amount"))
    return months.select(F.col("id").alias("period_id"), "start_date").join(sums, "period_id", "left").select(
        "period_id", "start_date", F.coalesce("open_deals", F.lit(0)).cast("bigint").alias("open_deals"),
        F.coalesce("open_amount", F.lit(0)).cast(MONEY).alias("open_amount"),
        F.coalesce("expected_amount", F.lit(0.0)).alias("expected_amount"))


def monthly_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the scorecard as a table of the mart layer and return it."""
    return spark.table(write_table(monthly_scorecard_of(Warehouse(spark, raw_dir)), "mart", "monthly_scorecard",
                                   description="Deals, activities and active accounts per fiscal month and segment."))


def open_amount_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    return open_amount_bridge_of(Warehouse(spark, raw_dir))


def revenue_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue_forecast_of(Warehouse(spark, raw_dir))


# --- Reference SQL

MONTHLY_SCORECARD_SQL = with_models(["fct_opportunity", "fct_task", "fct_event", "dim_account", "dim_forecasting_period"], """,
facts AS (SELECT account_id, created_date::DATE AS d, 'created' AS kind, 0 AS amount FROM fct_opportunity
          UNION ALL SELECT account_id, close_date, CASE WHEN is_won THEN 'won' ELSE 'lost' END,
                           CASE WHEN is_won THEN coalesce(amount, 0) ELSE 0 END FROM fct_opportunity WHERE is_closed
          UNION ALL SELECT account_id, activity_date, 'task', 0 FROM fct_task
          UNION ALL SELECT account_id, activity_date, 'meeting', 0 FROM fct_event),
placed AS (SELECT p.id AS period_id, f.*, a.hg_account_segment_c AS segment
           FROM dim_forecasting_period p JOIN facts f ON f.d BETWEEN p.start_date AND p.end_date
           LEFT JOIN dim_account a ON a.id = f.account_id WHERE p.type = 'Month'),
leveled AS (SELECT period_id, 'segment' AS level, segment, kind, amount, account_id FROM placed
            UNION ALL SELECT period_id, 'all', NULL, kind, amount, account_id FROM placed
            UNION ALL SELECT id, 'all', NULL, NULL, 0, NULL FROM dim_forecasting_period WHERE type = 'Month')
SELECT period_id, level, segment, count(*) FILTER (WHERE kind = 'created') AS created_deals,
       count(*) FILTER (WHERE kind = 'won') AS won_deals, count(*) FILTER (WHERE kind = 'lost') AS lost_deals,
       CAST(sum(amount) AS DECIMAL(28,2)) AS won_amount, count(*) FILTER (WHERE kind = 'task') AS tasks,
       count(*) FILTER (WHERE kind = 'meeting') AS meetings, count(DISTINCT account_id) AS active_accounts
FROM leveled GROUP BY period_id, level, segment
""")

OPEN_AMOUNT_BRIDGE_SQL = with_models(["dim_forecasting_period"], """,
live AS (SELECT * FROM crm_opportunity WHERE NOT coalesce(is_deleted, false) AND NOT coalesce(_fivetran_deleted, false)
         AND lower(name) NOT LIKE '%hogwarts%'),
q AS (SELECT id, fully_qualified_label AS label, start_date, end_date FROM dim_forecasting_period WHERE type = 'Quarter'),
ends AS (SELECT id, 'o' AS side, start_date AS m FROM q UNION ALL SELECT id, 'c', end_date + 1 FROM q),
state AS (SELECT e.id AS period_id, e.side, v.id, coalesce(v.amount, 0) AS amount,
                 CASE WHEN v.is_won THEN 'Won' WHEN v.is_closed THEN 'Lost' ELSE 'Open' END AS status
          FROM ends e JOIN live v ON v._fivetran_synced IS NULL OR v._fivetran_synced < e.m
          QUALIFY row_number() OVER (PARTITION BY e.id, e.side, v.id ORDER BY v._fivetran_synced DESC NULLS LAST) = 1),
both_ends AS (SELECT coalesce(o.period_id, c.period_id) AS period_id, o.status AS os, o.amount AS oa, c.status AS cs, c.amount AS ca
              FROM (FROM state WHERE side = 'o') o FULL JOIN (FROM state WHERE side = 'c') c
              ON o.period_id = c.period_id AND o.id = c.id)
SELECT q.id AS period_id, q.label AS period_label,
       CAST(coalesce(sum(oa) FILTER (WHERE os = 'Open'), 0) AS DECIMAL(28,2)) AS opening_amount,
       CAST(coalesce(sum(ca) FILTER (WHERE cs = 'Open' AND os IS DISTINCT FROM 'Open'), 0) AS DECIMAL(28,2)) AS new_amount,
       CAST(coalesce(sum(ca - oa) FILTER (WHERE cs = 'Open' AND os = 'Open'), 0) AS DECIMAL(28,2)) AS changed_amount,
       CAST(coalesce(sum(oa) FILTER (WHERE cs = 'Won' AND os = 'Open'), 0) AS DECIMAL(28,2)) AS won_amount,
       CAST(coalesce(sum(oa) FILTER (WHERE cs = 'Lost' AND os = 'Open'), 0) AS DECIMAL(28,2)) AS lost_amount,
       CAST(coalesce(sum(ca) FILTER (WHERE cs = 'Open'), 0) AS DECIMAL(28,2)) AS closing_amount
FROM q LEFT JOIN both_ends b ON b.period_id = q.id GROUP BY q.id, q.label
""")

REVENUE_FORECAST_SQL = with_models(["fct_opportunity", "stg_opportunity_field_history", "dim_forecasting_period"], """,
d AS (SELECT *, CASE WHEN is_won THEN 'Won' WHEN is_closed THEN 'Lost' ELSE 'Open' END AS status FROM fct_opportunity),
r AS (SELECT stage, avg(CASE WHEN status = 'Won' THEN 1.0 ELSE 0 END) AS rate
      FROM (SELECT DISTINCT d.id, d.status, h.new_value AS stage FROM d
            JOIN stg_opportunity_field_history h ON h.opportunity_id = d.id WHERE d.status <> 'Open') GROUP BY stage)
SELECT p.id AS period_id, p.start_date, count(d.id) AS open_deals,
       CAST(coalesce(sum(d.amount), 0) AS DECIMAL(28,2)) AS open_amount,
       coalesce(sum(d.amount::DOUBLE * r.rate), 0) AS expected_amount
FROM dim_forecasting_period p LEFT JOIN d ON d.status = 'Open' AND d.close_date BETWEEN p.start_date AND p.end_date
LEFT JOIN r ON r.stage = d.stage_name WHERE p.type = 'Month' GROUP BY p.id, p.start_date
""")
