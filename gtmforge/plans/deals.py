"""How deals were worked on, and how likely the open ones are to be won."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gtmforge.functions.columns import normalize_opportunity_type, opportunity_status
from gtmforge.operators.setops import union_all
from gtmforge.operators.windows import last_in_group
from gtmforge.plans.model import DEFAULT_AS_OF, Warehouse
from gtmforge.plans.tables import with_models
from gtmforge.session import cut_lineage, without_summary

KINDS = ("tasks", "meetings", "campaign_touches")
# Deals are compared by what was done in so many days after their creation, which open and closed ones both have.
FIRST_DAYS = 30


def touches_per_day(wh, campaigns: bool = True) -> DataFrame:
    """``account_id, day`` and how many touches of each kind the account had on that day.

    Memberships are counted per contact and day before they meet their contact's account.
    """
    def counted(rows: DataFrame, kind: str, number: Column) -> DataFrame:
        return rows.select("account_id", "day", *[(number if k == kind else F.lit(0)).cast("bigint").alias(k) for k in KINDS])
    parts = [counted(wh.core(obj).withColumn("day", F.col("activity_date")), kind, F.lit(1))
             for obj, kind in (("task", "tasks"), ("event", "meetings"))]
    if campaigns:
        members = (wh.core("campaign_member").groupBy("contact_id", F.to_date("created_date").alias("day"))
                   .agg(F.count("*").alias("n")))
        contacts = wh.core("contact").select(F.col("id").alias("contact_id"), "account_id")
        parts.append(counted(members.join(contacts, "contact_id"), "campaign_touches", F.col("n")))
    return (union_all(parts).where("account_id IS NOT NULL AND day IS NOT NULL")
            .groupBy("account_id", "day").agg(*[F.sum(k).alias(k) for k in KINDS]))


def touches_in_spans(spans: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct ``spans`` with what their account had from ``first_day`` to ``last_day``, and the first and last such day.

    ``days`` has an account's touches per day, so at most one row for each day of the calendar.  Running
    totals over them answer a span with two look-ups, on the day before it and on its last one.  No deal is
    paired with touches, however many an account has of both.  Spans without an account or a date,
    and those that end before they begin, have no touches.
    """
    # A day before all others, so that every look-up finds the account's next touch.
    start = F.lit("0001-01-01").cast("date")
    days = days.unionByName(days.select("account_id").distinct().select(
        "account_id", start.alias("day"), *[F.lit(0).cast("bigint").alias(k) for k in KINDS]))
    ordered = Window.partitionBy("account_id").orderBy("day")
    state = F.struct(*[F.sum(k).over(ordered).alias(k) for k in KINDS], "day", F.lead("day").over(ordered).alias("next_day"))
    # The empty side sorts first, so a look-up finds the totals of its own day.
    totals = days.select("account_id", "day", F.lit("").alias("side"), state.alias("state"))

    real = F.coalesce(F.col("account_id").isNotNull() & (F.col("first_day") <= F.col("last_day")), F.lit(False))
    sides = F.array(F.struct(F.lit("before").alias("side"), F.date_sub("first_day", 1).alias("day")),
                    F.struct(F.lit("until").alias("side"), F.col("last_day").alias("day")))
    asked = spans.where(real).select("account_id", F.struct(*spans.columns).alias("span"), F.inline(sides))
    found = last_in_group(asked.unionByName(totals, allowMissingColumns=True), ["account_id"], ["day", "side"],
                          "state", "known", F.trunc("day", "month"))
    answers = found.where("side <> ''").groupBy("span").agg(
        *[F.max(F.when(F.col("side") == side, F.col("known"))).alias(side) for side in ("before", "until")])
    touched = F.col("before.next_day") <= F.col("until.day")
    counts = [F.coalesce(F.col(f"until.{k}") - F.col(f"before.{k}"), F.lit(0)).alias(k) for k in KINDS]
    answers = answers.select("span.*", *counts, F.when(touched, F.col("before.next_day")).alias("first_touch"),
                             F.when(touched, F.col("until.day")).alias("last_touch"))
    rest = spans.where(~real).select("*", *[F.lit(0).cast("bigint").alias(k) for k in KINDS])
    return answers.unionByName(rest, allowMissingColumns=True)


def deal_journey_of(wh) -> DataFrame:
    """Per closed deal: its outcome and the touches of its account from creation to close."""
    closed = (wh.core("opportunity").withColumn("outcome", opportunity_status()).where("outcome <> 'Open'")
              .select(F.col("id").alias("opportunity_id"), "outcome", "account_id",
                      F.to_date("created_date").alias("first_day"), F.col("close_date").alias("last_day")))
    return touches_in_spans(closed, touches_per_day(wh)).select("opportunity_id", "outcome", *KINDS, "first_touch", "last_touch")


# What a deal is judged by: numbers and labels known of open and closed deals alike.
NUMBERS = ("amount_scale", "task_rate", "meeting_rate")
LABELS = ("deal_type", "segment", "industry")


def deal_features(wh, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per deal: its status, size and type, its account's kind, and how busily the account was worked on at first.

    Activities count from the creation for ``FIRST_DAYS`` days, or until the deal closed or ``as_of`` came,
    and are given per day, so that what happens late in a won deal doesn't tell its outcome.
    """
    deals = wh.core("opportunity").select(
        F.col("id").alias("opportunity_id"), "owner_id", "account_id", "amount", opportunity_status().alias("status"),
        normalize_opportunity_type("type").alias("deal_type"), F.to_date("created_date").alias("first_day"),
        F.least(F.date_add(F.to_date("created_date"), FIRST_DAYS - 1), F.when(F.col("is_closed"), F.col("close_date")),
                F.lit(as_of).cast("date")).alias("last_day"))
    accounts = wh.core("account").select(F.col("id").alias("account_id"), F.col("hg_account_segment_c").alias("segment"), "industry")
    days = F.greatest(F.datediff("last_day", "first_day") + 1, F.lit(1))
    return (touches_in_spans(deals, touches_per_day(wh, campaigns=False)).join(accounts, "account_id", "left")
            .select("opportunity_id", "owner_id", "amount", "status",
                    F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("amount_scale"),
                    F.log1p(F.col("tasks") / days).alias("task_rate"), F.log1p(F.col("meetings") / days).alias("meeting_rate"),
                    *LABELS))


def score_open_deals(features: DataFrame) -> DataFrame:
    """``opportunity_id, owner_id, amount, win_score, expected_amount`` for every open deal.

    A logistic regression learns from the closed deals of ``features``.  ``win_score`` is the
    probability that a deal is won, and ``expected_amount`` the amount times that.  Missing numbers
    and labels add nothing to a score.  Without any closed deal, scores are NULL.
    """
    features = cut_lineage(features)
    closed = features.where("status <> 'Open'").withColumn("label", (F.col("status") == "Won").cast("double"))
    opened = features.where("status = 'Open'")
    if closed.isEmpty():
        scored = opened.withColumn("win_score", F.lit(None).cast("double"))
    else:
        hasher = FeatureHasher(inputCols=[*NUMBERS, *LABELS], outputCol="features", numFeatures=4096)
        model = without_summary(Pipeline(stages=[hasher, LogisticRegression(regParam=0.01, maxIter=50)]).fit(closed))
        scored = model.transform(opened).withColumn("win_score", vector_to_array("probability")[1])
    return scored.select("opportunity_id", "owner_id", "amount", "win_score",
                         (F.col("amount").cast("double") * F.col("win_score")).alias("expected_amount"))


def deal_journey(spark: SparkSession, raw_dir: str) -> DataFrame:
    return deal_journey_of(Warehouse(spark, raw_dir))


def deal_win_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    return score_open_deals(deal_features(Warehouse(spark, raw_dir)))


# --- Reference SQL

DEAL_JOURNEY_SQL = with_models(["fct_opportunity", "fct_task", "fct_event", "fct_campaign_member", "dim_contact"], """,
touches AS (SELECT account_id, activity_date AS d, 'task' AS kind FROM fct_task
            UNION ALL SELECT account_id, activity_date, 'meeting' FROM fct_event
            UNION ALL SELECT c.account_id, m.created_date::DATE, 'campaign'
                      FROM fct_campaign_member m JOIN dim_contact c ON c.id = m.contact_id)
SELECT o.id AS opportunity_id, CASE WHEN o.is_won THEN 'Won' ELSE 'Lost' END AS outcome,
       count(*) FILTER (WHERE kind = 'task') AS tasks, count(*) FILTER (WHERE kind = 'meeting') AS meetings,
       count(*) FILTER (WHERE kind = 'campaign') AS campaign_touches, min(d) AS first_touch, max(d) AS last_touch
FROM fct_opportunity o
LEFT JOIN touches t ON t.account_id = o.account_id AND t.d BETWEEN o.created_date::DATE AND o.close_date
WHERE o.is_won OR o.is_closed GROUP BY o.id, o.is_won
""")
