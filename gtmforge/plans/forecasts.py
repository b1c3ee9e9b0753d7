"""Quotas and forecasts against the deals that closed or remain open in each fiscal period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmforge.operators.joins import assign_period

MONEY = "decimal(28,2)"


def _deals_by_period(wh, period_type: str) -> DataFrame:
    deals = (wh.core("opportunity").where(F.col("close_date").isNotNull())
             .select("owner_id", "close_date", "amount", "is_won", "is_closed", "forecast_category_name"))
    return assign_period(deals, "close_date", wh.core("period"), period_type).where(F.col("period_id").isNotNull())


def quota_attainment_of(wh, period_type: str = "Month") -> DataFrame:
    """Won amount divided by summed quota, per quota owner and fiscal period."""
    quotas = (wh.core("forecasting_quota").groupBy(F.col("quota_owner_id").alias("owner_id"), "period_id")
              .agg(F.sum("quota_amount").cast(MONEY).alias("quota")))
    won = (_deals_by_period(wh, period_type).where(F.col("is_won") == F.lit(True))
           .groupBy("owner_id", "period_id").agg(F.sum("amount").cast(MONEY).alias("won_amount")))
    return (quotas.join(won, ["owner_id", "period_id"], "left")
            .select("owner_id", "period_id", "quota", F.coalesce("won_amount", F.lit(0).cast(MONEY)).alias("won_amount"))
            .withColumn("attainment", F.when(F.col("quota") != 0,
                                             F.col("won_amount").cast("double") / F.col("quota").cast("double"))))


def forecast_accuracy_of(wh, period_type: str = "Month") -> DataFrame:
    """Owner-only forecast amounts against won and open deal amounts, per owner, period and category."""
    forecast = (wh.core("forecasting_item")
                .groupBy("owner_id", "period_id", F.col("forecast_category_name").alias("category"))
                .agg(F.sum("owner_only_amount").cast(MONEY).alias("forecast_amount")))
    actual = (_deals_by_period(wh, period_type)
              .groupBy("owner_id", "period_id", F.col("forecast_category_name").alias("category"))
              .agg(F.sum(F.when(F.col("is_won") == F.lit(True), F.col("amount"))).cast(MONEY).alias("won_amount"),
                   F.sum(F.when(F.col("is_closed") == F.lit(False), F.col("amount"))).cast(MONEY)
                   .alias("open_amount")))
    keys = ["owner_id", "period_id", "category"]
    # Stacked and grouped once more, so that equal keys meet also where a part of them is NULL.
    measures = ["forecast_amount", "won_amount", "open_amount"]
    out = (forecast.unionByName(actual, allowMissingColumns=True).groupBy(*keys)
           .agg(*[F.max(m).alias(m) for m in measures]))
    realised = F.coalesce("won_amount", F.lit(0)) + F.coalesce("open_amount", F.lit(0))
    return out.select(*keys, "forecast_amount", "won_amount", "open_amount",
                      (F.col("forecast_amount") - realised).cast(MONEY).alias("forecast_gap"))
