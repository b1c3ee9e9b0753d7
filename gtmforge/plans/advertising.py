"""Advertising metrics joined to the people and accounts they reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmforge.functions.columns import explode_list

MONEY = "decimal(28,2)"

_BY = {
    "account": ("tracking_aggregation", ["adroll_account_c"]),
    "person": ("tracking_data", ["adroll_contact_c", "adroll_lead_c"]),
    "day": ("tracking_aggregation", ["adroll_date_c"]),
}
_OBJECTS = {
    "tracking_aggregation": "adroll_roll_works_tracking_data_aggregation_c",
    "tracking_data": "adroll_ad_roll_tracking_data_c",
}


def ad_performance_of(wh, by: str = "account") -> DataFrame:
    """Impressions, clicks, spend, conversions and click rate (a ratio of sums) by account, person or day."""
    source, keys = _BY[by]
    df = wh.core(_OBJECTS[source])
    spend = F.coalesce(F.col("adroll_impression_costs_c"), F.lit(0))
    if "adroll_click_costs_c" in df.columns:
        spend = spend + F.coalesce(F.col("adroll_click_costs_c"), F.lit(0))
    conversions = F.coalesce(F.col("adroll_click_conversion_c"), F.lit(0)) + F.coalesce(
        F.col("adroll_view_conversion_c"), F.lit(0))
    out = (df.groupBy(*keys)
           .agg(F.sum("adroll_impressions_c").alias("impressions"), F.sum("adroll_clicks_c").alias("clicks"),
                F.sum(spend).cast(MONEY).alias("spend"), F.sum(conversions).alias("conversions")))
    return out.withColumn("click_rate", F.try_divide(F.col("clicks").cast("double"),
                                                      F.col("impressions").cast("double")))


def _people(wh):
    contacts = wh.core("contact").select(F.col("id").alias("adroll_contact_c"), F.col("name").alias("contact_name"),
                                         F.col("account_id").alias("contact_account_id"))
    leads = wh.staged("lead", extended=True).select(F.col("id").alias("adroll_lead_c"),
                                                    F.col("name").alias("lead_name"),
                                                    F.col("company").alias("lead_company"))
    return contacts, leads


def ad_user_context_of(wh) -> DataFrame:
    contacts, leads = _people(wh)
    return (wh.core("adroll_user_summary_c").join(contacts, "adroll_contact_c", "left")
            .join(leads, "adroll_lead_c", "left"))


def ad_account_context_of(wh) -> DataFrame:
    accounts = wh.core("account").select(F.col("id").alias("adroll_account_c"), F.col("name").alias("account_name"))
    return wh.core("adroll_account_summary_c").join(accounts, "adroll_account_c", "left")


def ad_tracking_context_of(wh) -> DataFrame:
    contacts, leads = _people(wh)
    return (wh.core("adroll_ad_roll_tracking_data_c").join(contacts, "adroll_contact_c", "left")
            .join(leads, "adroll_lead_c", "left"))


def ad_aggregate_context_of(wh) -> DataFrame:
    """Aggregated daily advertising rows with their account, contact and lead."""
    contacts, leads = _people(wh)
    accounts = wh.core("account").select(F.col("id").alias("adroll_account_c"), F.col("name").alias("account_name"))
    return (wh.core("adroll_roll_works_tracking_data_aggregation_c")
            .join(accounts, "adroll_account_c", "left").join(contacts, "adroll_contact_c", "left")
            .join(leads, "adroll_lead_c", "left")
            .select(F.col("id").alias("aggregation_id"), "adroll_date_c", "adroll_account_c", "account_name",
                    "adroll_contact_c", "contact_name", "adroll_lead_c", "lead_name", "adroll_impressions_c",
                    "adroll_clicks_c", "adroll_impression_costs_c"))


def ad_reach_by_address_of(wh) -> DataFrame:
    """Per cross-device e-mail address: tracked people, days and impressions.

    The per-person daily rows carry a delimited list of the addresses they were
    reached on; each address becomes its own row before aggregating.
    """
    rows = explode_list(wh.core("adroll_ad_roll_tracking_data_c"), "adroll_xdevice_email_list_c", ";", "address")
    return (rows.withColumn("address", F.lower("address"))
            .groupBy("address")
            .agg(F.count_distinct(F.coalesce("adroll_contact_c", "adroll_lead_c")).alias("people"),
                 F.count_distinct("adroll_date_c").alias("days"),
                 F.sum("adroll_impressions_c").alias("impressions")))
