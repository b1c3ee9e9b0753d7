"""Refresh, inventory, extra test patterns, source stacking, custom objects and mail directions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gtmforge.plans import integration as I
from gtmforge.plans.refresh import refresh, register_raw
from gtmforge.sources import contracts as C
from gtmforge.sources.warehouse import inventory, table_comments
from tests.oracle import assert_same


def test_filter_test_patterns(spark, sf01, odd_dir):
    for d in (sf01, odd_dir):
        assert_same(I.filter_test_patterns(spark, d), d, I.FILTER_TEST_PATTERNS_SQL)


def test_refresh_writes_replaces_and_describes(spark, sf001):
    objects = ("account", "user", "opportunity_field_history")
    first = {(r.layer, r.table_name): r.row_count for r in refresh(spark, sf001, objects, prefix="t_").collect()}
    again = {(r.layer, r.table_name): r.row_count for r in refresh(spark, sf001, objects, prefix="t_").collect()}
    assert first == again
    assert first[("staging", "stg_account")] == first[("core", "dim_account")]
    assert ("core", "stg_opportunity_field_history") not in first and len(first) == 5
    desc, cols = table_comments(spark, "t_gtm_core.dim_account")
    assert desc and "Companies" in desc and cols["id"] and cols["dbt_updated_at"]
    assert spark.table("t_gtm_staging.stg_account").columns == C.ACCOUNT.staging_columns()
    register_raw(spark, sf001, objects, prefix="t_")
    inv = {(r.layer, r.table_name): r.row_count for r in inventory(spark, ("raw", "core"), "dim_*", prefix="t_")
           .collect()}
    assert inv == {("core", "dim_account"): first[("core", "dim_account")],
                   ("core", "dim_user"): first[("core", "dim_user")]}


def test_union_sources_prefixes_keys(spark):
    a = spark.createDataFrame([("1", "9", "x")], "id string, account_id string, name string")
    b = spark.createDataFrame([("1", None)], "id string, account_id string")
    out = I.union_sources({"east": a, "west": b}, ["id", "account_id"]).orderBy("source_system").collect()
    assert [(r.source_system, r.id, r.account_id, r.name) for r in out] == [
        ("east", "east:1", "east:9", "x"), ("west", "west:1", None, None)]


def test_custom_object(spark):
    contract = C.custom_contract("product", "id, name, family, list_price decimal", core_name="dim_product")
    rows = [("p1", "Widget", "Core", 10, False, False, "2024-01-01"),
            ("p1", "Widget v2", "Core", 12, False, False, "2024-02-01"),
            ("p2", "Gadget", None, 5, True, False, "2024-01-01")]
    raw = (spark.createDataFrame(rows, "id string, name string, family string, list_price int, is_deleted boolean, "
                                       "_fivetran_deleted boolean, synced string")
           .select("id", "name", "family", F.col("list_price").cast("decimal(18,2)").alias("list_price"),
                   "is_deleted", "_fivetran_deleted", F.col("synced").cast("timestamp_ntz").alias("_fivetran_synced")))
    staged, core = I.custom_object_tables(raw, contract)
    assert [(r.id, r.name) for r in staged.collect()] == [("p1", "Widget v2")]
    assert core.columns == ["id", "name", "family", "list_price", "last_synced_at", "dbt_updated_at"]


def test_email_direction_labels(spark, sf01):
    out = I.email_direction_labels(spark, sf01)
    labels = {r.email_direction for r in out.select("email_direction").distinct().collect()}
    assert labels <= {"Inbound", "Outbound", "Unknown"} and "Outbound" in labels and "Inbound" in labels
    # Each mail task is labelled once.
    assert out.count() == out.select("task_id").distinct().count()


@pytest.mark.parametrize("subject,call_type,expected", [
    ("Email: Re: pricing", None, "Inbound"), ("Email: Quick question", None, "Outbound"),
    ("Reply from buyer received", None, "Inbound"), ("Check in", "Outbound", "Outbound"), ("Check in", None, "Unknown"),
    (None, None, "Unknown"),
])
def test_email_direction_rules(spark, subject, call_type, expected):
    from gtmforge.functions.columns import email_direction
    df = spark.createDataFrame([(subject, call_type)], "subject string, call_type string")
    assert df.select(email_direction().alias("d")).first().d == expected


def test_refresh_replaces_files_left_by_an_earlier_session(spark, sf001):
    objects = ("user",)
    first = {(r.layer, r.table_name): r.row_count for r in refresh(spark, sf001, objects, prefix="s_").collect()}
    # A new session with a session-scoped catalog no longer knows the tables, but their files remain.
    for t in ("s_gtm_staging.stg_user", "s_gtm_core.dim_user"):
        spark.sql(f"DROP TABLE {t}")
    again = {(r.layer, r.table_name): r.row_count for r in refresh(spark, sf001, objects, prefix="s_").collect()}
    assert first == again


def test_email_direction_matches_sql(spark, sf01, odd_dir):
    for d in (sf01, odd_dir):
        assert_same(I.email_direction_labels(spark, d), d, I.EMAIL_DIRECTION_SQL)
