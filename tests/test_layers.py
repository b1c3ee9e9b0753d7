"""Staging and core tables: reference SQL, column contracts and hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from gtmforge.operators.layers import stage, to_core
from gtmforge.plans import tables as TB
from gtmforge.sources import contracts as C
from gtmforge.sources.raw import ContractError, check_columns
from tests.oracle import assert_same

TABLES = [
    (TB.stg_account, TB.STG_ACCOUNT_SQL), (TB.stg_contact, TB.STG_CONTACT_SQL), (TB.stg_lead, TB.STG_LEAD_SQL),
    (TB.stg_lead_extended, TB.STG_LEAD_EXTENDED_SQL), (TB.stg_opportunity, TB.STG_OPPORTUNITY_SQL),
    (TB.stg_opportunity_extended, TB.STG_OPPORTUNITY_EXTENDED_SQL),
    (TB.stg_opportunity_field_history, TB.STG_OPPORTUNITY_FIELD_HISTORY_SQL),
    (TB.stg_campaign, TB.STG_CAMPAIGN_SQL), (TB.stg_campaign_member, TB.STG_CAMPAIGN_MEMBER_SQL),
    (TB.stg_campaign_influence, TB.STG_CAMPAIGN_INFLUENCE_SQL), (TB.stg_task, TB.STG_TASK_SQL),
    (TB.stg_event, TB.STG_EVENT_SQL), (TB.stg_user, TB.STG_USER_SQL), (TB.stg_period, TB.STG_PERIOD_SQL),
    (TB.dim_account, TB.DIM_ACCOUNT_SQL), (TB.dim_contact, TB.DIM_CONTACT_SQL), (TB.dim_lead, TB.DIM_LEAD_SQL),
    (TB.dim_user, TB.DIM_USER_SQL), (TB.dim_campaign, TB.DIM_CAMPAIGN_SQL),
    (TB.dim_forecasting_period, TB.DIM_FORECASTING_PERIOD_SQL), (TB.fct_opportunity, TB.FCT_OPPORTUNITY_SQL),
    (TB.fct_campaign_member, TB.FCT_CAMPAIGN_MEMBER_SQL), (TB.fct_campaign_influence, TB.FCT_CAMPAIGN_INFLUENCE_SQL),
    (TB.fct_task, TB.FCT_TASK_SQL), (TB.fct_event, TB.FCT_EVENT_SQL),
]


@pytest.mark.parametrize("query,sql", TABLES, ids=[q.__name__ for q, _ in TABLES])
def test_table_matches_sql(spark, sf01, odd_dir, query, sql):
    for d in (sf01, odd_dir):
        df = query(spark, d)
        n = assert_same(df, d, sql)
        key = "field_history_id" if "field_history" in query.__name__ else "id"
        assert df.select(key).distinct().count() == n


def test_column_contracts():
    acct = C.ACCOUNT
    assert len(acct.staging_columns()) == 56 and acct.staging_columns()[-2:] == ["last_synced_at", "_fivetran_deleted"]
    assert acct.core_columns()[-2:] == ["last_synced_at", "dbt_updated_at"]
    assert len(C.OPPORTUNITY.staging_columns()) == 114
    assert C.PRICEBOOK.core_columns()[-4:] == ["is_deleted", "_fivetran_deleted", "last_synced_at", "dbt_updated_at"]
    assert len(C.PRICEBOOK.core_columns()) == 17
    assert len(C.QUOTE_LINE_ITEM.staging_columns()) == 36 and len(C.QUOTE_LINE_ITEM.core_columns()) == 37
    fh = C.OPPORTUNITY_FIELD_HISTORY.staging_columns()
    assert fh == ["field_history_id", "opportunity_id", "changed_by_user_id", "field", "previous_value", "new_value",
                  "change_date", "last_synced_at", "_fivetran_deleted"]
    assert len(C.ALL_CONTRACTS) == 25
    assert sum(1 for c in C.ALL_CONTRACTS.values() if c.core_name) == 23


def _account_rows(spark):
    base = dt.datetime(2024, 2, 1)
    def h(n):
        return None if n is None else base + dt.timedelta(hours=n)

    rows = [
        ("A1", "Old", False, False, h(1)), ("A1", "New", False, False, h(2)),
        ("A2", "Live", False, False, h(1)), ("A2", "Gone", True, False, h(2)),
        ("A3", "Flags", None, None, h(1)), ("A4", None, False, False, h(1)),
        ("A5", "The HOGWARTS Co", False, False, h(1)), ("A6", "Purged", False, True, h(1)),
        ("A7", "Undated", False, False, None), ("A7", "Dated", False, False, h(1)),
        ("A8", "Real", False, False, h(1)), ("A8", "hogwarts", False, False, h(2)),
        ("A9", "Replay", False, False, h(3)), ("A9", "Replay", False, False, h(3)),
    ]
    schema = "id string, name string, is_deleted boolean, _fivetran_deleted boolean, _fivetran_synced timestamp_ntz"
    return spark.createDataFrame(rows, schema)


SMALL = C.custom_contract("account", "id, name", test_name_column="name")


def test_staging_edge_cases(spark):
    got = {r.id: r.name for r in stage(_account_rows(spark), SMALL).collect()}
    assert got == {"A1": "New", "A2": "Live", "A3": "Flags", "A7": "Dated", "A8": "Real", "A9": "Replay"}


def test_staging_rank_first(spark):
    got = {r.id: r.name for r in stage(_account_rows(spark), SMALL, rank_first=True).collect()}
    assert got == {"A1": "New", "A3": "Flags", "A7": "Dated", "A9": "Replay"}


def test_staging_only_stage_name_changes(spark):
    rows = [("h1", "o1", "StageName"), ("h2", "o1", "stagename"), ("h3", "o1", "Amount"), ("h4", "o1", None)]
    df = (spark.createDataFrame(rows, "id string, opportunity_id string, field string")
          .selectExpr("*", "'u' AS created_by_id", "'a' AS old_value", "'b' AS new_value",
                      "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS created_date", "false AS is_deleted",
                      "false AS _fivetran_deleted", "TIMESTAMP_NTZ '2024-01-02 00:00:00' AS _fivetran_synced"))
    out = stage(df, C.OPPORTUNITY_FIELD_HISTORY)
    assert [r.field_history_id for r in out.collect()] == ["h1"]
    assert out.columns == C.OPPORTUNITY_FIELD_HISTORY.staging_columns()


def test_empty_input_keeps_columns(spark):
    from gtmforge.sources.raw import declared_schema
    empty = spark.createDataFrame([], declared_schema(C.QUOTE_LINE_ITEM))
    staged = stage(empty, C.QUOTE_LINE_ITEM)
    core = to_core(staged, C.QUOTE_LINE_ITEM, "2025-01-08 00:00:00")
    assert staged.count() == 0 and core.count() == 0
    assert len(staged.columns) == 36 and len(core.columns) == 37


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([("a", 1)], "id string, name int")
    with pytest.raises(ContractError, match="missing columns"):
        check_columns(df.schema, C.ACCOUNT.raw_columns(), "crm_account")
    with pytest.raises(ContractError, match="type mismatches"):
        check_columns(df.schema, [("id", C._TYPES["string"]), ("name", C._TYPES["string"])], "t")


def test_core_stamp_and_tail(spark, sf001):
    df = TB.dim_user(spark, sf001)
    assert df.columns == C.USER.core_columns()
    stamps = {r.dbt_updated_at for r in df.select("dbt_updated_at").distinct().collect()}
    assert stamps == {dt.datetime(2025, 1, 8)}


def test_result_does_not_depend_on_partitioning(spark, sf01):
    a = TB.stg_task(spark, sf01)
    raw = spark.read.parquet(f"{sf01}/crm_task.parquet").repartition(13, "owner_id")
    b = stage(raw, C.TASK)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
