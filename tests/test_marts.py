"""Analyses compared with their reference SQL on the regular and the odd tables."""

from __future__ import annotations

import pytest

from gtmforge.plans import marts as M
from tests.oracle import assert_same

CASES = [
    (M.stage_intervals, M.STAGE_INTERVALS_SQL),
    (M.stage_velocity, M.STAGE_VELOCITY_SQL),
    (M.stage_as_of_activity, M.STAGE_AS_OF_ACTIVITY_SQL),
    (M.pipeline_snapshot, M.PIPELINE_SNAPSHOT_SQL),
    (M.stage_conversion, M.STAGE_CONVERSION_SQL),
    (M.fiscal_period_assignment, M.FISCAL_PERIOD_ASSIGNMENT_SQL),
    (M.period_trend, M.PERIOD_TREND_SQL),
    (M.manager_hierarchy, M.MANAGER_HIERARCHY_SQL),
    (M.manager_open_amount_rollup, M.MANAGER_OPEN_AMOUNT_ROLLUP_SQL),
    (M.account_tree_rollup, M.ACCOUNT_TREE_ROLLUP_SQL),
    (M.campaign_tree_rollup, M.CAMPAIGN_TREE_ROLLUP_SQL),
    (M.campaign_tree_reach, M.CAMPAIGN_TREE_REACH_SQL),
    (M.win_loss, M.WIN_LOSS_SQL),
    (M.win_loss_by_industry, M.WIN_LOSS_BY_INDUSTRY_SQL),
    (M.win_loss_by_owner, M.WIN_LOSS_BY_OWNER_SQL),
    (M.engagement_by_rep, M.ENGAGEMENT_BY_REP_SQL),
    (M.open_deal_health, M.OPEN_DEAL_HEALTH_SQL),
    (M.opportunity_metrics, M.OPPORTUNITY_METRICS_SQL),
    (M.normalize_opportunity_type, M.NORMALIZE_OPPORTUNITY_TYPE_SQL),
    (M.campaign_cost_per_response, M.CAMPAIGN_COST_PER_RESPONSE_SQL),
    (M.influence_amounts, M.INFLUENCE_AMOUNTS_SQL),
    (M.campaign_attribution, M.CAMPAIGN_ATTRIBUTION_SQL),
    (M.campaign_attributed_amounts, M.CAMPAIGN_ATTRIBUTED_AMOUNTS_SQL),
    (M.campaign_roi, M.CAMPAIGN_ROI_SQL),
    (M.engagement_summary, M.ENGAGEMENT_SUMMARY_SQL),
    (M.resolve_contacts, M.RESOLVE_CONTACTS_SQL),
    (M.resolve_accounts, M.RESOLVE_ACCOUNTS_SQL),
    (M.cascade_test_exclusion, M.CASCADE_TEST_EXCLUSION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_analysis_matches_sql(spark, sf01, odd_dir, query, sql):
    for d in (sf01, odd_dir):
        assert_same(query(spark, d), d, sql)


def test_short_blocks_match_sql(spark, sf01):
    from gtmforge.operators.joins import stage_as_of
    from gtmforge.plans.model import Warehouse
    wh = Warehouse(spark, sf01)
    deals = wh.core("opportunity").select(M.F.col("id").alias("opportunity_id"))
    tasks = (wh.core("task").select(M.F.col("id").alias("task_id"), M.F.col("what_id").alias("opportunity_id"),
                                    M.F.col("created_date").alias("activity_at"))
             .join(deals, "opportunity_id", "left_semi"))
    history = wh.staged("opportunity_field_history")
    split = stage_as_of(tasks, history, block="day")
    assert_same(split.select("task_id", "opportunity_id", "activity_at", "stage_at_activity"), sf01,
                M.STAGE_AS_OF_ACTIVITY_SQL)


def test_results_do_not_depend_on_session_time_zone(spark, sf01):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_same(M.stage_velocity(spark, sf01), sf01, M.STAGE_VELOCITY_SQL)
        assert_same(M.resolve_contacts(spark, sf01), sf01, M.RESOLVE_CONTACTS_SQL)
        assert_same(M.open_deal_health(spark, sf01), sf01, M.OPEN_DEAL_HEALTH_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
