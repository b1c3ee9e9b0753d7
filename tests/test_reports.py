"""Reports compared with their reference SQL on the regular and the odd tables."""

from __future__ import annotations

import pytest

from gtmforge.plans import reports as R
from tests.oracle import assert_same

CASES = [
    (R.open_deals_by_stage, R.OPEN_DEALS_BY_STAGE_SQL),
    (R.open_deals_with_account, R.OPEN_DEALS_WITH_ACCOUNT_SQL),
    (R.top_open_deals, R.TOP_OPEN_DEALS_SQL),
    (R.recent_activities, R.RECENT_ACTIVITIES_SQL),
    (R.campaign_performance, R.CAMPAIGN_PERFORMANCE_SQL),
    (R.campaign_performance_corrected, R.CAMPAIGN_PERFORMANCE_CORRECTED_SQL),
    (R.lead_funnel, R.LEAD_FUNNEL_SQL),
    (R.rep_performance, R.REP_PERFORMANCE_SQL),
    (R.rep_performance_corrected, R.REP_PERFORMANCE_CORRECTED_SQL),
    (R.activity_targets, R.ACTIVITY_TARGETS_SQL),
    (R.event_targets, R.EVENT_TARGETS_SQL),
    (R.campaigns_for_contact, R.CAMPAIGNS_FOR_CONTACT_SQL),
    (R.deals_for_account, R.DEALS_FOR_ACCOUNT_SQL),
    (R.deals_for_owner, R.DEALS_FOR_OWNER_SQL),
    (R.tasks_for_contact, R.TASKS_FOR_CONTACT_SQL),
    (R.member_context, R.MEMBER_CONTEXT_SQL),
    (R.converted_leads, R.CONVERTED_LEADS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, sf01, odd_dir, query, sql):
    for d in (sf01, odd_dir):
        assert_same(query(spark, d), d, sql)


def test_revenue_is_unknown_only_if_all_won_deals_lack_a_share(spark):
    """Groups by name: won without a share; the same beside a campaign without influence; lost without a share."""
    class Small:
        tables = {
            "campaign": ([("1", "won"), ("2", "mixed"), ("3", "mixed"), ("4", "lost")], "id string, name string"),
            "campaign_member": ([], "campaign_id string, contact_id string, status string"),
            "opportunity": ([("w", True), ("l", False)], "id string, is_won boolean"),
            "campaign_influence": ([("1", "w", None), ("2", "w", None), ("4", "l", None)],
                                   "campaign_id string, opportunity_id string, revenue_share decimal(18,2)"),
        }

        def core(self, obj):
            df = spark.createDataFrame(*self.tables[obj])
            return df.selectExpr("*", "'x' AS type", "CAST(1 AS DECIMAL(18,2)) AS actual_cost") if obj == "campaign" else df
    from gtmforge.plans.reports import campaign_performance_report
    revenue = {r.campaign_name: r.influenced_revenue for r in campaign_performance_report(Small()).collect()}
    assert revenue == {"won": None, "mixed": 0, "lost": 0}
    true = {r.campaign_name: r.influenced_revenue for r in campaign_performance_report(Small(), fan_out=False).collect()}
    assert true == {"won": 0, "mixed": 0, "lost": 0}
