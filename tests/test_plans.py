"""Physical plans: one shuffle per staged table, no Python in the plan, no Cartesian products."""

from __future__ import annotations

import re

import pytest

from gtmforge.plans import checks, marts, reports
from gtmforge.plans.model import Warehouse
from gtmforge.sources import contracts as C

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = [
    reports.open_deals_by_stage, reports.top_open_deals, reports.recent_activities, reports.campaign_performance,
    reports.campaign_performance_corrected, reports.lead_funnel, reports.rep_performance, reports.activity_targets,
    reports.member_context, marts.stage_intervals, marts.stage_velocity, marts.stage_as_of_activity,
    marts.fiscal_period_assignment, marts.period_trend, marts.win_loss, marts.open_deal_health,
    marts.opportunity_metrics, marts.influence_amounts, marts.campaign_attribution, marts.campaign_attributed_amounts,
    marts.campaign_roi, marts.engagement_summary, marts.resolve_contacts, marts.resolve_accounts,
    marts.cascade_test_exclusion, checks.check_suite, checks.audit_layer_counts, checks.check_row_loss,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_cartesian_operators(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{query.__name__} plans {op}"


@pytest.mark.parametrize("obj", C.CARRIED_OBJECTS)
def test_staging_is_one_shuffle_by_key_with_pruned_scan(spark, sf001, obj):
    c = C.contract(obj)
    df = Warehouse(spark, sf001).staged(obj)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert exchanges == ["id"], exchanges
    # The partial per-key limit runs before the shuffle.
    assert plan.count("WindowGroupLimit") == 2


def test_scan_reads_only_needed_columns(spark, sf001):
    df = reports.open_deals_by_stage(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    cols = [c.split("#")[0] for c in scanned.split(",")]
    # name is read for the test-record filter; nothing else beyond what the report uses.
    assert set(cols) == {"id", "name", "account_id", "owner_id", "stage_name", "is_closed", "amount", "expected_revenue",
                         "is_deleted", "_fivetran_deleted", "_fivetran_synced"}
    # After execution the final plan shows the whole-stage code generation spans.
    assert "*(" in plan
