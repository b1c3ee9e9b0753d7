"""Figures per fiscal period against reference SQL."""

from __future__ import annotations

import pytest

from gtmforge.plans import scorecards as S
from tests.oracle import assert_same

QUERIES = [S.monthly_scorecard, S.open_amount_bridge, S.revenue_forecast]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_matches_sql(spark, sf01, odd_dir, query):
    for d in (sf01, odd_dir):
        assert assert_same(query(spark, d), d, getattr(S, f"{query.__name__.upper()}_SQL"))


def test_the_bridge_adds_up(spark, sf01):
    rows = S.open_amount_bridge(spark, sf01).collect()
    assert any(r.closing_amount for r in rows)
    for r in rows:
        assert r.opening_amount + r.new_amount + r.changed_amount - r.won_amount - r.lost_amount == r.closing_amount
