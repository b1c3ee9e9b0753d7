"""Deal journeys against reference SQL and small rows, and win scores against held-out outcomes."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from gtmforge.plans import deals as D
from tests.oracle import assert_same


def test_journeys_match_sql(spark, sf01, odd_dir):
    for d in (sf01, odd_dir):
        assert assert_same(D.deal_journey(spark, d), d, D.DEAL_JOURNEY_SQL)


def test_spans_at_their_edges(spark):
    def day(n: int) -> dt.date:
        return dt.date(2024, 1, 1) + dt.timedelta(n)
    days = spark.createDataFrame([("a", day(n), 1, n, 0) for n in (0, 3, 40)],
                                 "account_id string, day date, tasks long, meetings long, campaign_touches long")
    spans = [("all", "a", day(0), day(40)), ("first", "a", day(0), day(0)), ("gap", "a", day(4), day(39)),
             ("before", "a", day(-9), day(-1)), ("after", "a", day(41), day(99)), ("turned", "a", day(3), day(0)),
             ("open", "a", day(0), None), ("none", None, day(0), day(40)), ("quiet", "b", day(0), day(40))]
    frame = spark.createDataFrame(spans, "name string, account_id string, first_day date, last_day date")
    found = {r.name: (r.tasks, r.meetings, r.first_touch, r.last_touch) for r in D.touches_in_spans(frame, days).collect()}
    none = (0, 0, None, None)
    assert found == {name: none for name, *_ in spans} | {
        "all": (3, 43, day(0), day(40)), "first": (1, 0, day(0), day(0))}
    assert {r.tasks for r in D.touches_in_spans(frame, days.limit(0)).collect()} == {0}


FEATURES = ("opportunity_id string, owner_id string, amount double, status string, amount_scale double, "
            "task_rate double, meeting_rate double, deal_type string, segment string, industry string")


def test_scores_order_held_out_deals(spark):
    """Deals are made up so that meetings and the segment decide most outcomes."""
    chance, rows, wins = random.Random(5), [], {}
    for i in range(3000):
        meetings, segment = chance.random(), chance.choice(["Enterprise", "Small", None])
        won = chance.random() < 0.1 + 0.6 * (meetings > 0.5) + 0.2 * (segment == "Enterprise")
        if i % 3 == 0:
            wins[str(i)] = won
        rows.append((str(i), None, 100.0, "Open" if i % 3 == 0 else "Won" if won else "Lost", 4.6,
                     None if i % 7 == 0 else chance.random(), meetings, None, segment, "Retail"))
    scores = {r.opportunity_id: r.win_score for r in D.score_open_deals(spark.createDataFrame(rows, FEATURES)).collect()}
    assert scores.keys() == wins.keys() and all(0 <= s <= 1 for s in scores.values())
    won, lost = ([scores[i] for i in wins if wins[i] == w] for w in (True, False))
    assert sum(a > b for a in won for b in lost) > 0.75 * len(won) * len(lost)
    assert abs(sum(scores.values()) - len(won)) < 0.1 * len(scores)


def test_scores_without_closed_deals_or_losses(spark):
    opened = ("1", "u", 10.0, "Open", 2.3, 0.0, 0.0, None, None, None)
    assert [tuple(r) for r in D.score_open_deals(spark.createDataFrame([opened], FEATURES)).collect()] == [
        ("1", "u", 10.0, None, None)]
    for status, score in (("Won", 1.0), ("Lost", 0.0)):
        frame = spark.createDataFrame([opened, ("2", "u", 10.0, status, 2.3, 0.0, 0.0, None, None, None)], FEATURES)
        assert [r.win_score for r in D.score_open_deals(frame).collect()] == [score]


def test_scores_after_rows_were_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = [(s, None, 10.0, s, 2.3, 0.0, 0.0, None, None, None) for s in ("Open", "Won", "Lost")]
    assert [0 < r.win_score < 1 for r in D.score_open_deals(spark.createDataFrame(rows, FEATURES)).collect()] == [True]


def test_every_open_deal_has_a_score(spark, sf01, odd_dir):
    for d in (sf01, odd_dir):
        rows = D.deal_win_score(spark, d).collect()
        opened = D.Warehouse(spark, d).core("opportunity").where(D.opportunity_status() == "Open")
        assert sorted(str(r.opportunity_id) for r in rows) == sorted(str(r.id) for r in opened.collect())
        assert all(0 < r.win_score < 1 for r in rows)
