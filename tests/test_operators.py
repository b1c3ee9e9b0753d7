"""Operators on small hand-built rows, checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from gtmforge.functions import columns as FN
from gtmforge.operators.aggregates import exact_median
from gtmforge.operators.joins import (
    assign_period, bounded_lookup, closure, hierarchy_rollup, lookup_first, stage_as_of, subtree_totals,
)
from gtmforge.operators.setops import union_all


def T(h):
    return None if h is None else dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)


def _brute_as_of(acts, changes):
    out = {}
    for tid, key, at in acts:
        best = None
        if at is not None:
            for cid, ck, cat, val in changes:
                if ck == key and cat is not None and cat <= at:
                    if best is None or (cat, cid) > (best[0], best[1]):
                        best = (cat, cid, val)
        out[tid] = best[2] if best else None
    return out


ACTS = [("t1", "o1", T(5)), ("t2", "o1", T(10)), ("t3", "o1", T(1)), ("t4", "o2", T(3)), ("t5", "o1", None),
        ("t6", "o3", T(4)), ("t7", "o1", T(20)), ("t8", "o1", T(10)), ("t9", "o4", T(8)), ("t10", "o4", T(4))]
CHANGES = [("h1", "o1", T(2), "Discovery"), ("h2", "o1", T(10), "Demo"), ("h3", "o1", T(10), "Proposal"),
           ("h4", "o2", T(3), "Prospecting"), ("h5", "o1", None, "Lost"), ("h6", "o1", T(15), "Negotiation"), ("h7", "o4", T(2), "Demo"), ("h8", "o4", T(6), None)]


@pytest.mark.parametrize("block", ["month", "day", "year"])
def test_stage_as_of_matches_brute_force(spark, block):
    acts = spark.createDataFrame(ACTS, "task_id string, opportunity_id string, activity_at timestamp_ntz")
    chg = spark.createDataFrame(CHANGES, "field_history_id string, opportunity_id string, change_date timestamp_ntz, "
                                         "new_value string")
    got = {r.task_id: r.stage_at_activity for r in stage_as_of(acts, chg, block=block).collect()}
    assert got == _brute_as_of(ACTS, CHANGES)
    # A change at the same instant counts, and equal change times go to the greatest id.
    assert got["t2"] == "Proposal" and got["t4"] == "Prospecting" and got["t3"] is None and got["t5"] is None


def test_assign_period_inclusive_and_overlapping(spark):
    periods = spark.createDataFrame(
        [("q1", "Quarter", dt.date(2024, 1, 1), dt.date(2024, 3, 31)),
         ("q2", "Quarter", dt.date(2024, 4, 1), dt.date(2024, 6, 30)),
         ("qx", "Quarter", dt.date(2024, 3, 15), dt.date(2024, 4, 15)),
         ("m1", "Month", dt.date(2024, 1, 1), dt.date(2024, 1, 31))],
        "id string, type string, start_date date, end_date date")
    deals = spark.createDataFrame(
        [("a", dt.date(2024, 1, 1)), ("b", dt.date(2024, 3, 31)), ("c", dt.date(2024, 4, 10)),
         ("d", dt.date(2025, 1, 1))], "deal string, close_date date")
    got = sorted((r.deal, r.period_id or "") for r in
                 assign_period(deals, "close_date", periods, "Quarter").collect())
    assert got == [("a", "q1"), ("b", "q1"), ("b", "qx"), ("c", "q2"), ("c", "qx"), ("d", "")]


def test_closure_handles_cycles_and_missing_parents(spark):
    nodes = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "zz"), ("f", "f")],
                                  "id string, parent string")
    got = {(r.ancestor_id, r.descendant_id): r.depth for r in closure(nodes, "parent").collect()}
    expected = {}
    parent = {"a": "b", "b": "c", "c": "a", "d": "a", "e": "zz", "f": "f"}
    for n in parent:
        chain, cur, depth = [n], n, 0
        expected[(n, n)] = 0
        while parent.get(cur) in parent and parent[cur] not in chain:
            cur, depth = parent[cur], depth + 1
            chain.append(cur)
            expected[(cur, n)] = depth
    assert got == expected


def test_hierarchy_rollup_sums_subtrees(spark):
    nodes = spark.createDataFrame([("r", None), ("a", "r"), ("b", "a"), ("c", "r")], "id string, parent string")
    facts = spark.createDataFrame([("a", 2), ("b", 3), ("b", 4), ("x", 100)], "node string, v int")
    r = {x.id: (x.subtree_size, x.total) for x in
         hierarchy_rollup(nodes, "parent", facts, "node", {"total": F.sum("v")}).collect()}
    assert r == {"r": (4, 9), "a": (2, 9), "b": (1, 7), "c": (1, None)}


def test_subtree_totals_equal_the_closure(spark):
    """A deep chain, a bush, unknown parents, and cycles with branches below them."""
    rows = [(f"c{i}", f"c{i - 1}" if i else None, i) for i in range(70)]
    rows += [(f"b{i}", f"b{(i - 1) // 3}" if i else "gone", 1) for i in range(40)]
    rows += [("x", "y", 1), ("y", "z", 2), ("z", "x", None), ("w", "x", 4), ("v", "w", 8), ("s", "s", 5)]
    nodes = spark.createDataFrame(rows, "id string, parent string, v int")
    expected = (closure(nodes, "parent").join(nodes.select(F.col("id").alias("descendant_id"), "v"), "descendant_id")
                .groupBy("ancestor_id").agg(F.count("*"), F.sum("v")))
    assert sorted(map(tuple, subtree_totals(nodes, "parent", ["v"]).collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("few", [1, 3, 10_000])
def test_exact_median_matches_statistics(spark, few):
    rows = [("s1", float(v), f"i{v}") for v in [5, 1, 3]] + [("s2", float(v), f"j{v}") for v in [4, 1, 2, 8]]
    rows += [(None, 7.0, "n1"), (None, 9.0, "n2"), ("s3", None, "k1"), ("s4", 2.0, "m1"), ("s4", 2.0, "m2")]
    df = spark.createDataFrame(rows, "stage string, days double, id string").repartition(5)
    got = {r.stage: r.median for r in exact_median(df, ["stage"], "days", bins=4, few=few).collect()}
    groups = {}
    for s, v, _ in rows:
        if v is not None:
            groups.setdefault(s, []).append(v)
    assert got == {k: statistics.median(v) for k, v in groups.items()}


def test_exact_median_narrows_down_uneven_values(spark):
    rng = random.Random(6)
    values = {"even": [rng.lognormvariate(0, 6) for _ in range(2_000)], "odd": [rng.randrange(5) ** 9 for _ in range(1_001)]}
    df = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs], "k string, v double")
    assert {r.k: r.median for r in exact_median(df, ["k"], "v", bins=16, few=20).collect()} == pytest.approx(
        {k: statistics.median(vs) for k, vs in values.items()})


def test_bounded_lookup_equals_left_join(spark):
    small = spark.createDataFrame([("d1", "a1"), ("d2", None), ("d3", "a9")], "deal string, account_id string")
    dim = spark.createDataFrame([("a1", "Acme"), ("a2", "Other")], "account_id string, name string")
    a = sorted(tuple(r) for r in bounded_lookup(small, dim, "account_id").select("deal", "name").collect())
    b = sorted(tuple(r) for r in small.join(dim, "account_id", "left").select("deal", "name").collect())
    assert a == b


def test_lookup_first_prefers_earlier_frames(spark):
    a = spark.createDataFrame([("x", "contact")], "id string, name string")
    b = spark.createDataFrame([("x", "lead"), ("y", "lead")], "id string, name string")
    assert {r.id: r.name for r in lookup_first([a, b]).collect()} == {"x": "contact", "y": "lead"}


def test_union_all_stacks_every_frame(spark):
    frames = [spark.range(i, i + 1) for i in range(7)]
    assert sorted(r.id for r in union_all(frames).collect()) == list(range(7))


def test_explode_list_trims_and_drops_blanks(spark):
    df = spark.createDataFrame([("r1", " a; b ;;c "), ("r2", None), ("r3", " ; ")], "id string, items string")
    assert sorted((r.id, r.items) for r in FN.explode_list(df, "items").collect()) == [
        ("r1", "a"), ("r1", "b"), ("r1", "c")]


def test_type_normalisation_depends_only_on_trimmed_lower_type(spark):
    values = ["New Business", " new business ", "NEW BUSINESS", "Renewal", "renewal", "Upsell", "expansion",
              "poc", "Existing Business", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "type string")
    got = [r.n for r in df.select(FN.normalize_opportunity_type("type").alias("n")).collect()]
    assert got == ["New Business"] * 3 + ["Renewal"] * 2 + ["Expansion"] * 2 + ["POC", None, None, None]


def test_match_keys_ignore_case_and_spacing(spark):
    df = spark.createDataFrame([(" Ana@Example.COM ",), ("ana@example.com",), ("  ",), (None,)], "email string")
    keys = [r.k for r in df.select(FN.match_key_email("email").alias("k")).collect()]
    assert keys == ["ana@example.com", "ana@example.com", None, None]
    names = spark.createDataFrame([("  Acme   Corp ",), ("acme corp",), ("ACME\tCORP",)], "name string")
    assert {r.k for r in names.select(FN.match_key_name("name").alias("k")).collect()} == {"acme corp"}


def test_derived_deal_measures(spark):
    df = spark.createDataFrame(
        [(True, True, "100.00", "12.50", dt.datetime(2024, 1, 1, 23), dt.date(2024, 1, 11)),
         (None, True, "10.05", "50.00", dt.datetime(2024, 1, 1), dt.date(2023, 12, 1)),
         (None, None, None, "10.00", dt.datetime(2024, 12, 1), None)],
        "is_won boolean, is_closed boolean, amount string, probability string, created_date timestamp_ntz, "
        "close_date date")
    df = df.select("*", F.col("amount").cast("decimal(18,2)").alias("a"),
                   F.col("probability").cast("decimal(18,2)").alias("p"))
    out = df.select(FN.opportunity_status().alias("s"), FN.opportunity_age(as_of="2025-01-01").alias("age"),
                    FN.expected_revenue("a", "p").alias("er")).collect()
    assert [r.s for r in out] == ["Won", "Lost", "Open"]
    assert [r.age for r in out] == [10, -31, 31]
    assert [str(r.er) if r.er is not None else None for r in out] == ["12.50", "5.03", None]


def test_conditional_aggregates_and_having(spark):
    from gtmforge.operators.aggregates import summarize, top_k
    df = spark.createDataFrame([("a", "x", 1, True), ("a", "y", 2, False), ("a", "x", 3, True), (None, "z", 4, None),
                                (None, "z", 5, True)], "k string, c string, v int, f boolean")
    out = {r.k: tuple(r)[1:] for r in summarize(
        df, ["k"], {"n": F.count(F.lit(1)), "s": FN.sum_if(F.col("f"), "v"), "c": FN.count_if(F.col("f")),
                    "d": FN.distinct_if(F.col("f"), "c")}, having=F.col("n") >= 2).collect()}
    assert out == {"a": (3, 4, 2, 1), None: (2, 5, 1, 1)}
    top = [r.v for r in top_k(df.withColumn("id", F.col("v").cast("string")), "v", 2).collect()]
    assert top == [5, 4]


@pytest.mark.parametrize("width", [1000, 2, 1])
def test_windows_across_blocks(spark, width):
    from gtmforge.operators.windows import lead_in_group, rank_in_group
    rows = [("k1", i, f"r{i:02d}") for i in range(9)] + [("k2", 5, "a"), ("k2", 5, "b"), (None, 1, "n1"),
                                                          (None, 2, "n2"), ("k3", None, "z")]
    df = spark.createDataFrame(rows, "k string, t int, id string").repartition(4)
    lead = {r.id: r.nxt for r in lead_in_group(df, ["k"], ["t", "id"], "id", "nxt", F.floor(F.col("t") / width)).collect()}
    rank = {r.id: (r.rn, r.cnt) for r in rank_in_group(df, ["k"], ["t", "id"], "rn", "cnt", F.floor(F.col("t") / width)).collect()}
    groups = {}
    for k, t, i in rows:
        groups.setdefault(k, []).append((t if t is not None else 10**9, i))
    exp_lead, exp_rank = {}, {}
    for k, g in groups.items():
        g.sort()
        for pos, (_, i) in enumerate(g):
            exp_lead[i] = g[pos + 1][1] if pos + 1 < len(g) else None
            exp_rank[i] = (pos + 1, len(g))
    assert lead == exp_lead and rank == exp_rank


def test_windows_on_one_large_key(spark):
    """Two million changes of one deal, with columns that are not sorted by."""
    from gtmforge.operators.windows import lead_in_group, rank_in_group
    df = spark.range(2_000_000, numPartitions=8).select(
        F.lit("deal").alias("k"), F.expr("timestamp_ntz'2024-01-01' + make_interval(0,0,0,0,0,0, (id * 7919) % 2000000 * 10)").alias("t"),
        "id", F.concat(F.lit("stage"), F.col("id") % 7).alias("stage"))
    month = F.trunc("t", "month")
    lead = lead_in_group(df, ["k"], ["t", "id"], "id", "nxt", month)
    # Multiplying by 7919 orders the rows, so each one's successor is known.
    place = (F.col("id") * 7919) % 2_000_000
    after = (F.col("nxt") * 7919) % 2_000_000
    wrong = F.when(place == 1_999_999, F.col("nxt").isNotNull()).otherwise(~F.coalesce(after == place + 1, F.lit(False)))
    assert lead.count() == 2_000_000 and lead.where(wrong).count() == 0
    rank = rank_in_group(df, ["k"], ["t", "id"], "rn", "cnt", month)
    assert rank.where((F.col("rn") == place + 1) & (F.col("cnt") == 2_000_000) & F.col("stage").isNotNull()).count() == 2_000_000


def test_lookup_first_skips_null_values(spark):
    first, second = (spark.createDataFrame(rows, "id string, name string") for rows in
                     ([("x", None), ("y", "contact")], [("x", "lead"), ("y", "lead"), ("z", None)]))
    assert {r.id: r.name for r in lookup_first([first, second]).collect()} == {"x": "lead", "y": "contact", "z": None}
