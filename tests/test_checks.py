"""Declared checks and audits compared with their reference SQL, plus failing inputs for each kind."""

from __future__ import annotations


import pytest

from gtmforge.operators import quality as Q
from gtmforge.plans import checks as K
from tests.oracle import assert_same

CASES = [
    (K.check_not_null, K.CHECK_NOT_NULL_SQL),
    (K.check_unique, K.CHECK_UNIQUE_SQL),
    (K.check_relationships, K.CHECK_RELATIONSHIPS_SQL),
    (K.check_scoped_relationship, K.CHECK_SCOPED_RELATIONSHIP_SQL),
    (K.check_accepted_values, K.CHECK_ACCEPTED_VALUES_SQL),
    (K.check_row_loss, K.CHECK_ROW_LOSS_SQL),
    (K.check_exclusive, K.CHECK_EXCLUSIVE_SQL),
    (K.audit_duplicates, K.AUDIT_DUPLICATES_SQL),
    (K.audit_nulls, K.AUDIT_NULLS_SQL),
    (K.audit_field_profile, K.AUDIT_FIELD_PROFILE_SQL),
    (K.audit_field_compare, K.AUDIT_FIELD_COMPARE_SQL),
    (K.audit_filter_loss, K.AUDIT_FILTER_LOSS_SQL),
    (K.audit_latest_sample, K.AUDIT_LATEST_SAMPLE_SQL),
    (K.audit_layer_counts, K.AUDIT_LAYER_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_check_matches_sql(spark, sf01, odd_dir, query, sql):
    for d in (sf01, odd_dir):
        assert_same(query(spark, d), d, sql)


def test_check_suite_grades_every_check(spark, sf01):
    rows = K.check_suite(spark, sf01).collect()
    names = [r.check_name for r in rows]
    assert len(names) == len(set(names)) and len(rows) >= 30
    assert all(r.status in ("pass", "warn", "error") for r in rows)
    by = {r.check_name: r for r in rows}
    # Raw ids repeat by design (one row per synced version), so raw uniqueness fails.
    assert by["unique_crm_opportunity_id"].status == "error"
    assert by["unique_stg_opportunity_id"].status == "pass"
    assert by["accepted_values_stg_opportunity_type"].status in ("pass", "warn")


def test_each_check_kind_fails_on_bad_rows(spark):
    df = spark.createDataFrame(
        [("a", "x", "Renewal", None, "c1"), ("a", None, "Other", "l1", "c2"), (None, "z", None, None, None),
         (None, "y", "Renewal", "l2", None)],
        "id string, parent string, type string, lead_id string, contact_id string")
    parents = spark.createDataFrame([("x",)], "id string")
    assert Q.not_null(df, "id").count() == 2
    assert [tuple(r) for r in Q.unique(df, "id").collect()] == [("a", 2)]
    assert sorted(((r.id or ""), r.duplicate_count) for r in Q.duplicates(df, "id").collect()) == [("", 2), ("a", 2)]
    assert sorted(r.parent for r in Q.relationships(df, "parent", parents).collect()) == ["y", "z"]
    bad = Q.accepted_values(df, "type", ["New Business", "Renewal", None]).collect()
    assert [(r.type, r.n_rows) for r in bad] == [("Other", 1)]
    assert Q.exactly_one(df, "lead_id", "contact_id").count() == 2
    assert Q.expression_is_true(df, "type = 'Renewal'").count() == 1


def test_row_loss_threshold(spark):
    raw = spark.range(1000)
    ok = Q.row_loss(raw, spark.range(850)).collect()[0]
    bad = Q.row_loss(raw, spark.range(849)).collect()[0]
    assert (ok.lost_rows, ok.status) == (150, "pass")
    assert (bad.lost_rows, bad.status) == (151, "error")


def test_suite_grades_warn_and_error(spark):
    df = spark.createDataFrame([("a", "Other"), ("a", None)], "id string, type string")
    checks = [Q.Check("u", "t", "unique", lambda: Q.unique(df, "id")),
              Q.Check("v", "t", "accepted_values", lambda: Q.accepted_values(df, "type", ["Renewal"]), "warn"),
              Q.Check("n", "t", "not_null", lambda: Q.not_null(df, "id"))]
    got = {r.check_name: (r.failures, r.status) for r in Q.run_checks(checks).collect()}
    assert got == {"u": (1, "error"), "v": (1, "warn"), "n": (0, "pass")}


def test_key_checks_match_single_checks(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, "y"), (None, None), ("b", "z")],
                               "id string, name string")
    got = {r.check_name: (r.kind, r.failures, r.status) for r in
           Q.run_checks([Q.KeyChecks("t", lambda: df, "id", ("name",))]).collect()}
    assert got == {"not_null_t_id": ("not_null", Q.not_null(df, "id").count(), "error"),
                   "unique_t_id": ("unique", Q.unique(df, "id").count(), "error"),
                   "not_null_t_name": ("not_null", Q.not_null(df, "name").count(), "error")}
    assert got["not_null_t_id"][1] == 2 and got["unique_t_id"][1] == 1 and got["not_null_t_name"][1] == 2


def test_not_null_checks_and_labelled_stack(spark):
    from gtmforge.operators.setops import stack_labelled
    df = spark.createDataFrame([("a", None), (None, "x"), (None, None)], "id string, name string")
    got = {r.check_name: r.failures for r in Q.run_checks([Q.NotNullChecks("t", lambda: df, ("id", "name"))])
           .collect()}
    assert got == {"not_null_t_id": 2, "not_null_t_name": 2}
    stacked = stack_labelled({"raw": df.groupBy().count(), "kept": df.where("id IS NOT NULL").groupBy().count()},
                             "layer")
    assert sorted(tuple(r) for r in stacked.collect()) == [("kept", 1), ("raw", 3)]


def test_checks_are_chosen_by_kind(spark, sf001):
    rows = K.checks_by_kind(spark, sf001).collect()
    assert len(rows) == len({(r.table_name, r.column_name, r.kind) for r in rows}) == 37
    everything = {r.check_name: r.failures for r in K.check_suite(spark, sf001).collect()}
    assert all(everything[f"{r.kind}_{r.table_name}_{r.column_name}"] == r.failures for r in rows)
    for kind in K.COLUMN_KINDS:
        alone = K.column_checks(K.Warehouse(spark, sf001), [kind]).collect()
        assert sorted(alone) == sorted(r for r in rows if r.kind == kind)
    with pytest.raises(ValueError):
        K.column_checks(K.Warehouse(spark, sf001), ["freshness"])


def test_a_group_of_checks_can_be_chosen_in_part(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, "y")], "id string, name string")
    group = [Q.KeyChecks("t", lambda: df, "id", ("name",))]
    assert {r.check_name for r in Q.run_checks(group, lambda c: c.kind == "unique").collect()} == {"unique_t_id"}
    assert {r.check_name: r.failures for r in Q.run_checks(group, kinds=["not_null"]).collect()} == {
        "not_null_t_id": 1, "not_null_t_name": 1}
