"""Stored tables: written with descriptions, replaced on a rerun, and read by reports and audits."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from gtmforge.plans import checks, marts, reports, tables
from gtmforge.plans.build import write_core, write_staging
from gtmforge.plans.model import DEFAULT_BUILT_AT, StoredWarehouse, Warehouse
from gtmforge.plans.refresh import REFRESH_SELECTION_SQL, rebuild, refresh, refresh_selection, table_inventory
from gtmforge.sources import contracts as C
from gtmforge.sources.warehouse import database, stored_tables, table_comments, table_measures, write_table
from tests.oracle import assert_same, normalise

TABLES = [n for n in dir(tables) if n.startswith(("stg_", "dim_", "fct_"))]


@pytest.mark.parametrize("name", TABLES)
def test_table_is_stored_described_and_matches_sql(spark, sf001, odd_dir, name):
    for d in (odd_dir, sf001):  # the second build replaces the first
        assert_same(getattr(tables, name)(spark, d), d, getattr(tables, f"{name.upper()}_SQL"))
        stored = f"{'gtm_staging' if name.startswith('stg_') else 'gtm_core'}.{name}"
        assert_same(spark.table(stored), d, getattr(tables, f"{name.upper()}_SQL"))
    description, columns = table_comments(spark, stored)
    assert description and columns


def test_empty_input_leaves_empty_tables(spark, sf001):
    wh = Warehouse(spark, sf001)
    for staged in (wh.staged("user"), wh.staged("user").limit(0)):
        write_staging(staged, C.contract("user"), prefix="e_")
        write_core(spark, C.contract("user"), DEFAULT_BUILT_AT, prefix="e_")
    assert spark.table("e_gtm_staging.stg_user").columns == C.contract("user").staging_columns()
    assert spark.table("e_gtm_core.dim_user").columns == C.contract("user").core_columns()
    assert spark.table("e_gtm_staging.stg_user").count() == spark.table("e_gtm_core.dim_user").count() == 0


@pytest.fixture(scope="module")
def stored(spark, sf001):
    refresh(spark, sf001, built_at=DEFAULT_BUILT_AT, prefix="w_", extended=True)
    return StoredWarehouse(spark, sf001, prefix="w_")


@pytest.mark.parametrize("report", [
    reports.pipeline_by_stage, reports.member_context_report, reports.converted_leads_report,
    marts.stage_intervals_of, marts.win_loss_of, marts.engagement_summary_of, checks.layer_counts,
], ids=lambda f: f.__name__)
def test_reports_agree_on_stored_and_derived_tables(spark, sf001, stored, report):
    a, b = report(stored), report(Warehouse(spark, sf001))
    assert a.columns == b.columns
    assert normalise(map(tuple, a.collect())) == normalise(map(tuple, b.collect()))


def test_layer_counts_show_a_row_missing_from_core(spark, sf001):
    refresh(spark, sf001, ("user",), prefix="m_")
    fewer = spark.table("m_gtm_core.dim_user").orderBy("id").offset(1)
    write_table(spark.createDataFrame(fewer.collect(), fewer.schema), "core", "dim_user", prefix="m_")
    counts = {r.layer: r.row_count
              for r in checks.layer_counts(StoredWarehouse(spark, sf001, prefix="m_"), ("user",)).collect()}
    assert counts["core"] == counts["staging"] - 1


def test_a_mail_rule_with_an_unlisted_label_fails_its_check(spark, sf001):
    def failures(**rules):
        check, = [c for c in checks.declared_checks(Warehouse(spark, sf001), ("task",), **rules)
                  if getattr(c, "name", "") == "accepted_values_stg_task_email_direction"]
        return check.failing().agg(F.sum("n_rows")).first()[0]
    assert not failures()
    assert failures(mail_rules=(("subject", ".", "Sideways"),)) > 0


def test_rebuilds_disturb_no_reader(spark, sf001):
    """Two threads rebuild a table while earlier results of it are read."""
    contract = C.contract("user")
    staged = Warehouse(spark, sf001).staged("user")
    write_staging(staged, contract, prefix="r_")
    earlier = spark.table("r_gtm_staging.stg_user")
    rows = earlier.count()
    with ThreadPoolExecutor(3) as pool:
        builds = [pool.submit(write_staging, staged.limit(n), contract, prefix="r_") for n in (3, 4, 3, 4)]
        reads = [pool.submit(earlier.count) for _ in range(6)]
        assert {r.result() for r in reads} == {rows}
        for b in builds:
            b.result()
    now = spark.table("r_gtm_staging.stg_user").count()
    assert now in (3, 4)
    assert table_measures(spark, "r_gtm_staging.stg_user")["rows"] == now


def test_a_failed_build_leaves_the_table(spark, sf001):
    contract = C.contract("user")
    staged = Warehouse(spark, sf001).staged("user")
    write_staging(staged, contract, prefix="f_")
    rows = spark.table("f_gtm_staging.stg_user").count()
    with pytest.raises(Exception):
        write_staging(staged.where(F.raise_error(F.lit("lost")).isNull()), contract, prefix="f_")
    assert spark.table("f_gtm_staging.stg_user").count() == rows


def test_checks_taken_while_writing_equal_a_scan(spark, sf001):
    objects = ("opportunity", "task")
    refresh(spark, sf001, objects, prefix="k_")
    stored = {r.check_name: (r.failures, r.status) for r in checks.stored_build_checks(spark, objects, "k_").collect()}
    declared = checks.declared_checks(Warehouse(spark, sf001), objects)
    scanned = {r.check_name: (r.failures, r.status) for r in checks.Q.run_checks(
        declared, lambda c: c.table.startswith("stg_"), ["not_null"]).collect()}
    assert len(scanned) == 4 and scanned.items() <= stored.items()
    outside = checks.opportunity_type_outside_list(Warehouse(spark, sf001)).agg(F.sum("n_rows")).first()[0] or 0
    assert stored["accepted_values_stg_opportunity_type"][0] == outside


def test_selections_rebuild_only_what_they_name(spark, sf001):
    objects = ("account", "user")
    refresh(spark, sf001, objects, prefix="p_", built_at=DEFAULT_BUILT_AT)

    def builds():
        return {n: spark.table(f"p_{database(layer)}.{n}").inputFiles()[0].rsplit("/", 2)[1]
                for layer, n in stored_tables(spark, ("staging", "core"), prefix="p_")}
    for selection, names in {"dim_account": {"dim_account"}, "+dim_account": {"dim_account", "stg_account"},
                             "stg_user+": {"stg_user", "dim_user"}, "core": {"dim_account", "dim_user"}}.items():
        before = builds()
        out = rebuild(spark, sf001, [selection], objects, prefix="p_", built_at=DEFAULT_BUILT_AT)
        assert {r.table_name for r in out.collect()} == names
        assert {n for n, b in builds().items() if b != before[n]} == names
    for unknown in ("dim_nothing", "marts"):
        with pytest.raises(ValueError):
            rebuild(spark, sf001, [unknown], objects, prefix="p_")


def test_staging_sorts_whole_rows_by_hash(spark, sf001):
    """Ids begin alike, so that sorting wide rows by the ids themselves takes several times as long."""
    key = C.contract("task").key
    refresh(spark, sf001, ("task",), prefix="h_")
    for file in spark.table("h_gtm_staging.stg_task").inputFiles():
        hashes = [r[0] for r in spark.read.parquet(file).select(F.xxhash64(key)).collect()]
        assert hashes and hashes == sorted(hashes)


def test_refresh_selection_matches_sql(spark, sf001):
    assert assert_same(refresh_selection(spark, sf001), sf001, REFRESH_SELECTION_SQL) == 28


def test_inventory_builds_nothing_that_is_stored(spark, sf001):
    first = table_inventory(spark, sf001)
    files = spark.table("gtm_core.fct_task").inputFiles()
    second = table_inventory(spark, sf001)
    assert spark.table("gtm_core.fct_task").inputFiles() == files
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    for r in second.where("layer = 'staging' AND table_name LIKE '%user'").collect():
        assert spark.table(f"gtm_staging.{r.table_name}").count() == r.row_count
