"""Account history and lead follow-up compared with reference SQL and with cases made by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gtmforge.plans import timelines as T
from gtmforge.plans.model import Warehouse
from gtmforge.sources import contracts as C
from gtmforge.sources.raw import declared_schema
from tests.oracle import assert_same


@pytest.mark.parametrize("query,sql", [(T.account_history, T.ACCOUNT_HISTORY_SQL),
                                       (T.lead_response_time, T.LEAD_RESPONSE_TIME_SQL)],
                         ids=["account_history", "lead_response_time"])
def test_timeline_matches_sql(spark, sf01, odd_dir, query, sql):
    for d in (sf01, odd_dir):
        assert_same(query(spark, d), d, sql)


def test_deletion_ends_an_interval_and_a_return_starts_one(spark):
    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=40 * n)

    # Invented versions of two accounts: (id, name, deleted, synced).
    rows = [("a", "Acme", None, None), ("a", "Acme", False, day(1)), ("a", "Acme", False, day(1)),
            ("a", "Acme", True, day(2)), ("a", "Acme", True, day(3)), ("a", "Acme", False, day(4)),
            ("a", "Acme Ltd", False, day(5)), ("b", "Hogwarts", False, day(1)), ("b", None, False, day(2))]
    given = spark.createDataFrame(rows, "id string, name string, is_deleted boolean, _fivetran_synced timestamp_ntz")
    schema = declared_schema(C.ACCOUNT)
    raw = given.select([F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in schema])
    out = T.account_history_of(Warehouse(spark, "", raw_frames={"account": raw}))
    assert sorted((r.id, r.name, r.valid_from or dt.datetime.min, r.valid_to, r.is_current) for r in out.collect()) == [
        ("a", "Acme", dt.datetime.min, day(2), False), ("a", "Acme", day(4), day(5), False),
        ("a", "Acme Ltd", day(5), None, True)]
    assert T.account_history_of(Warehouse(spark, "", raw_frames={"account": raw.limit(0)})).count() == 0
