"""Properties: incremental folding equals a full rebuild for any batching, order or replay; results do not
depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gtmforge.operators.layers import stage
from gtmforge.plans import reports
from gtmforge.sources import contracts as C
from gtmforge.streaming.incremental import refresh_increment, refresh_increment_change_log, staged_from_change_log

SMALL = C.custom_contract("account", "id, name", test_name_column="name")
SCHEMA = "id string, name string, is_deleted boolean, _fivetran_deleted boolean, _fivetran_synced timestamp_ntz"

version = st.tuples(
    st.sampled_from(["a", "b", "c", "d"]),
    st.sampled_from(["Acme", "hogwarts lab", None, "Beta"]),
    st.sampled_from([True, False, None]),
    st.sampled_from([True, False, None]),
    st.integers(min_value=0, max_value=50),
)


def _rows(versions):
    # Versions with equal id and sync time are identical copies, as the feed guarantees.
    seen, out = {}, []
    for i, n, soft, hard, h in versions:
        key = (i, h)
        if key not in seen:
            seen[key] = (i, n, soft, hard, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h))
        out.append(seen[key])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=14), st.lists(st.integers(0, 3), min_size=14, max_size=14),
       st.booleans())
def test_increment_equals_full_rebuild(spark, versions, batch_of, replay):
    rows = _rows(versions)
    batches = [[r for j, r in enumerate(rows) if batch_of[j] == b] for b in range(4)]
    if replay:
        batches.append(batches[0])
    full = sorted(tuple(r) for r in stage(spark.createDataFrame(rows, SCHEMA), SMALL).collect())
    full_log = sorted(tuple(r) for r in stage(spark.createDataFrame(rows, SCHEMA), SMALL, rank_first=True).collect())
    state = stage(spark.createDataFrame([], SCHEMA), SMALL)
    log = spark.createDataFrame([], SCHEMA)
    for b in batches:
        part = spark.createDataFrame(b, SCHEMA)
        state = refresh_increment(state, part, SMALL)
        log = refresh_increment_change_log(log, part, SMALL)
    assert sorted(tuple(r) for r in state.collect()) == full
    assert sorted(tuple(r) for r in staged_from_change_log(log, SMALL).collect()) == full_log


def test_reports_do_not_depend_on_partitioning(spark, sf01):
    before = sorted(tuple(r) for r in reports.campaign_performance(spark, sf01).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        after = sorted(tuple(r) for r in reports.campaign_performance(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after
