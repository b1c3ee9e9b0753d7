"""Connected records against a plain union of sets, and matches against reference SQL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gtmforge.operators.components import connected
from gtmforge.plans import identity as I
from gtmforge.plans.model import Warehouse
from tests.oracle import assert_same


def plain_groups(links) -> dict:
    group = {n: {n} for pair in links for n in pair}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {n: min(members) for n, members in group.items()}


@pytest.mark.parametrize("links", [
    [(f"n{i:03}", f"n{i + 1:03}") for i in range(150)],  # one long chain
    [("hub", f"x{i}") for i in range(300)] + [("a", "a")],
    [(str(a), str(b)) for r in [random.Random(4)] for a, b in [(r.randrange(400), r.randrange(400)) for _ in range(300)]],
], ids=["chain", "hub", "random"])
def test_components(spark, links):
    found = [tuple(r) for r in connected(spark.createDataFrame(links, "a string, b string").repartition(3)).collect()]
    expected = {n: c for n, c in plain_groups(links).items() if any(n in p and p[0] != p[1] for p in links)}
    assert len(found) == len(set(found)) and dict(found) == expected


def test_no_links(spark):
    assert connected(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("query,sql", [(I.match_leads_to_accounts, I.MATCH_LEADS_TO_ACCOUNTS_SQL),
                                       (I.unify_companies, I.UNIFY_COMPANIES_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_equal_sql(spark, sf001, odd_dir, query, sql):
    for d in (sf001, odd_dir):
        assert_same(query(spark, d), d, sql)


def test_people_are_linked_by_address_and_conversion(spark, sf01):
    wh = Warehouse(spark, sf01)
    rows = I.unify_people_of(wh).collect()
    contacts = {r.id for r in wh.core("contact").select("id").collect()}
    leads = wh.staged("lead", extended=True).select("id", "converted_contact_id").collect()
    links = [(("lead", r.id), ("contact", r.converted_contact_id)) for r in leads if r.converted_contact_id in contacts]
    links += [(("mail", r.email_key), (r.kind, r.record_id)) for r in rows if r.email_key]
    links += [((r.kind, r.record_id),) * 2 for r in rows]
    groups = plain_groups(links)
    assert len(rows) == len(contacts) + len(leads) == len({(r.kind, r.record_id) for r in rows})
    people: dict = {}
    for r in rows:
        people.setdefault(groups[r.kind, r.record_id], []).append(r)
    for members in people.values():
        assert {(r.person_kind, r.person_id, r.person_records) for r in members} == {
            (members[0].person_kind, members[0].person_id, len(members))}
        records = {(r.kind, r.record_id) for r in members}
        assert (members[0].person_kind, members[0].person_id) in records
        assert members[0].person_kind == min(kind for kind, _ in records)
    assert max(map(len, people.values())) > 2
