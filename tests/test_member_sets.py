"""Distinct members merged up trees, against plain sets."""

from __future__ import annotations

import random

from gtmforge.operators.member_sets import member_sets, set_sizes, subtree_sets

ROWS = "node string, person string, kind string"


def test_subtrees_equal_plain_sets(spark):
    chance = random.Random(2)
    parents = {str(i): str(chance.randrange(i)) if i % 9 else None for i in range(1, 60)} | {
        "0": None, "x": "y", "y": "z", "z": "y", "self": "self", "lost": "unknown"}
    rows = [(chance.choice([*parents, "no node", None]), chance.choice([*map(str, range(300)), None]), "any") for _ in range(2000)]
    rows += [("7", str(i), "any") for i in range(40_000)]  # one group with most of the rows, in several bitmaps
    expected = {node: set() for node in parents}
    for node, person, _ in rows:
        seen = set()
        while node in parents and node not in seen:
            seen.add(node)
            expected[node] |= {person} - {None}
            node = parents[node]
    sets = member_sets(spark.createDataFrame(rows, ROWS), "node", "person", "kind")
    nodes = spark.createDataFrame(list(parents.items()), "id string, parent string")
    found = {r.node: r.n for r in set_sizes(subtree_sets(sets, "node", "kind", nodes, "parent"), "node", "kind", {"n": "any"}).collect()}
    assert found == {node: len(people) for node, people in expected.items() if people}


def test_labels_and_empty_input(spark):
    rows = spark.createDataFrame([("a", "p", "any"), ("a", "p", "any"), ("a", "q", "any"), ("a", "p", "few"), ("b", "p", "any"),
                                  (None, "p", "any"), ("b", None, "few")], ROWS)
    sizes = {"everyone": "any", "some": "few"}
    assert {tuple(r) for r in set_sizes(member_sets(rows, "node", "person", "kind"), "node", "kind", sizes).collect()} == {
        ("a", 2, 1), ("b", 1, 0)}
    assert set_sizes(member_sets(rows.limit(0), "node", "person", "kind"), "node", "kind", sizes).count() == 0
