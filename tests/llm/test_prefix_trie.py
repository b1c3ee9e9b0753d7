"""The trie against one built from dictionaries; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from gtmforge.llm.prefix_trie import SpillingQueue, prefix_trie


def plain_trie(conversations: dict) -> set:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)

    def below(node):
        return [n for n in members if n[:len(node)] == node]

    def childless(node):
        return not any(len(n) == len(node) + 1 for n in below(node))

    def saved(node):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return (len(members[node]) - 1) * words
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]),
             sum(len(b) == len(n) + 1 for b in below(n)), sum(map(childless, below(n))), sum(map(saved, below(n))),
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


def rows_of(trie):
    rows = [tuple(r) for r in trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                          "saved_tokens", "ends_sha256").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("shard_members", [1, 5, 1000])
def test_trie_equals_a_plain_one(spark, shard_members):
    rng = random.Random(shard_members)
    conversations = {i: tuple((rng.choice(("user", "")), rng.choice(("", "hi there", "é  x\ty", "no"))) for _ in range(
        rng.choice((0, 1, 2, 5)))) for i in range(-3, 60)}
    conversations |= {i: (("user", "the same"), ("assistant", "words again")) for i in range(100, 140)}
    conversations[200] = tuple(("user", f"turn {i}") for i in range(300))
    rows = [(c, i if i else None, role or None, text or None, 0) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0)], "conv_id long, turn int, role string, text string, node int")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert rows_of(prefix_trie(turns, ids, shard_members)) == plain_trie(conversations)


def test_repeated_turns_and_no_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")],
                                  "conv_id long, turn int, role string, text string")
    a = ("user", "a")
    assert rows_of(prefix_trie(turns)) == plain_trie({1: (a, a), 2: (a,)})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_queue_spills_and_keeps_its_order():
    rng, queue = random.Random(1), SpillingQueue(in_memory=7)
    pushed = defaultdict(list)
    for i in range(200):
        key = rng.randrange(30)
        pushed[key].append(i)
        queue.push(key, i)
    for key in range(31):
        assert sorted(queue.pop_all(key)) == pushed[key]
