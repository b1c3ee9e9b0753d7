"""Counts after edits against encoding the edited text as a whole."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gtmforge.llm.byte_pairs import TextEncoder, tokenizer_path
from gtmforge.llm.edit_counts import CountTree, add_count_trees, apply_edits, count_after_edits, word_runs

ENCODE = TextEncoder(tokenizer_path())
TEXTS = st.lists(st.sampled_from(["word", "a", "it's", "\n", "", "  ", "été", "x\ny", "12", "...", "\t"]), max_size=300).map(" ".join)
EDITS = st.lists(st.tuples(st.integers(0, 1200), st.integers(0, 400), st.sampled_from(["", " ", "x", "\n\n", " new words ", "'s"])),
                 max_size=6)


def whole_count(text: str) -> int:
    return len(ENCODE.tokenizer.encode(text, add_special_tokens=False).ids)


@settings(deadline=None, max_examples=300)
@given(TEXTS, EDITS)
def test_counts_follow_edits(text, edits):
    assert "".join(word_runs(text)) == text
    tree = CountTree.of(text, ENCODE)
    assert tree.tokens == whole_count(text)
    rows = [dict(zip(("start", "length", "new"), e)) for e in edits]
    edited, before, after, _, sums = apply_edits(text, tree.sums.ravel(), rows, ENCODE)
    for start, length, new in edits:
        text = text[:start] + new + text[start + length:]
    assert edited == text and after == whole_count(text)
    sums = np.reshape(sums, (-1, 2))
    half = len(sums) // 2
    assert (sums[1:half] == sums[2:2 * half:2] + sums[3:2 * half:2]).all()


def test_long_insertions_leave_no_long_leaves():
    rng = random.Random(8)
    text = "some words " * 100
    tree = CountTree.of(text, ENCODE)
    text, _ = tree.replace(text, 300, 0, "many new words of different length here " * 4_500, ENCODE)
    for _ in range(1_000):
        text, encoded = tree.replace(text, rng.randrange(len(text)), rng.randrange(4), rng.choice(("new", " a b ", "")), ENCODE)
        assert encoded < 2_000
    assert tree.tokens == whole_count(text) and tree.sums[1, 0] == len(text)
    text, _ = tree.replace(text, 0, len(text), "", ENCODE)
    assert tree.tokens == 0 and tree.replace("", 0, 0, "anew", ENCODE)[0] == "anew" and tree.tokens == whole_count("anew")


def test_only_the_surroundings_are_encoded(spark):
    text = "some words " * 20_000
    edits = [{"start": 100_000, "length": 3, "new": "any"}]
    rows = [(1, text, edits), (None, None, None), (2, "", [None, {"start": 5, "length": None, "new": "new"}]), (2, "a", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int, length:int, new:string>>")
    counted = count_after_edits(add_count_trees(docs, tokenizer_path()), tokenizer_path())
    found = [(r.doc_id, r.n_tokens, r.chars_encoded < 2000) for r in counted.collect()]
    changed = text[:100_000] + "any" + text[100_003:]
    assert sorted(found, key=str) == sorted([(1, whole_count(changed), True), (None, 0, True), (2, 1, True), (2, 1, True)], key=str)
    assert add_count_trees(docs.limit(0), tokenizer_path()).count() == 0
