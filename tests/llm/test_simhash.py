"""Near-duplicate groups against comparing every two fingerprints."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gtmforge.llm.simhash import (fingerprint, gray_rank, link_groups, local_links, near_duplicates, near_links,
                                  one_of_each_group)


def plain_fingerprint(text: str) -> int:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join("\0" if c in " \t\n\v\f\r" else c for c in low).split("\0") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_comparison(codes: list[int], max_bits: int) -> list[int]:
    roots = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= max_bits:
                low, high = sorted((roots[i], roots[j]))
                roots = [low if r == high else r for r in roots]
    return roots


def scattered_codes(seed: int, n: int) -> list[int]:
    """Random codes with chains and dense groups of close ones."""
    rng = random.Random(seed)
    codes = [0, 2**64 - 1]
    while len(codes) < n:
        base = rng.getrandbits(64) if rng.random() < 0.5 else rng.choice(codes)
        for _ in range(rng.randint(0, 6)):
            base ^= 1 << rng.randrange(64)
        codes.append(base)
    return sorted(set(codes))


@pytest.mark.parametrize("text", ["", " \n", "One", "a b c", "A b c d É é", "x y z w " * 50, "a b c d e\x1cf"])
def test_fingerprint(text):
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_index_finds_the_same_groups():
    codes = scattered_codes(1, 900)
    ranks = []
    for c in codes:
        rank = c
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> shift
        ranks.append(rank)
    order = sorted(range(len(codes)), key=ranks.__getitem__)
    a, b = local_links(np.array([ranks[i] for i in order], np.uint64).view(np.int64), 4)
    expected = groups_by_comparison([codes[i] for i in order], 4)
    root_of = dict(zip((a.view(np.uint64)).tolist(), b.view(np.uint64).tolist(), strict=True))
    found = [root_of.get(ranks[i], ranks[i]) for i in order]
    assert found == [ranks[order[r]] for r in expected]


@pytest.mark.parametrize("rows_per_cell", [50_000, 3])
def test_links_across_cells(spark, rows_per_cell):
    codes = scattered_codes(2, 400)
    signed = [c - 2**64 if c >= 2**63 else c for c in codes]
    frame = spark.createDataFrame([(c,) for c in signed], "code long").select("code", gray_rank(F.col("code")).alias("rank"))
    ranks = {r.code: r.rank for r in frame.collect()}
    groups = {r.node: r.root for r in link_groups(near_links(frame.select("rank"), 4, rows_per_cell)).collect()}
    found = [groups.get(ranks[c], ranks[c]) for c in signed]
    expected = groups_by_comparison(codes, 4)
    assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))


def test_groups_of_documents(spark):
    words = [f"w{i}" for i in range(300)]
    long = " ".join(words)
    rows = [(9, long), (3, long.upper()), (4, " ".join([*words, "more"])), (7, "other text of its own here"), (8, None),
            (2, ""), (2, ""), (None, long), (11, "short"), (None, "nobody knows the id of this one"),
            (None, "nor that of these other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = near_duplicates(docs).collect()
    codes = [plain_fingerprint(t or "") for _, t in rows]
    roots = groups_by_comparison(codes, 4)
    expected = [(d, min((e for (e, _), r in zip(rows, roots) if r == root and e is not None), default=None))
                for (d, _), root in zip(rows, roots)]
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter(expected)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    named = {c for _, c in expected if c is not None}
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*named, None, None])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
