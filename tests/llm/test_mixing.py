"""The mix against repeated clamping and sharing, and against its promises."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gtmforge.llm.mixing import mix, repeated, source_targets


def clamp_and_share(sizes: dict, share=1.5, most=2.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in full]
        rest = total - sum(full.values())
        targets = full | {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if targets[s] > most * sizes[s]]
        if not above:
            return targets
        full |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 0, None: 70}, {"a": 5}, {"a": 0, "b": 0}, {"Z": 900, "a": 900, "é": 900, "b": 3, "c": 3},
    {f"s{i}": i ** 3 for i in range(40)}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame([(s, n // 2) for s, n in sizes.items()] + [(s, n - n // 2) for s, n in sizes.items()],
                                  "source string, size long")
    found = {r.source: r for r in source_targets(frame).collect()}
    assert {s: r.source_size for s, r in found.items()} == sizes
    assert {s: r.target for s, r in found.items()} == pytest.approx(clamp_and_share(sizes))


def documents(spark, n=300):
    rng = random.Random(5)
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 7, 40, 900])) + rng.choice(["", "\n", " x"]),
             "hot" if i % 3 else rng.choice(["a", "b", None, "É"]), "extra") for i in range(n)]
    rows += [rows[8], rows[8], (None, "no id here", "a", ""), (4000, None, "b", ""), (4001, "one\x0btwo\xa0three", "b", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def whole_texts(docs, targets: dict, blocks: int) -> dict:
    """Words taken by source, going through its documents one by one in their seeded order."""
    order = defaultdict(list)
    for r in docs.select("source", "doc_id", "text", F.xxhash64(F.lit(0), "doc_id", "text").alias("draw")).collect():
        order[r.source].append((r.draw % blocks, r.draw, len((r.text or "").encode().split())))
    found = {}
    for source, rows in order.items():
        size = sum(words for *_, words in rows)
        repeats, rest = divmod(round(targets[source]), size)
        taken = 0
        for *_, words in sorted(rows):
            if taken + words > rest:
                taken += words if taken + words - rest <= rest - taken else 0
                break
            taken += words
        found[size, targets[source]] = repeats * size + taken
    return found


def test_taken_words_meet_the_targets(spark):
    docs = documents(spark)
    rows = mix(docs, blocks=4).collect()
    assert len(rows) == docs.count()
    taken = defaultdict(int)
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source_size, r.target] += r.taken
    sizes = docs.select("source", F.size(F.filter(F.split("text", "[ \n\x0b]+"), lambda w: w != "")).alias("size")).where("size > 0")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    assert taken == whole_texts(docs, targets, 4)
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mix(docs.repartition(5), blocks=4).collect()), key=repr)
    assert {r.doc_id: r.size for r in rows}[4001] == 2


def test_repeated_rows_hold_the_words_taken(spark):
    docs = documents(spark)
    given = defaultdict(int)
    for r in mix(docs).collect():
        given[r.doc_id] += r.taken
    found = defaultdict(int)
    rows = repeated(docs)
    assert rows.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows.collect():
        assert texts[r.doc_id] == r.text
        found[r.doc_id] += len(r.text.encode().split())
    assert all(found[d] == n for d, n in given.items())


def test_a_long_text_at_the_border_stays_whole(spark):
    docs = spark.createDataFrame([(1, "a " * 1000, "a"), (2, "b " * 1000, "b"), (3, "c " * 1000, "c")],
                                 "doc_id long, text string, source string")
    # Of 4,500 words, a gives its limit of 2,000, b 1,667 and c 833.
    assert {r.doc_id: r.taken for r in mix(docs).collect()} == {1: 2000, 2: 2000, 3: 1000}
    assert sorted(r.text[0] + str(len(r.text)) for r in repeated(docs).collect()) == ["a2000"] * 2 + ["b2000"] * 2 + ["c2000"]


def test_rows_alike_share_whole_copies(spark):
    docs = spark.createDataFrame([(None, "one two", "a")] * 5 + [(1, "x " * 40, "b")], "doc_id long, text string, source string")
    assert repeated(docs).where("source = 'a'").count() * 2 == sum(r.taken for r in mix(docs).collect() if r.doc_id is None)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(docs).count() == 0 and repeated(docs).count() == 0
