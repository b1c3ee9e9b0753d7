"""The rules' counts against plain definitions, and both filters on labelled documents."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gtmforge.llm.divergence import base_counts, distance, keep_by_rules, quality_verdicts
from gtmforge.llm.quality_model import (context_sums, document_scores, fit_quality_model, keep_good, random_vectors,
                                       score_documents, word_rows)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@given(st.lists(st.sampled_from(["a", "b", "c#", "é|", "\n", "\n\n", "\t", "\xa0", "\x1c", "<a>"]), max_size=60).map(" ".join))
def test_base_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    assert base_counts(text.encode()) == (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_distance():
    p, q = np.array([0.5, 0.5, 0.0]), np.array([0.0, 0.0, 1.0])
    assert distance(p, p) == 0 and distance(p, q) == pytest.approx(1)
    assert distance(p, np.array([0.25, 0.75, 0.0])) == pytest.approx(0.2208, abs=1e-3)


@pytest.fixture(scope="module")
def tables(spark, sf01):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    return spark.read.parquet(f"{sf01}/documents.parquet"), labels


def test_rules_keep_good_documents(tables):
    docs, labels = tables
    verdicts = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    judged = [(labels[d], r.kept) for d, r in verdicts.items() if d in labels and not r.base_failed]
    assert np.mean([kept for good, kept in judged if good]) > 0.99
    assert np.mean([kept for good, kept in judged if not good]) < 0.4
    assert {r.doc_id for r in keep_by_rules(docs).collect()} == {d for d, r in verdicts.items() if r.kept}


def test_scores_of_held_out_documents(spark, sf01, tables):
    docs, labels = tables
    rows = document_scores(spark, sf01).collect()
    assert len(rows) == docs.count()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)
    judged = [(labels[r.doc_id], r.score) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = ([s for label, s in judged if label == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([g >= 0.3 for g in good]) > 0.95


def test_words_of_all_documents_have_vectors(spark):
    texts = ["one two three", "four five four six", "six one"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")
    found = fit_quality_model(docs, labels, max_labelled=1).vectors
    sums = context_sums([t.encode() for t in texts], random_vectors())
    assert all(found[row].any() for row in word_rows(b"one two three four five six")[0])
    assert np.allclose(found, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6))


def test_odd_rows(spark):
    rows = [(None, None, None), (1, None, "en"), (1, "", None), (2, "word " * 60_000, "xx"), (2, "word " * 60_000, "xx")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, kept string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1), (2, 0)], "doc_id long, quality int")
    assert quality_verdicts(docs).where("not kept").count() == 5
    assert keep_by_rules(docs).columns == docs.columns
    scores = score_documents(docs, fit_quality_model(docs, labels))
    assert scores.where("score between 0 and 1").count() == 5
    nothing = score_documents(docs, fit_quality_model(docs, labels.limit(0)))
    assert {r.score for r in nothing.collect()} == {0.5}
    none = docs.limit(0)
    assert keep_good(none, labels).count() == quality_verdicts(none).count() == keep_by_rules(none).count() == 0
