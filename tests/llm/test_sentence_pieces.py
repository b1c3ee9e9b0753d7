"""Pieces against the SentencePiece library, and back to the text."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gtmforge.llm.sentence_pieces import PieceLattice, decode_pieces, document_pieces, encode_pieces, model_path

LIBRARY = SentencePieceProcessor(model_file=model_path())
LATTICE = PieceLattice(model_path(), max_words=50)


@settings(deadline=None, max_examples=400)
@given(st.one_of(st.text(alphabet="aehinorst  \n.", max_size=60), st.text(alphabet="ab é日𝔸\t▁\0", max_size=30)))
def test_same_ids_as_the_library(text):
    ids = np.frombuffer(LATTICE.encode(text), np.uint32).tolist()
    assert ids == LIBRARY.encode(text)
    assert LATTICE.decode(ids) == text.replace("▁", " ")


def test_round_trip_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    encoded = encode_pieces(docs, model_path())
    assert {r.doc_id: r.text for r in decode_pieces(encoded, model_path()).collect()} == {
        r.doc_id: r.text for r in docs.collect()}
    assert encoded.first().ids == LIBRARY.encode(docs.where(f"doc_id = {encoded.first().doc_id}").first().text)


def test_odd_rows(spark):
    rows = [(None, "x"), (1, None), (1, None), (2, ""), (3, "a" * 100_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, ids string")
    found = [(r.doc_id, r.n_pieces == len(r.ids), r.n_pieces > 0) for r in encode_pieces(docs, model_path()).collect()]
    assert sorted(found, key=str) == sorted([(d, True, bool(t)) for d, t in rows], key=str)
    assert encode_pieces(docs.limit(0), model_path()).count() == 0


def test_documents_come_back_from_their_ids(spark, sf01):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = document_pieces(spark, sf01).collect()
    assert len(rows) == len(texts) and all(r.restored == ("\u2581" not in texts[r.doc_id]) for r in rows)


def test_a_text_that_changes_is_reported(spark):
    docs = spark.createDataFrame([(1, "a\u2581b"), (2, " a  b\n"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.restored for r in encode_pieces(docs, model_path(), decode=True).collect()} == {1: False, 2: True, 3: True}
