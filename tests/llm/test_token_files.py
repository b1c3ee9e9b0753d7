"""Token files against the tokenizer itself, on texts that strain the word memory."""

from __future__ import annotations

import json
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gtmforge.llm.byte_pairs import TextEncoder, tokenizer_path
from gtmforge.llm.token_files import open_part, token_file_digests, write_token_files

ODD_TEXTS = ["", None, " ", "\n", "a", " a  b\n\nc \n d\t\te ", "it's I'll 've", "x" * 50_000, "été 𝔸 b c\x1cd",
             "one two\nthree <|endoftext|> four", "  lead", "trail  ", "a \n b\r\nc"]


FORGETFUL = TextEncoder(tokenizer_path(), max_words=3)


@settings(deadline=None)
@given(st.lists(st.text(alphabet=" \n\t\x1c ab'sé1.|", max_size=40), max_size=5))
def test_remembered_words_give_the_ids_of_whole_texts(texts):
    for batch in (texts, texts[::-1]):
        expected = FORGETFUL.tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [np.frombuffer(c, np.uint32).tolist() for c in FORGETFUL.encode(batch)] == [e.ids for e in expected]


def test_files_hold_every_document_in_order(spark, tmp_path):
    rows = [(i * 7 % 100, ODD_TEXTS[i % len(ODD_TEXTS)], i) for i in range(100)] + [(None, "no id", 0), (5, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(4)
    write_token_files(docs, str(tmp_path), tokenizer_path(), end_id=2)
    found = [tuple(r) for r in token_file_digests(spark, str(tmp_path)).orderBy("start").collect()]
    assert [r[0] for r in found] == sorted((r[0] for r in rows), key=lambda d: -1 if d is None else d)
    library = TextEncoder(tokenizer_path()).tokenizer
    expected = {(d, zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()))
                for d, t, _ in rows}
    assert {(d, crc) for d, _, _, crc in found} == expected
    assert [r[1] for r in found] == [0, *np.cumsum([r[2] for r in found])[:-1]]
    part = json.loads((tmp_path / "parts.json").read_text())[0]
    ids, offsets, tokens = open_part(str(tmp_path), part)
    assert len(offsets) == len(ids) + 1 and tokens[offsets[1] - 1] == 2


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), tokenizer_path())
    assert token_file_digests(spark, str(tmp_path)).count() == 0
