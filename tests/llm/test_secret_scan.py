"""Secrets of known forms against a plain search, and random tokens against ordinary ones.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import random
import re

from pyspark.sql import functions as F

from gtmforge.llm.documents import table
from gtmforge.llm.secret_scan import ASSIGNED, scan

PLAIN = {"assign": re.compile(ASSIGNED, re.ASCII), "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}


def plain_search(text: str | None) -> str:
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in pattern.finditer(text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                found.append((m.start(), place, m.end(), kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_known_forms_are_found_as_by_a_plain_search(spark, sf01):
    odd = ["", None, "secret=token :abcdefgh", "password: token=abcdefgh AKIAAKIA" + "A" * 20, "😀é api_key='" + "ab" * 20 + "'",
           "TOKEN==x.y.z/long secret = 'short'", "f" * 23 + " " + "f" * 24 + "g", "passwd: abcdefgh", "token=\nabcdefgh",
           "word " * 50_000 + "apikey : " + "0123456789abcdef" * 3]
    made = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd)] + [(3, odd[3], "x")], "doc_id long, text string, base string")
    for docs in (made, table(spark, sf01, "documents")):
        texts = sorted((r.doc_id, plain_search(r.text)) for r in docs.collect())
        rows = scan(docs).collect()
        assert sorted((r.doc_id, r.base) for r in rows) == texts
        assert all(r[f"n_{kind}"] == r.base.count(f"{kind}:") for r in rows for kind in PLAIN)
        assert all(set(filter(None, r.base.split(","))) <= set(r.spans.split(",")) for r in rows)
    assert scan(made.limit(0)).count() == 0


def test_random_tokens_are_told_from_ordinary_ones(spark):
    rng = random.Random(3)
    words = "report quarterly revenue section introduction of the data center image main header version final".split()
    rows = []
    for i in range(600):
        key = base64.b64encode(rng.randbytes(30)).decode() if i % 2 else rng.randbytes(rng.choice((10, 11, 20))).hex().upper()
        rows.append((i, f"Use {key} here", True))
        rows.append((1000 + i, "See " + rng.choice("-_/").join(rng.choices(words, k=6)) + " there", False))
    docs = spark.createDataFrame(rows, "doc_id long, text string, random boolean")
    found = scan(docs).join(docs, "doc_id").groupBy("random").agg(F.avg((F.col("spans") != "").cast("int"))).collect()
    shares = dict(map(tuple, found))
    assert shares[True] > 0.9 and shares[False] < 0.02
