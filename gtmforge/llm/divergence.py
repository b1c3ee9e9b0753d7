"""Quality rules: how far a document's characters and common words are from its language.

A document has two histograms: of character classes, and of its language's most
common words beside all others.  The same histograms over all documents of a
language are its reference.  A document fails if the Jensen-Shannon distance to
the reference is too large, provided that it is long enough to tell.  Base rules
on length, symbols and repeats come first.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmforge.llm.documents import keep_rows, table

# Frequent words that carry no topic; documents in other languages are compared by characters alone.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his are this at from but have an they which".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o".split(),
}
CLASSES = ("lower", "upper", "digit", "space", "sentence", "symbol", "other")
SYMBOLS = b"#*$%&|<>"

# Greatest distance to the reference, and the least length at which it is judged.
MAX_CHARACTER_DISTANCE, MIN_CHARACTERS = 0.3, 200
MAX_WORD_DISTANCE, MIN_WORDS = 0.3, 100


@cache
def class_of_code_point() -> np.ndarray:
    """The position in ``CLASSES`` of every code point of the basic plane; others count as the last."""
    def place(char: str) -> int:
        kind = unicodedata.category(char)
        if char in ".,;:!?'\"()-":
            return 4
        return {"Ll": 0, "Lu": 1, "Lt": 1, "Nd": 2, "Zs": 3, "Cc": 3}.get(kind, 5 if kind[0] in "SP" else 6)
    return np.array([place(chr(c)) for c in range(0x10000)], np.uint8)


def histograms(text: str, lang: str | None) -> np.ndarray:
    """Counts by character class, then of each common word of the language and of all other words."""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), 0xFFFF)
    classes = np.bincount(class_of_code_point()[codes], minlength=len(CLASSES))
    common = COMMON_WORDS.get(lang, ())
    counts = Counter(text.lower().split()) if common else {}
    words = [counts.get(w, 0) for w in common]
    return np.array([*classes, *words, sum(counts.values()) - sum(words)])


def language_references(docs: DataFrame) -> dict[str | None, np.ndarray]:
    """The sum of all documents' histograms by language, null for those without common words here.

    Each document weighs the same.  Every batch adds one row for each language in
    it, so little is shuffled, and the result has a row for each of ``COMMON_WORDS``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                lang = lang if lang in COMMON_WORDS else None
                if text:
                    shares = _shares(histograms(text, lang))
                    sums[lang] = sums.get(lang, 0) + np.concatenate(shares)
        for lang, values in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(range(len(values))),
                                              pa.array(values)], ["lang", "bin", "value"])

    rows = (docs.select("text", "lang").mapInArrow(read, "lang string, bin long, value double")
            .groupBy("lang", "bin").agg(F.sum("value").alias("value")).collect())
    found: dict[str | None, np.ndarray] = {}
    for r in rows:
        found.setdefault(r.lang, np.zeros(_bins(r.lang)))[r.bin] = r.value
    return found


def _bins(lang: str | None) -> int:
    return len(CLASSES) + len(COMMON_WORDS.get(lang, ())) + 1


def _shares(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character and word histogram, each with sum one (or zero if empty)."""
    parts = histogram[:len(CLASSES)], histogram[len(CLASSES):]
    return tuple(p / max(p.sum(), 1e-9) for p in parts)


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """The Jensen-Shannon distance of two distributions: 0 for equal ones, 1 for disjoint ones."""
    def against_middle(a: np.ndarray) -> float:
        at = a > 0
        return float((a[at] * np.log2(2 * a[at] / (p + q)[at])).sum())
    return max(0.0, (against_middle(p) + against_middle(q)) / 2) ** 0.5


def base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in repeated runs of five.

    A line with a word counts if an earlier one is equal.  A word counts if a run
    of five words around it occurs at least twice, the first time included.
    """
    words = text.split()
    letters = len(b"".join(words).decode())
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    runs = list(zip(*(words[i:] for i in range(5))))
    repeated = 0
    if len(set(runs)) < len(runs):
        counts, covered = Counter(runs), np.zeros(len(words) + 1, int)
        starts = np.flatnonzero([counts[r] > 1 for r in runs])
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + 5, -1)
        repeated = int((covered.cumsum() > 0).sum())
    return len(words), letters, symbols, len(lines) - len(set(lines)), repeated


def judge(text: str | None, lang: str | None, references: dict) -> tuple:
    """The five base counts, ``base_failed``, both distances (null if too short to tell) and ``kept``."""
    text = text or ""
    counts = base_counts(text.encode())
    failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
    lang = lang if lang in COMMON_WORDS else None
    characters = words = None
    if lang in references and len(text) >= MIN_CHARACTERS:
        own, reference = _shares(histograms(text, lang)), _shares(references[lang])
        characters = distance(own[0], reference[0])
        if lang and counts[0] >= MIN_WORDS:
            words = distance(own[1], reference[1])
    kept = not failed and (characters or 0) <= MAX_CHARACTER_DISTANCE and (words or 0) <= MAX_WORD_DISTANCE
    return *counts, failed, characters, words, kept


VERDICT_COLUMNS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "character_distance": pa.float64(),
    "word_distance": pa.float64(), "kept": pa.bool_()}


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``VERDICT_COLUMNS`` for every row of ``doc_id, text, lang``.

    A null text counts as empty and fails the base rules; a null or unknown
    language is compared with all such documents, by characters only.  Repeated
    rows stay repeated, other columns are ignored.
    """
    references = language_references(docs)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(t, lang, references)
                    for t, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist())]
            columns = list(zip(*rows)) or [[] for _ in VERDICT_COLUMNS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, VERDICT_COLUMNS.values())], ["doc_id", *VERDICT_COLUMNS])

    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(
        read, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, character_distance double, word_distance double, kept boolean")


def keep_by_rules(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    references = language_references(docs)
    return keep_rows(docs, lambda batch: [
        judge(t, lang, references)[-1]
        for t, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist())])


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' counts and verdict for every row of ``documents``."""
    return quality_verdicts(table(spark, folder, "documents"))
