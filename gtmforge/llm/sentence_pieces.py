"""SentencePiece encoding and decoding over a lattice of pieces.

A word's lattice has an edge for every stretch of it that the model's piece
table holds, found by looking up all its stretches of bounded length.  A fold
over the edges, in the order of their ends, keeps for each place in the word the
piece that ends there on the way to it, as in a Viterbi search.  What
makes a step allowed is the model's own rule: a byte-pair model merges pairs by
rank, so two pieces may follow each other only if merging what they cover gives
the same two.  Exactly one path keeps to that rule, and its ids are those of the
SentencePiece library.

Words are cut before spaces and line feeds, which no piece spans.  Each task
folds a word once and remembers its ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gtmforge.llm.documents import table

SPACE = "▁"
# What follows a space, further spaces included, or a line feed with what follows it.
_WORD = re.compile(" ( *[^ \n]*)|(\n[^ \n]*)")


class Remembered(dict):
    """Values computed once for each key.  Long keys, which seldom repeat, are computed anew each time."""

    def __init__(self, compute: Callable[[str], bytes], longest: int = 100):
        super().__init__()
        self.compute, self.longest = compute, longest

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(key) <= self.longest:
            self[key] = value
        return value


class PieceLattice:
    """The piece table of a byte-pair model with byte fallback, and the words folded so far.

    About ``max_words`` words and as many pairs are remembered; a full memory is emptied
    after the text at hand, which changes no result.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        model = SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces)
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.ranks = {p: -model.get_score(i) for p, i in self.ids.items()}
        # The two parts that were merged last into each piece; pieces that no merging leads to are no edges.
        self.parts = {p: parts for p in self.ids if (parts := self._last_merge(p))}
        self.longest = max(map(len, self.parts))
        self.max_words = max_words
        self.words = Remembered(self.word_ids)
        self.pairs: dict[tuple[str, str], bool] = {}

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """What is merged last if the pair of best rank is merged again and again; a character is its own part."""
        parts, pair = list(piece), (piece, "")
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == np.inf:
                return None
            pair = parts[at], parts[at + 1]
            parts[at:at + 2] = ["".join(pair)]
        return pair

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both ends with these two pieces.

        Merges happen by rank.  Going back from the last one, the parts that
        met at the border must never have had a better rank than the merge that
        came next.  Of merges of equal rank, the one further left comes first.
        """
        ranks, parts = self.ranks, self.parts
        next_rank, in_right = np.inf, False
        while True:
            across = ranks.get(left + right, np.inf)
            if across < next_rank or (in_right and across == next_rank):
                return False
            of_left = ranks[left] if len(left) > 1 else -1
            of_right = ranks[right] if len(right) > 1 else -1
            if of_left == of_right == -1:
                return True
            in_right = of_right >= of_left
            if in_right:
                next_rank, right = of_right, parts[right][0]
            else:
                next_rank, left = of_left, parts[left][1]

    def fold(self, word: str) -> list[str]:
        """The pieces of a word: the one path through its lattice on which each may follow the last."""
        last, parts, pairs, longest = [""] * (len(word) + 1), self.parts, self.pairs, self.longest
        for end in range(1, len(word) + 1):
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                piece = word[start:end]
                if piece in parts or start == end - 1:
                    pair = last[start], piece
                    if (allowed := pairs.get(pair)) is None:
                        allowed = pairs[pair] = not start or self.may_follow(*pair)
                    if allowed:
                        last[end] = piece
                        break
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def word_ids(self, word: str) -> bytes:
        """The ids of a word that begins with a line feed, or else of a space and the word."""
        pieces = self.fold(word if word[:1] == "\n" else SPACE + word.replace(" ", SPACE))
        ids = list(map(self.ids.get, pieces))
        if None in ids:
            ids = [i for p in pieces for i in ([self.ids[p]] if p in self.ids else map(self.bytes.get, p.encode()))]
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit unsigned integers in the machine's byte order."""
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        spaced = text.replace("\n", " \n")
        if "  " in spaced or spaced[0] == " ":
            words = [a or b for a, b in _WORD.findall(f" {text}")]
        else:
            words = spaced.split(" ")
        ids = b"".join(map(self.words.__getitem__, words))
        for memory in (self.words, self.pairs):
            if len(memory) > self.max_words:
                memory.clear()
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``encode``'s ids.  The sign for a space cannot be told from one and comes back as a space."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")[1:]

    @cached_property
    def spelled(self) -> list[bytes]:
        """What each id stands for in a text."""
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        return [values[i] if i in values else piece.replace(SPACE, " ").encode() for i, piece in enumerate(self.pieces)]


@cache
def lattice(path: str) -> PieceLattice:
    """One lattice for each Python process, which Spark uses for many tasks."""
    return PieceLattice(path)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder`` or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model: str, decode: bool = False) -> DataFrame:
    """``doc_id, ids, n_pieces`` for every row of ``doc_id, text``.

    With ``decode`` the ids are also turned back, and ``restored`` tells whether they gave the same text.
    A null or empty text has no ids.  Rows repeat as given; other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = part.column("text").fill_null("").to_pylist()
                coded = [lattice(model).encode(text) for text in texts]
                lengths = np.array([len(c) // 4 for c in coded], np.int32)
                ids = pa.ListArray.from_arrays(np.concatenate([[0], lengths.cumsum()]).astype(np.int32),
                                               pa.array(np.frombuffer(b"".join(coded), np.int32)))
                columns = {"doc_id": part.column("doc_id"), "ids": ids, "n_pieces": pa.array(lengths)}
                if decode:
                    columns["restored"] = pa.array([lattice(model).decode(array("I", c)) == text
                                                    for c, text in zip(coded, texts, strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, ids array<int>, n_pieces int" + ", restored boolean" * decode)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, text`` for every row of ``doc_id, ids``; null ids give an empty text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [lattice(model).decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])
    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(read, "doc_id long, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every row of ``documents``, and whether they give its text again."""
    return encode_pieces(table(spark, folder, "documents"), model_path(), decode=True)
