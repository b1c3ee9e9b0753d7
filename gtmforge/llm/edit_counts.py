"""Token counts that follow edits without encoding whole documents again.

A document keeps a tree over runs of its pre-tokens.  A leaf has a run's number
of characters and of tokens, a node the sums of the two below it.  An edit finds
its leaves by characters from the root down, encodes the text of these and of
one neighbour on each side, and corrects the sums above.  The neighbours matter
because an edit can change how the text next to it is cut into pre-tokens, but
never beyond a border between two words that it leaves alone.  What was encoded
is cut into runs again, so long insertions leave no long leaf behind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmforge.llm.byte_pairs import TextEncoder, encoder

# Words in a leaf.
RUN = 16


def word_runs(text: str, run: int = RUN) -> list[str]:
    """The text in pieces of at least ``run`` words.

    Pieces begin at a single space between two other characters, where every
    byte-level tokenizer cuts, whatever else stands in the text.
    """
    words = text.split(" ")
    runs, start = [], 0
    for at in range(run, len(words)):
        if at - start >= run and words[at][:1].strip() and words[at - 1][-1:].strip():
            runs.append(" ".join(words[start:at]))
            start = at
    runs.append(" ".join(words[start:]))
    return [r if i == 0 else " " + r for i, r in enumerate(runs)]


class CountTree:
    """Characters and tokens of a text's runs, and their sums in a binary tree.

    ``sums[1]`` is the root, the nodes below ``sums[i]`` are ``2i`` and ``2i + 1``.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = len(sums) // 2

    @classmethod
    def of(cls, text: str, encode: TextEncoder) -> CountTree:
        runs = word_runs(text)
        leaves = 1 << (len(runs) - 1).bit_length()
        sums = np.zeros((2 * leaves, 2), np.int64)
        sums[leaves:leaves + len(runs)] = [(len(r), len(c) // 4) for r, c in zip(runs, encode.encode(runs))]
        while leaves > 1:
            leaves //= 2
            sums[leaves:2 * leaves] = sums[2 * leaves:4 * leaves:2] + sums[2 * leaves + 1:4 * leaves:2]
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf with the character at ``place`` (the last one with text at the end) and where it begins."""
        node, start = 1, 0
        place = min(place, max(int(self.sums[1, 0]) - 1, 0))
        while node < self.leaves:
            node *= 2
            if place - start >= self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def replace(self, text: str, start: int, length: int, new: str, encode: TextEncoder) -> tuple[str, int]:
        """Replace ``length`` characters from ``start``; returns the new text and the characters encoded."""
        start = min(start, len(text))
        end = min(start + length, len(text))
        edited = text[:start] + new + text[end:]
        # The leaves of the characters just outside, then one further on each side.
        first, begin = self.leaf_at(max(start - 1, 0))
        if begin:
            first, begin = self.leaf_at(begin - 1)
        last, last_begin = self.leaf_at(end)
        stop = last_begin + int(self.sums[self.leaves + last, 0])
        if stop < len(text):
            last, last_begin = self.leaf_at(stop)
            stop = last_begin + int(self.sums[self.leaves + last, 0])
        region = edited[begin:stop + len(edited) - len(text)]
        self._set(first, last, self.measured(region, encode))
        return edited, len(region)

    @staticmethod
    def measured(text: str, encode: TextEncoder) -> np.ndarray:
        """Characters and tokens of each run of a text; none for an empty one."""
        runs = word_runs(text) if text else []
        return np.array([(len(r), len(c) // 4) for r, c in zip(runs, encode.encode(runs))], np.int64).reshape(-1, 2)

    def _set(self, first: int, last: int, runs: np.ndarray) -> None:
        """Put ``runs`` in the place of these leaves and correct the sums.

        The leaves of the smallest subtree around them with room to spare are
        spread out evenly, which rarely is more than a few; a full tree doubles.
        """
        size = 1
        while True:
            low = first // size * size
            if last < low + size:
                around = self.sums[self.leaves + low:self.leaves + low + size]
                before, after = around[:first - low], around[last - low + 1:]
                leaves = np.concatenate([before[before[:, 0] > 0], runs, after[after[:, 0] > 0]])
                if len(leaves) <= max(1, size * 3 // 4):
                    break
                if size == self.leaves:
                    larger = np.zeros((4 * size, 2), np.int64)
                    larger[2 * size:3 * size] = self.sums[size:]
                    self.leaves, self.sums = 2 * size, larger
            size *= 2
        low, high = self.leaves + low, self.leaves + low + size - 1
        self.sums[low:high + 1] = 0
        self.sums[low + np.arange(len(leaves)) * size // max(len(leaves), 1)] = leaves
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low:high + 1] = self.sums[2 * low:2 * high + 2].reshape(-1, 2, 2).sum(axis=1)


def add_count_trees(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with the column ``count_tree``; keep it with the text and pass both to ``count_after_edits``.

    A null text counts as empty.  A column of that name is replaced.
    """
    docs = docs.drop("count_tree")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [CountTree.of(t or "", encoder(tokenizer)).sums.ravel() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "count_tree"])
    return docs.mapInArrow(build, docs.withColumn("count_tree", F.lit(None).cast("array<long>")).schema)


def apply_edits(text: str, tree: Sequence[int], edits: Sequence[dict], encode: TextEncoder) -> tuple:
    """The new text, tokens before and after, characters encoded again, and the new tree."""
    counts = CountTree(np.array(tree, np.int64).reshape(-1, 2))
    before, encoded = counts.tokens, 0
    for edit in edits:
        if edit and edit["start"] is not None:
            text, chars = counts.replace(text, max(edit["start"], 0), max(edit["length"] or 0, 0), edit["new"] or "", encode)
            encoded += chars
    return text, before, counts.tokens, encoded, counts.sums.ravel()


def count_after_edits(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, text, n_tokens_before, n_tokens, chars_encoded, count_tree`` after each row's ``edits``.

    ``docs`` has ``doc_id, text, count_tree`` and ``edits``, an array of
    ``start, length, new``: replace ``length`` characters from ``start`` by
    ``new``.  Edits apply in turn, each to the text that the last one left.
    Places beyond the end count as the end, a null length as 0, a null ``new`` as
    empty; an edit without a start is skipped.  Other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["text", "n_tokens_before", "n_tokens", "chars_encoded", "count_tree"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        for batch in batches:
            trees = (tree.values.to_numpy() for tree in batch.column("count_tree"))
            rows = [apply_edits(t or "", tree, edits or [], encoder(tokenizer))
                    for t, tree, edits in zip(batch.column("text").to_pylist(), trees, batch.column("edits").to_pylist())]
            columns = list(zip(*rows)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], ["doc_id", *names])
    return docs.select(F.col("doc_id").cast("long"), "text", "count_tree", "edits").mapInArrow(
        read, "doc_id long, text string, n_tokens_before long, n_tokens long, chars_encoded long, count_tree array<long>")
