"""Byte-pair ids of whole texts, where each different word is encoded once."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

_SPACE_RUN = re.compile(r"\s\s")
_JOINT = re.compile(r"(?<=\S) (?=\S)")
_PLAIN_WORD = re.compile(r"\n?\S+")
# How byte-level vocabularies write a space.
_SPACE = "\u0120"


class _Words(dict):
    """The ids of words.  A word's first lookup lists it as new and gives an empty array, to be filled later."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> bytearray:
        ids = self[word] = bytearray()
        self.new.append(word)
        return ids


class TextEncoder:
    """Encodes texts with a byte-level tokenizer file and remembers the ids of words.

    Such a tokenizer cuts a text before every space that stands alone between
    two other characters, and never joins tokens across a cut.  So the ids of a
    text are those of its words in a row.  Longer runs of white space are left
    inside their piece, which the tokenizer then cuts by its own rules.  The
    memory holds at most ``max_words`` words and one batch; a full memory is
    emptied, which changes no result.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self._spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self._spaced[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self.max_words = max_words
        self._forget()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit unsigned integers in the machine's byte order."""
        if len(self._words) > self.max_words:
            self._forget()
        found = [list(map(self._words.__getitem__, self._cut(t))) for t in texts]
        self._encode_new()
        return [b"".join(f) for f in found]

    def _forget(self) -> None:
        self._words = _Words()

    def _encode_new(self) -> None:
        """Fill in the ids of the new words, encoded with the space before them.

        Line feeds stand for themselves, and a leading space marks a first
        piece.  Plain words are encoded as one text, which costs half the time; as
        no token joins two of them, a new word begins at each token that begins with a space.
        """
        new, self._words.new = self._words.new, []
        ids = [None] * len(new)
        plain = [i for i, w in enumerate(new) if _PLAIN_WORD.fullmatch(w)]
        if plain:
            codes = np.concatenate([np.array(e, np.uint32) for e in self._encoded(
                [" " + " ".join([new[i] for i in plain[first:first + 500]]) for first in range(0, len(plain), 500)])])
            starts = np.flatnonzero(self._spaced[codes])
            if len(starts) == len(plain):
                joined, ends = codes.tobytes(), [*(starts[1:] * 4).tolist(), len(codes) * 4]
                for i, start, end in zip(plain, (starts * 4).tolist(), ends):
                    ids[i] = joined[start + 4 * (new[i][0] == "\n"):end]
        rest = [i for i, known in enumerate(ids) if known is None]
        texts = [w[1:] if w[:1] == " " else w if w[:1] == "\n" else " " + w for w in (new[i] for i in rest)]
        for i, codes in zip(rest, self._encoded(texts)):
            ids[i] = array("I", codes).tobytes()
        for word, known in zip(new, ids):
            self._words[word] += known
            self._words[word] = known

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, text: str) -> list[str]:
        """The first piece behind a space, then those that follow one in the text or begin with a line feed."""
        if _SPACE_RUN.search(text):
            pieces = _JOINT.split(text)
        else:
            pieces = text.replace("\n", " \n").split(" ")
        pieces[0] = " " + pieces[0]
        return pieces


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder for each Python process, which Spark uses for many tasks."""
    return TextEncoder(path)


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
