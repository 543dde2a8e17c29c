"""Encoding whole texts with a tokenizer file, at the cost of their distinct words.

A byte-pair tokenizer splits a text before it merges, and never merges across the start of a run of
white space. So a text's ids are those of its pieces in a row, a piece being a run of white space
with the word behind it. Most words recur; each is encoded once and then looked up. Nor does it merge
letters with the marks behind them, so a word is encoded once for all marks that follow it.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Unicode's white space, which the tokenizers' split patterns call \s.
_SPACE = "".join(
    map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_SPACED_WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORDS = re.compile(f"[^{_SPACE}]+")
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Latin letters only: what else counts as a letter depends on the version of Unicode. Without U+0130,
#: which becomes a letter and a mark in lower case.
_LETTERS = re.compile(f"[{_SPACE}]*[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")
_MOST_KEPT = 600_000


def _bare_words(text: str) -> list[str]:
    # str.split is twice as fast, but splits at these four control characters too.
    return _WORDS.findall(text) if any(sign in text for sign in "\x1c\x1d\x1e\x1f") else text.split()


class TextEncoder:
    """Ids of a text as little-endian unsigned 32-bit integers.

    drops_space says that the tokenizer ignores white space, so that pieces are bare words.
    """

    def __init__(self, tokenizer: str, drops_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._pieces = _bare_words if drops_space else _SPACED_WORDS.findall
        self._known: dict[str, bytes] = {}

        suffix = self._tokenizer.model.end_of_word_suffix if drops_space else None
        #: For each id, whether it ends a word, if the tokenizer tells these ids from others.
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool) if suffix else None
        if suffix:
            self._ends[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (text.ids for text in found)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters only, encoded as one text, which takes half the time."""
        ids = self._encode([" ".join(words)])[0]
        ends = (4 * np.flatnonzero(self._ends[np.frombuffer(ids, dtype="<u4")]) + 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not known yet, letters and the marks behind them apart."""
        known, words, others, marked = self._known, set(), set(), []
        for piece in pieces:
            letters = piece.rstrip(_MARKS)
            if not _LETTERS.fullmatch(letters):
                others.add(piece)
                continue
            words.add(letters)
            if len(letters) < len(piece):
                marks = piece[len(letters) :]
                marked.append((piece, letters, marks))
                others.add(marks)
        words, others = list(words.difference(known)), list(others.difference(known))
        known.update(zip(words, (self._encode if self._ends is None else self._encode_words)(words), strict=True))
        known.update(zip(others, self._encode(others), strict=True))
        for piece, letters, marks in marked:
            known[piece] = known[letters] + known[marks]

    def __call__(self, text: str | None) -> bytes:
        pieces = self._pieces(text or "")
        new = list(set(pieces).difference(self._known))
        if new:
            if len(self._known) + len(new) > _MOST_KEPT:
                self._known.clear()
                new = list(set(pieces))
            self._learn(new)
        return b"".join(map(self._known.__getitem__, pieces))


@lru_cache(maxsize=2)
def text_encoder(tokenizer: str, drops_space: bool) -> TextEncoder:
    """The process's encoder for a tokenizer given as JSON; it keeps its words from task to task."""
    return TextEncoder(tokenizer, drops_space)


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
