"""An FM-index over the words of some documents: finds phrases without reading the documents again.

The suffixes of all documents are sorted, and the words before them, in that order, form the
Burrows-Wheeler transform. A wavelet matrix counts how often a word occurs up to any place of it. With
these counts a phrase is found from its last word to its first, whatever the length of the documents.
Every few words the place of a suffix is kept; others are reached from there.
"""

from __future__ import annotations

import numpy as np

#: The place of one suffix in so many is kept.
SAMPLED = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order.

    The last symbol, and that after each document, occurs only once, so that no comparison of two
    suffixes runs on from one document to the next. Sorted first by as many symbols as fit 64 bits, then by twice as many each
    time; only suffixes that are still equal are sorted again.
    """
    bits = max(int(symbols.max(initial=0)).bit_length(), 1)
    known = 64 // bits
    keys = np.zeros(len(symbols), dtype=np.uint64)
    for shift in range(known):
        keys <<= np.uint64(bits)
        keys[: max(len(symbols) - shift, 0)] |= symbols[shift:].astype(np.uint64)
    order, places = np.argsort(keys), np.arange(len(symbols))
    keys, ranks = keys[order], np.empty(len(symbols), dtype=np.uint64)
    while True:
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        ranks[order[places]] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        tied = ~(new & np.append(new[1:], True))
        if not tied.any():
            return order
        places = places[tied]
        rows = order[places]
        keys = (ranks[rows] << np.uint64(32)) | ranks[rows + known]
        within = np.argsort(keys)
        order[places], keys = rows[within], keys[within]
        known *= 2


class _Bits:
    """Flags with a count of those set before any place."""

    def __init__(self, flags: np.ndarray):
        packed = np.zeros((len(flags) // 64 + 1) * 8, dtype=np.uint8)
        packed[: -(-len(flags) // 8)] = np.packbits(flags, bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def count(self, places: np.ndarray) -> np.ndarray:
        word, rest = places >> 6, (places & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) > 0


class WordIndex:
    """The index of documents given as one array of word hashes and their numbers of words."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        documents = len(sizes)
        #: Where each document starts; an end mark follows every document.
        self.starts = np.cumsum(sizes + 1) - (sizes + 1)
        ends = self.starts + sizes
        text = np.empty(len(words) + documents, dtype=np.int64)
        is_word = np.ones(len(text), dtype=bool)
        is_word[ends] = False
        text[ends], text[is_word] = np.arange(documents), numbers + documents
        order = suffix_order(text)
        symbols = np.maximum(text - documents + 1, 0)  # all end marks are 0 from here on
        before = symbols[order - 1]

        kept = (order % SAMPLED == 0) | (before == 0)
        self._kept, self._places = _Bits(kept), order[kept]
        self._levels, left = [], before
        for bit in reversed(range(len(self.vocabulary).bit_length())):
            flags = (left >> bit) & 1 > 0
            self._levels.append((bit, _Bits(flags), len(left) - np.count_nonzero(flags)))
            left = np.concatenate((left[~flags], left[flags]))
        counts = np.bincount(symbols, minlength=len(self.vocabulary) + 1)
        self._first = np.concatenate(([0], np.cumsum(counts)))
        every = np.arange(len(counts))
        self._shift = self._first[:-1] - self._sunk(np.zeros(len(every), dtype=np.int64), every)

    def _sunk(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        for bit, flags, zeros in self._levels:
            ones = flags.count(rows)
            rows = np.where((symbols >> bit) & 1 > 0, zeros + ones, rows - ones)
        return rows

    def _extended(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Where the suffixes before these rows go once the symbol is put in front of them."""
        return self._shift[symbols] + self._sunk(rows, symbols)

    def find(self, words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The phrases that occur, and the rows of the suffixes that start with each, from and to.

        Phrase i consists of `sizes[i]` words from `words[first[i]]` on.
        """
        if not len(self.vocabulary):
            return tuple(np.empty((3, 0), dtype=np.int64))
        symbols = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[symbols] == words, symbols + 1, 0)
        phrases, done = np.arange(len(first)), []
        low, high = np.zeros(len(first), dtype=np.int64), np.full(len(first), self._first[-1])
        for back in range(1, int(sizes.max(initial=0)) + 1):
            symbol = symbols[first[phrases] + sizes[phrases] - back]
            known = symbol > 0
            phrases, symbol, low, high = phrases[known], symbol[known], low[known], high[known]
            low, high = self._extended(low, symbol), self._extended(high, symbol)
            found, complete = high > low, sizes[phrases] == back
            done.append((phrases[found & complete], low[found & complete], high[found & complete]))
            open_ = found & ~complete
            phrases, low, high = phrases[open_], low[open_], high[open_]
        return tuple(np.concatenate(x) for x in zip(*done)) if done else tuple(np.empty((3, 0), dtype=np.int64))

    def located(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start: words count from 0, with one end mark after each document."""
        places, left, rows = np.empty(len(rows), dtype=np.int64), np.arange(len(rows)), rows.copy()
        for steps in range(SAMPLED + 1):
            kept = self._kept.at(rows)
            places[left[kept]] = self._places[self._kept.count(rows[kept])] + steps
            left, rows = left[~kept], rows[~kept]
            if not len(left):
                break
            symbols, sunk = np.zeros(len(rows), dtype=np.int64), rows
            for bit, flags, zeros in self._levels:
                ones, is_set = flags.count(sunk), flags.at(sunk)
                symbols |= is_set.astype(np.int64) << bit
                sunk = np.where(is_set, zeros + ones, sunk - ones)
            rows = self._shift[symbols] + sunk
        return places
