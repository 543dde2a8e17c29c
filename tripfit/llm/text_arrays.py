"""Words and word n-grams of a text as numpy arrays of 64-bit hashes.

A word is a run of characters other than the six ASCII white-space characters (space and
0x09 to 0x0D). Texts are handled as UTF-8 bytes, whole, one document at a time. Equal words give
equal hashes in every process; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

import numpy as np
import xxhash

INSIDE = np.ones(256, dtype=bool)
INSIDE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD = 64
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(text: str | None) -> np.ndarray:
    """The text's UTF-8 bytes; none for null."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """The hashes with every input bit spread over the output bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def eight_bytes(padded: np.ndarray) -> np.ndarray:
    """View in which element i holds the bytes i to i+7 as one little-endian number."""
    return np.ndarray((max(0, len(padded) - 7),), "<u8", padded, strides=(1,))


def word_hashes(text: np.ndarray, lower: bool = False) -> np.ndarray:
    """One hash for each word, in order; lower takes A to Z as a to z."""
    return placed_words(text, lower)[0]


def placed_words(text: np.ndarray, lower: bool = False, inside: np.ndarray = INSIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte and length of each word, in order.

    `inside` says of each byte whether it belongs to a word; a space never does.
    """
    padded = np.full(len(text) + 9, 0x20, dtype=np.uint8)
    padded[1 : len(text) + 1] = _LOWER.take(text) if lower else text
    within = inside.take(padded)
    edges = np.flatnonzero(within[1:] != within[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    values = eight_bytes(padded)
    hashes = values[starts] & _FIRST_BYTES.take(lengths, mode="clip")
    hashes = mixed(hashes * _FACTOR + lengths.astype(np.uint64))
    rest = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_WORD, 8):
        if not len(rest):
            break
        left = lengths[rest] - done
        part = values[starts[rest] + done] & _FIRST_BYTES.take(left, mode="clip")
        hashes[rest] = mixed((hashes[rest] ^ part) * _FACTOR)
        rest = rest[left > 8]
    for i in rest:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + lengths[i]].tobytes())
    return hashes, starts - 1, lengths


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` words, in order; none if there are fewer words."""
    count = len(words) - size + 1
    if size < 1 or count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:count] * _FACTOR
    for i in range(1, size):
        total += words[i : i + count]
        total *= _FACTOR
    return mixed(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased word n-grams of a whole text.

    A text with fewer words than `size` has one shingle, its whole word sequence; a text without
    words, or null, has none.
    """
    words = word_hashes(text_bytes(text), lower=True)
    if 0 < len(words) < size:
        return ngram_hashes(words, len(words)) + np.uint64(len(words))
    return distinct(ngram_hashes(words, size))
