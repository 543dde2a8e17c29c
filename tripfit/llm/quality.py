"""Quality rules for texts: word-level base rules and compression bands.

Text that repeats itself compresses far better than prose, and keys, hashes or encoded files
hardly compress at all. Each text is compressed whole and in fixed chunks with zstandard; its
ratios (compressed bytes to bytes) must lie inside a band that depends on the length, because
short inputs always compress worse. The chunks catch a repetitive or random part of a long text
whose overall ratio still looks ordinary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tripfit.llm.text_arrays import INSIDE, distinct, ngram_hashes, text_bytes, word_hashes
from tripfit.sources.tables import load


@dataclass(frozen=True)
class Limits:
    """What a text must meet. Bands: (bytes from which it holds, least ratio, greatest ratio)."""

    min_words: int = 20
    window_words: int = 8
    max_repeated_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 9.0),
        (128, 0.30, 1.00),
        (512, 0.27, 0.85),
        (2048, 0.24, 0.75),
        (16384, 0.20, 0.72),
    )
    chunk_bytes: int = 4096
    chunk_band: tuple[float, float] = (0.25, 0.75)
    max_bad_chunks_percent: int = 25
    level: int = 3


MEASURES = pa.schema(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("ratio", pa.float64()),
        ("n_chunks", pa.int64()),
        ("n_bad_chunks", pa.int64()),
    ]
)

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_WORD_CHARACTER = INSIDE & ((np.arange(256) & 0xC0) != 0x80)


def repeated_words(words: np.ndarray, window: int) -> int:
    """How many words lie in a window of `window` words that occurs twice or more."""
    windows = ngram_hashes(words, window)
    ordered = np.sort(windows)
    repeated = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(windows, repeated))
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    covered[starts] += 1
    covered[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(covered[:-1])))


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _ratio(compressor: zstandard.ZstdCompressor, part: np.ndarray) -> float:
    return len(compressor.compress(part.tobytes())) / len(part)


def measure(text: str | None, limits: Limits, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of MEASURES for one whole text; null counts as an empty text."""
    data = text_bytes(text)
    words = word_hashes(data)
    counts = np.bincount(data, minlength=256)
    repeated = repeated_words(words, limits.window_words)
    failed = len(words) < limits.min_words or 100 * repeated > limits.max_repeated_percent * len(words)
    ratio, chunks, bad = 0.0, 0, 0
    if len(data):
        ratio = _ratio(compressor, data)
        _, least, greatest = max(band for band in limits.bands if band[0] <= len(data))
        in_band = least <= ratio <= greatest
        # The last chunk is left out if short: its ratio says little.
        for start in range(0, len(data) - limits.chunk_bytes // 2, limits.chunk_bytes):
            chunks += 1
            part = _ratio(compressor, data[start : start + limits.chunk_bytes])
            bad += not limits.chunk_band[0] <= part <= limits.chunk_band[1]
        in_band = in_band and 100 * bad <= limits.max_bad_chunks_percent * chunks
    else:
        in_band = False
    return (
        len(words),
        int(counts[_WORD_CHARACTER].sum()),
        int(counts[_SYMBOLS].sum()),
        repeated_lines(text or ""),
        repeated,
        failed,
        not failed and in_band,
        ratio,
        chunks,
        bad,
    )


def _measured(texts: pa.Array, limits: Limits) -> list[pa.Array]:
    compressor = zstandard.ZstdCompressor(level=limits.level)
    rows = [measure(text.as_py(), limits, compressor) for text in texts]
    columns = zip(*rows) if rows else [[] for _ in MEASURES]
    return [pa.array(column, field.type) for column, field in zip(columns, MEASURES)]


def measure_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """doc_id and the measures of every document: one row for each row of `docs`.

    A null or empty text has no words and fails. Repeated rows each get their own result; columns
    other than doc_id and text are ignored.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *_measured(part.column(1), limits)], ["doc_id", *MEASURES.names]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}
    schema = ", ".join([f"doc_id {kind}", *(f"{field.name} {names[field.type]}" for field in MEASURES)])
    return docs.select("doc_id", "text").mapInArrow(batches, schema)


def keep_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of `docs` whose text meets every rule, with all their columns."""
    place = docs.columns.index("text")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield part.filter(_measured(part.column(place), limits)[MEASURES.names.index("kept")])

    return docs.mapInArrow(batches, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document of the table `documents`."""
    return measure_quality(load(spark, base_dir, "documents"))
