"""Language identification of texts that may mix languages.

A text's character n-grams are taken as drawn from a mixture of languages. Expectation-maximisation
finds the proportions under which they are most likely. Every further language makes a text a
little more likely, so languages are dropped, least first, as long as the likelihood loses less
than the penalty for keeping one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.llm.stages import summed_vectors
from tripfit.llm.text_arrays import eight_bytes, text_bytes
from tripfit.sources.tables import load

NGRAM_BYTES = 4
BUCKETS = 4096
UNKNOWN = "und"
_BATCH = 256
_STEPS = 12

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = 0x20
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass(frozen=True)
class LanguageModel:
    """For each language, how likely each bucket of n-grams is."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray


def ngram_counts(text: str | None) -> np.ndarray:
    """How many n-grams of the whole text fall into each bucket, counting all but letters as space."""
    data = text_bytes(text)
    padded = np.full(len(data) + 9, 0x20, dtype=np.uint8)
    padded[1 : len(data) + 1] = _LETTERS.take(data)
    grams = eight_bytes(padded)[: len(data)] & np.uint64((1 << 8 * NGRAM_BYTES) - 1)
    grams = grams[grams != np.uint64(0x20202020)]
    return np.bincount(((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64), minlength=BUCKETS)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from all rows of (text, lang) in which neither is null."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in parts:
            for text, lang in zip(part.column(0), part.column(1).to_pylist()):
                counts[lang] = counts.get(lang, 0) + ngram_counts(text.as_py())
        if counts:
            number = TaskContext.get().partitionId()
            vectors = [v.astype(np.int64).tobytes() for v in counts.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts)), pa.array([number] * len(counts), pa.int32()), pa.array(vectors, pa.binary())],
                ["name", "part", "vector"],
            )

    rows = labelled.select("text", "lang").dropna()
    totals = summed_vectors(rows.mapInArrow(batches, "name string, part int, vector binary"))
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel((), np.zeros((0, BUCKETS), dtype=np.float32))
    counts = np.stack([totals[lang] for lang in languages]) + 0.5
    return LanguageModel(languages, (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _fit(counts: np.ndarray, shares: np.ndarray, likelihoods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares after the EM steps, and the log-likelihood of each text. A share of 0 stays 0."""
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(_STEPS):
        shares = shares * ((counts / (shares @ likelihoods)) @ likelihoods.T) / total
        shares = shares / np.maximum(shares.sum(axis=1, keepdims=True), 1e-30)
    return shares, np.einsum("df,df->d", counts, np.log(shares @ likelihoods), dtype=np.float64)


def language_shares(counts: np.ndarray, likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    """The share of each language in each text, 0 for languages outside the chosen set.

    Neighbouring n-grams overlap, so the likelihood counts each byte once. The penalty for a
    language is `penalty` times the logarithm of the number of n-grams.
    """
    counts = counts.astype(np.float32)
    shares = np.full((len(counts), len(likelihoods)), 1 / len(likelihoods), dtype=np.float32)
    shares, fit = _fit(counts, shares, likelihoods)
    cost = penalty * np.log(counts.sum(axis=1) + 2) * NGRAM_BYTES
    open_ = np.arange(len(counts))
    while len(open_ := open_[np.count_nonzero(shares[open_], axis=1) > 1]):
        fewer = shares[open_]
        fewer[np.arange(len(open_)), np.where(fewer > 0, fewer, 2).argmin(axis=1)] = 0
        fewer, less_fit = _fit(counts[open_], fewer / fewer.sum(axis=1, keepdims=True), likelihoods)
        better = less_fit + cost[open_] >= fit[open_]
        open_ = open_[better]
        shares[open_], fit[open_] = fewer[better], less_fit[better]
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 2.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, lang_pred, score and languages for every row of `docs`, from the text alone.

    lang_pred is the language with the largest share of the whole text, score that share, and
    languages all that the text mixes, largest first. A text that is null or has no letter, or a
    model without languages, gives `und`, 0 and none. `keep` names further columns to return.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for first in range(0, whole.num_rows, _BATCH):
                part = whole.slice(first, _BATCH)
                known = np.array(part.column(2).to_pylist(), dtype=bool) & bool(model.languages)
                shares = np.zeros((part.num_rows, len(names)), dtype=np.float32)
                shares[~known, -1] = 1
                if known.any():
                    texts = part.column(1).filter(pa.array(known))
                    counts = np.stack([ngram_counts(text.as_py()) for text in texts])
                    shares[known, :-1] = language_shares(counts, model.likelihoods, penalty)
                score = np.where(known, shares.max(axis=1), 0).clip(0, 1).astype(np.float64)
                ranked = np.argsort(-shares, axis=1, kind="stable")
                found = [names[order[row[order] > 0]].tolist() if k else [] for row, order, k in zip(shares, ranked, known)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(names[ranked[:, 0]].tolist(), pa.string()),
                        pa.array(score),
                        pa.array(found, pa.list_(pa.string())),
                        *part.columns[3:],
                    ],
                    ["doc_id", "lang_pred", "score", "languages", *keep],
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", "text", has_letter.alias("has_letter"), *keep)
    kinds = [f"{name} {docs.schema[name].dataType.simpleString()}" for name in ("doc_id", *keep)]
    schema = ", ".join([kinds[0], "lang_pred string, score double, languages array<string>", *kinds[1:]])
    return rows.mapInArrow(batches, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of about two thirds of them.

    A hash of doc_id holds the others out, so that their labels can measure the accuracy.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = load(spark, base_dir, "documents").withColumn("held_out", held_out)
    model = learn_languages(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return identify_languages(docs, model, keep=("held_out",))
