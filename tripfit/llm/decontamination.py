"""Passages of test sets in training documents, found in an FM-index of each shard of documents.

A test item gives one phrase for every run of `words` words in it, or a single phrase if it is shorter.
Documents are indexed where they lie, some megabytes at a time, and all phrases are looked up in each
index; only what was found is shuffled. Test sets are searched for in blocks of bounded size, one after
the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.llm.stages import settled
from tripfit.llm.text_arrays import mixed, placed_words, text_bytes
from tripfit.llm.word_index import WordIndex
from tripfit.sources.tables import load

WORDS = 10
#: Text of one index, and words of the test items that are searched for at once.
SHARD_BYTES = 8 << 20
BLOCK_WORDS = 1 << 21

#: Words consist of ASCII digits and letters, and of all characters beyond ASCII.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[ord("0") : ord("9") + 1] = IN_WORD[ord("a") : ord("z") + 1] = IN_WORD[0x80:] = True


@dataclass
class Phrases:
    """Distinct phrases as runs in an array of word hashes, and the items that each belongs to."""

    words: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    items: np.ndarray  # items of phrase i: items[offsets[i]:offsets[i + 1]]
    offsets: np.ndarray
    names: list[str | None]


def phrases_of(names: list[str | None], texts: list[np.ndarray], size: int) -> Phrases:
    """All phrases of the items, given as arrays of word hashes."""
    counts = np.array([len(x) for x in texts], dtype=np.int64)
    words = np.concatenate([np.empty(0, dtype=np.uint64), *texts])
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), runs)
    first = np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(np.cumsum(counts) - counts, runs)
    sizes = np.minimum(counts[item], size)
    keys = sizes.astype(np.uint64)
    for i in range(size):
        inside = i < sizes
        keys[inside] = mixed((keys[inside] ^ words[first[inside] + i]) * np.uint64(0x9E3779B97F4A7C15))
    order = np.lexsort((item, keys))
    new = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))[: len(order)]
    offsets = np.append(np.flatnonzero(new), len(order))
    return Phrases(words, first[order][new], sizes[order][new], item[order], offsets, names)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for sizes[0] numbers, then the same for the others."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _lists(owners: np.ndarray, number: int, values: pa.Array) -> pa.ListArray:
    """The values as one list for each of `number` owners; `owners` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(number + 1)).astype(np.int32)), values)


def searched(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """For each text its number of words, the runs of words that phrases cover, and the items found in it."""
    texts = pc.fill_null(texts, "")
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\0")[0]
    hashes, first, _ = placed_words(np.frombuffer(joined.as_buffer(), dtype=np.uint8), True, IN_WORD)
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1)
    sizes = np.diff(np.searchsorted(first, ends), prepend=0)
    index = WordIndex(hashes, sizes)

    phrase, low, high = index.find(phrases.words, phrases.first, phrases.sizes)
    phrase, rows = np.repeat(phrase, high - low), _ranges(low, high - low)
    distinct, which = np.unique(rows, return_inverse=True)
    places = index.located(distinct)[which]

    covered = np.zeros(len(hashes) + len(texts) + 1, dtype=np.int64)
    np.add.at(covered, places, 1)
    np.add.at(covered, places + phrases.sizes[phrase], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
    document = np.searchsorted(index.starts, edges[::2], "right") - 1
    within = [pa.array((x - index.starts[document]).astype(np.int64)) for x in (edges[::2], edges[1::2])]
    spans = _lists(document, len(texts), pa.StructArray.from_arrays(within, ["first", "stop"]))

    pairs = np.unique(np.stack((np.searchsorted(index.starts, places, "right") - 1, phrase)), axis=1)
    counts = np.diff(phrases.offsets)[pairs[1]]
    items = phrases.items[_ranges(phrases.offsets[pairs[1]], counts)]
    pairs = np.unique(np.stack((np.repeat(pairs[0], counts), items)), axis=1)
    names = pa.array(phrases.names, pa.string()).take(pa.array(pairs[1]))
    return sizes, spans, _lists(pairs[0], len(texts), names)


def _shards(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).to_numpy(zero_copy_only=False)
        shard = np.cumsum(sizes, dtype=np.int64) // SHARD_BYTES
        starts = np.flatnonzero(np.diff(shard, prepend=-1))
        yield from (part.slice(a, b - a) for a, b in zip(starts, [*starts[1:], part.num_rows]))


def find_test_items(spark: SparkSession, docs: DataFrame, items: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, text_key, n_words, n_hit, items and spans of every document.

    Words are runs of digits, letters and characters beyond ASCII; A to Z count as a to z. A word is hit
    if it is part of `words` consecutive words of a test item (item_id, text), or of a whole item that
    has fewer. n_hit counts these words, `spans` holds their runs (first word, word after the last, from
    0), and `items` the sorted ids, as strings, of the items found. text_key is xxhash64 of the text.

    Null and empty texts have no words. Items without item_id are searched for but not named; items
    with the same id count once.
    """
    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [placed_words(text_bytes(x.as_py()), True, IN_WORD)[0] for x in part.column("text")]
            columns = [part.column("item"), pa.array([x.tobytes() for x in found], pa.binary()), pa.array([len(x) for x in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item", "words", "size"])

    named = items.select(F.col("item_id").cast("string").alias("item"), "text")
    tests = settled(spark, named.mapInArrow(hashed, "item string, words binary, size long"))
    blocks = (tests.agg(F.sum("size")).first()[0] or 0) // BLOCK_WORDS + 1
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kind = f"doc_id {id_type}, text_key long, n_words long, spans array<struct<first:long,stop:long>>, items array<string>"

    def found_in(block: int) -> DataFrame:
        own = tests.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).select("item", "words").toArrow()
        phrases = phrases_of(own["item"].to_pylist(), [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in own["words"]], words)

        def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _shards(parts):
                sizes, spans, names = searched(part.column("text"), phrases)
                columns = [part.column("doc_id"), part.column("text_key"), pa.array(sizes.astype(np.int64)), spans, names]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_words", "spans", "items"])

        return settled(spark, rows.mapInArrow(search, kind))

    # Rows with the same id and text have the same result in every block of test items.
    found = reduce(DataFrame.union, [found_in(block) for block in range(blocks)])
    found = found.groupBy("doc_id", "text_key", "n_words").agg(
        (F.count("*") / blocks).cast("int").alias("copies"), F.collect_set(F.struct("spans", "items")).alias("found")
    )
    spans = F.array_sort(F.flatten("found.spans"))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("total")),
        lambda done, span: F.struct(
            F.greatest(done.stop, span.stop).alias("stop"),
            (done.total + F.greatest(F.lit(0), span.stop - F.greatest(done.stop, span.first))).alias("total"),
        ),
    )
    named = F.array_sort(F.array_distinct(F.filter(F.flatten("found.items"), lambda x: x.isNotNull())))
    each = F.explode(F.sequence(F.lit(1), F.col("copies")))
    result = found.select("doc_id", "text_key", "n_words", covered.total.alias("n_hit"), named.alias("items"), spans.alias("spans"), each)
    return result.drop("col")


def without_test_items(spark: SparkSession, docs: DataFrame, items: DataFrame, words: int = WORDS) -> DataFrame:
    """The documents, all columns kept, with every run of hit words cut out of its text.

    A cut reaches from the first byte of the run's first word to the last byte of its last word.
    """
    hits = find_test_items(spark, docs, items, words).where("n_hit > 0").select("text_key", "spans").dropDuplicates(["text_key"])

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = []
            for text, spans in zip(part.column("_text").to_pylist(), part.column("_spans").to_pylist()):
                if spans:
                    data = text_bytes(text)
                    _, first, lengths = placed_words(data, True, IN_WORD)
                    kept = np.ones(len(data), dtype=bool)
                    for span in spans:
                        last = span["stop"] - 1
                        kept[first[span["first"]] : first[last] + lengths[last]] = False
                    text = data[kept].tobytes().decode("utf-8")
                texts.append(text)
            yield pa.RecordBatch.from_arrays([part.column("_row"), pa.array(texts, pa.string())], ["_row", "_text"])

    packed = docs.select(F.struct(*docs.columns).alias("_row"), F.col("text").alias("_text"), F.xxhash64("text").alias("_key"))
    joined = packed.join(hits.toDF("_key", "_spans"), "_key", "left").select("_row", "_text", "_spans")
    row = joined.schema["_row"].dataType.simpleString()
    clean = joined.mapInArrow(cut, f"_row {row}, _text string")
    return clean.select(*[F.col("_text").alias("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every row of `documents` holds of the items of `benchmark`."""
    found = find_test_items(spark, load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
