"""Joining texts whose sets of word n-grams are similar, without comparing all pairs.

Two sets with a Jaccard similarity of at least t share an n-gram among the first few of each, if all
sets are in one order. With rare n-grams first, few other texts share them.

1. Count the corpus's n-grams in buckets, whose number grows with the corpus, to tell rare from
   common ones.
2. Give each text's first n-grams (its prefix) to the task that owns them. The longer the prefixes,
   the more n-grams two similar texts share in them, so large texts that meet by chance are told
   apart by the number they share. Pairs that share enough, and whose lengths and places in the
   prefix allow the similarity, are candidates. The texts of a common n-gram are chained instead, so
   that it costs no more than its number of texts. Both give clusters of candidates.
3. Fetch the texts of the clusters. Within a cluster, every pair is looked at once, in blocks. One
   bit for each bucket of n-grams, set if the bucket holds an odd number of them, bounds from below
   how much two sets differ; this filters on what follows the prefix. Pairs that pass are compared in
   full, once. What leaves a block is each text's number of links and a few links that connect the
   same texts as all of them.

Texts with equal sets are one text from step 2 on, and get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfit.llm.components import connected_components, local_components
from tripfit.llm.stages import settled, summed_vectors
from tripfit.llm.text_arrays import shingle_set
from tripfit.sources.tables import load

#: Buckets in which n-grams are counted, as powers of two. Up to the most, which every task holds as
#: one byte each, a bucket has about a thousand n-grams.
_RARITY_BITS = range(18, 25)
_SLICE = 1 << 13
_BUCKET_ROWS = 500_000
_FLUSH_ROWS = 1_000_000
#: Similar texts share one more n-gram of their prefixes for each so many n-grams of the smaller one.
_NGRAMS_PER_SHARED = 32
#: The pairs of an n-gram are listed if no more texts have it in their prefixes.
_LISTED = 16
#: Texts compared with each other at a time. A block of a cluster, which is sent once for each other
#: block, has about so many times as many texts, or n-grams, at most.
_BLOCK = 1024
_BLOCKS_SENT = 8
_BLOCK_NGRAMS = 1 << 22
#: Bits of the filter that tells which documents may be in a cluster, as a power of two.
_FILTER_BITS = 24
_POSTING = np.dtype([("ngram", "<u8"), ("text", "<i8"), ("size", "<u4"), ("most", "<u4")])
_MEETING = ["a", "b", "shared", "needed", "early", "ngram", "size"]


def _set_id(ngrams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(ngrams.tobytes()) - (1 << 63)


def _rarity_bits(docs: DataFrame) -> int:
    """The power of two that gives a bucket about a thousand words of the corpus, within the bounds."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(int(size / 6 / 1000).bit_length(), _RARITY_BITS[0]), _RARITY_BITS[-1])


def _sets(docs: DataFrame, words: int, bits: int) -> DataFrame:
    """doc_id, n_shingles and set_id (null if empty) of each text, and each task's n-gram counts.

    The counts are in slices, so that no row and no sum of rows grows with the number of buckets.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, dtype=np.uint32)
        kind = None
        for part in parts:
            sizes, ids, kind = [], [], part.schema.field(0).type
            for text in part.column(1):
                ngrams = shingle_set(text.as_py(), words)
                np.add.at(counts, (ngrams >> np.uint64(64 - bits)).astype(np.int64), 1)
                sizes.append(len(ngrams))
                ids.append(_set_id(ngrams) if len(ngrams) else None)
            none = pa.nulls(len(ids), pa.string()), pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), *none], names)
        for first in range(0, len(counts) if kind is not None else 0, _SLICE):
            own = pa.array([f"{first:010d}"]), pa.array([TaskContext.get().partitionId()], pa.int32())
            vector = pa.array([counts[first : first + _SLICE].astype(np.int64).tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), *own, vector], names)

    names = ["doc_id", "n_shingles", "set_id", "name", "part", "vector"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, n_shingles long, set_id long, name string, part int, vector binary"
    )


def _commonness(counts: dict[str | None, np.ndarray]) -> np.ndarray:
    """For each bucket, its count on a scale of eight steps for each doubling, as one byte."""
    slices = [np.rint(8 * np.log2(counts[name] + 1)).clip(0, 255).astype(np.uint8) for name in sorted(counts)]
    return np.concatenate(slices)


def _least_shared(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many n-grams of its prefix a text of this size shares with each similar text that isn't smaller."""
    return np.minimum(1 + size // _NGRAMS_PER_SHARED, -(-percent * size // 100))


def _prefixes(docs: DataFrame, words: int, percent: int, common: np.ndarray, buckets: int) -> DataFrame:
    """The prefix n-grams of all texts, packed into one row for each bucket of n-grams and task."""
    shift = np.uint64(65 - len(common).bit_length())

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(held)
        owner = (rows["ngram"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        rows, owner = rows[order], owner[order]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        data = [rows[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(rows)])]
        return pa.RecordBatch.from_arrays([pa.array(owner[starts]), pa.array(data, pa.binary())], ["bucket", "postings"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held, rows = [], 0
        for part in parts:
            for text in part.column(0):
                ngrams = shingle_set(text.as_py(), words)
                size = len(ngrams)
                if not size or (text_id := _set_id(ngrams)) in seen:
                    continue
                seen.add(text_id)
                order = np.lexsort((ngrams, common[(ngrams >> shift).astype(np.int64)]))
                length = size - -(-percent * size // 100) + _least_shared(size, percent)
                postings = np.empty(length, dtype=_POSTING)
                postings["ngram"] = ngrams[order[:length]]
                postings["text"], postings["size"] = text_id, size
                # Texts larger than this can't be similar if this is the first n-gram they share.
                postings["most"] = ((size - np.arange(length)) * (100 + percent) // percent - size).clip(0)
                held.append(postings)
                rows += length
                if rows >= _FLUSH_ROWS:
                    yield packed(held)
                    held, rows = [], 0
        if held:
            yield packed(held)

    return docs.select("text").mapInArrow(batches, "bucket long, postings binary")


def _meetings(percent: int):
    def meet(group: pa.Table) -> pa.Table:
        """Pairs a < b: the n-grams they share here and need in all, and if the place of one allows the similarity.

        An n-gram with too many texts for a list of pairs gives each text instead, as a, with the
        least number that a pair with it needs.
        """
        rows = np.concatenate([np.frombuffer(x.as_buffer(), dtype=_POSTING) for x in group["postings"]])
        rows = rows[np.lexsort((rows["text"], rows["size"], rows["ngram"]))]
        rows = rows[np.concatenate(([True], rows[1:] != rows[:-1]))]
        known, text = np.unique(rows["text"], return_inverse=True)
        size, most = rows["size"].astype(np.int64), rows["most"].astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], rows["ngram"][1:] != rows["ngram"][:-1])))
        counts = np.diff(starts, append=len(rows))
        after = np.repeat(starts + counts, counts) - np.arange(len(rows)) - 1
        common = np.repeat(counts > _LISTED, counts)

        found, early, first = [], [], np.flatnonzero(~common)
        for step in range(1, _LISTED):
            first = first[after[first] >= step]
            first = first[percent * size[first + step] <= 100 * size[first]]
            second = first + step
            found.append(np.minimum(text[first], text[second]) * len(known) + np.maximum(text[first], text[second]))
            early.append((size[second] <= most[first]) & (size[first] <= most[second]))
        pairs, place, shared = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        early = np.bincount(place, weights=np.concatenate(early), minlength=len(pairs)) > 0
        a, b = np.divmod(pairs, len(known))
        sizes = np.zeros(len(known), dtype=np.int64)
        sizes[text] = size
        listed = {"a": known[a], "b": known[b], "shared": shared, "needed": _least_shared(np.minimum(sizes[a], sizes[b]), percent), "early": early}
        needed = _least_shared(-(-percent * size[common] // 100), percent)
        others = {"a": rows["text"][common], "needed": needed, "ngram": rows["ngram"][common].view(np.int64), "size": size[common]}
        return pa.concat_tables([pa.table(listed), pa.table(others)], promote_options="default").select(_MEETING)

    return meet


def _candidates(spark: SparkSession, postings: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect every two similar texts, over others if need be.

    Pairs are counted by the n-grams listed for both. Common n-grams, which aren't listed, may add as
    many as the text with fewer of them has. Only texts with enough of those to be similar by them alone are
    chained, by size.
    """
    kinds = "a long, b long, shared long, needed long, early boolean, ngram long, size long"
    found = settled(spark, postings.groupBy("bucket").applyInArrow(_meetings(percent), kinds))
    common = found.where("b IS NULL").select("a", "needed", "ngram", "size")
    held = common.groupBy("a").agg(F.count("*").alias("held"), F.max("needed").alias("needed"))
    before = Window.partitionBy("ngram").orderBy("size", "a")
    chained = common.join(held.where("held >= needed").select("a"), "a", "left_semi")
    chained = chained.select("a", "size", F.lag("a").over(before).alias("b"), F.lag("size").over(before).alias("smaller"))
    chained = chained.where(F.col("size") * percent <= F.col("smaller") * 100)

    pairs = found.where("b IS NOT NULL").groupBy("a", "b").agg(
        F.sum("shared").alias("shared"), F.max("needed").alias("needed"), F.max("early").alias("early")
    )
    held = held.select("a", "held")
    pairs = pairs.join(held.toDF("a", "of_a"), "a", "left").join(held.toDF("b", "of_b"), "b", "left")
    more = F.least(F.coalesce("of_a", F.lit(0)), F.coalesce("of_b", F.lit(0)))
    enough = (F.col("shared") + more >= F.col("needed")) & (F.col("early") | (more > 0))
    return pairs.where(enough).select("a", "b").union(chained.select("a", "b"))


def similar_pairs(sets: list[np.ndarray], block: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The places i < j of all pairs of similar sets.

    With two blocks, only pairs of one set from each count; with one, all.
    """
    sizes = np.array([len(x) for x in sets])
    width = 1 << max(6, int(2 * sizes.max() - 1).bit_length())
    width = min(width, 1 << 13)
    odd = np.empty((len(sets), width), dtype=np.float32)
    for i, ngrams in enumerate(sets):
        odd[i] = np.bincount((ngrams & np.uint64(width - 1)).astype(np.int64), minlength=width) % 2
    odd = 1 - 2 * odd
    differ = (width - odd @ odd.T) / 2
    total = sizes[:, None] + sizes[None, :]
    possible = np.triu((100 + percent) * differ <= (100 - percent) * total, 1)
    if block.min() != block.max():
        possible &= block[:, None] != block[None, :]

    known, places = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(places, np.cumsum(sizes)[:-1])
    within = np.zeros(len(known), dtype=bool)
    links = [np.empty((2, 0), dtype=np.int64)]
    for i in np.flatnonzero(possible.any(axis=1)):
        others = np.flatnonzero(possible[i])
        within[own[i]] = True
        starts = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(within[np.concatenate([own[j] for j in others])], starts, dtype=np.int64)
        within[own[i]] = False
        others = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
        links.append(np.stack([np.full(len(others), i), others]))
    first, second = np.concatenate(links, axis=1)
    return first, second


def _compared(block: np.ndarray, i: int, j: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of texts to compare at a time, and the side of each: all pairs of block i with i == j, else those across."""

    def parts(own: int) -> list[np.ndarray]:
        places = np.flatnonzero(block == own)
        return [places[first : first + _BLOCK] for first in range(0, len(places), _BLOCK)]

    for a, b in combinations(parts(i), 2) if i == j else product(parts(i), parts(j)):
        yield np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)])
    for a in parts(i) if i == j else []:
        yield a, np.zeros(len(a), dtype=np.int64)


def _verified(percent: int):
    def verify(group: pa.Table) -> pa.Table:
        """a and b of links that connect what all links connect; with b null, how many texts a links with."""
        clusters = group["cluster"].to_numpy()
        order = np.argsort(clusters, kind="stable")
        ids, blocks, copies, data = *(group[name].to_numpy() for name in ("set_id", "block", "copies")), group["ngrams"]
        pair = group["i"][0].as_py(), group["j"][0].as_py()
        found = [np.empty((3, 0), dtype=np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(clusters[order])) + 1):
            rows = rows[np.unique(ids[rows], return_index=True)[1]]
            linked, joined = np.zeros(len(rows), dtype=np.int64), [np.empty((2, 0), dtype=np.int64)]
            for places, side in _compared(blocks[rows], *pair):
                if len(places) < 2:
                    continue
                sets = [np.frombuffer(data[int(r)].as_buffer(), dtype=np.uint64) for r in rows[places]]
                i, j = similar_pairs(sets, side, percent)
                np.add.at(linked, places[i], copies[rows[places[j]]])
                np.add.at(linked, places[j], copies[rows[places[i]]])
                root = local_components(len(places), i, j)
                moved = np.flatnonzero(root != np.arange(len(places)))
                joined.append(np.stack([places[moved], places[root[moved]]]))
            root = local_components(len(rows), *np.concatenate(joined, axis=1))
            some, moved = np.flatnonzero(linked), np.flatnonzero(root != np.arange(len(rows)))
            found.append(np.stack([ids[rows[some]], np.zeros(len(some), dtype=np.int64), linked[some]]))
            found.append(np.stack([ids[rows[moved]], ids[rows[root[moved]]], np.zeros(len(moved), dtype=np.int64)]))
        a, b, linked = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": pa.array(b, mask=linked > 0), "linked": linked})

    return verify


def _perhaps_among(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The docs whose doc_id is among the members', and few others, found without moving the texts.

    The members' hashes are bits of a filter, whose size is the same for any number of them.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _FILTER_BITS))
    slots = members.select(slot.alias("slot")).selectExpr("slot >> 6 AS word", "1L << CAST(slot & 63 AS INT) AS bit")
    words = slots.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    placed = docs.select("doc_id", "text", slot.alias("slot")).withColumn("word", F.shiftright("slot", 6))
    return placed.join(F.broadcast(words), "word").where("getbit(bits, CAST(slot & 63 AS INT)) = 1").select("doc_id", "text")


def _sets_of(members: DataFrame, words: int) -> DataFrame:
    """The n-grams of each member's text; rows whose text doesn't have the member's set go."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sets = [shingle_set(text.as_py(), words) for text in part.column(0)]
            same = [len(x) > 0 and _set_id(x) == i for x, i in zip(sets, part.column(1).to_pylist())]
            data = pa.array([x.tobytes() for x in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[1:], data], [*part.schema.names[1:], "ngrams"]).filter(pa.array(same, pa.bool_()))

    rows = members.select("text", "set_id", "cluster", "copies", "blocks", "block")
    return rows.mapInArrow(batches, "set_id long, cluster long, copies long, blocks long, block long, ngrams binary")


def similar_texts(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links for every row of `docs`.

    A text's set is its distinct lower-cased n-grams of `words` words; a text with fewer words has
    one, all its words, and a null or empty text none. Texts link if 100 times the number of
    n-grams in both is at least `percent` times the number in either. component_id is the smallest
    doc_id that links lead to, the row's own included, and n_links the number of other rows that the
    row links with directly; a text without words is on its own. Repeated rows link with each other.
    A text that only rows without doc_id hold links with equal sets alone. Sets are told apart by
    64-bit hashes.
    """
    found = settled(spark, _sets(docs, words, _rarity_bits(docs)))
    sets = found.where("part IS NULL").select("doc_id", "n_shingles", "set_id")
    counts = summed_vectors(found.where("part IS NOT NULL").select("name", "part", "vector"))
    if not counts:
        return sets.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    rows = sets.agg(F.sum(F.col("n_shingles") * ((100 - percent) / 100 + 1 / _NGRAMS_PER_SHARED) + 1)).first()[0] or 0
    prefixes = _prefixes(docs, words, percent, _commonness(counts), int(rows / _BUCKET_ROWS) + 1)
    clusters = connected_components(spark, _candidates(spark, prefixes, percent)).toDF("set_id", "cluster")

    per_set = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("size")
    )
    per_set = settled(spark, per_set)
    members = settled(spark, per_set.join(clusters, "set_id"))
    needed = F.greatest(F.ceil(F.count("*") / (_BLOCKS_SENT * _BLOCK)), F.ceil(F.sum("size") / _BLOCK_NGRAMS))
    blocks = members.groupBy("cluster").agg(needed.alias("blocks"))
    bins = members.agg((F.count("*") / _BLOCK + F.coalesce(F.sum("size"), F.lit(0)) / _BLOCK_NGRAMS).cast("long")).first()[0] + 1
    members = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    # The members grow with the documents, so they are merged, not broadcast, at every size.
    texts = _perhaps_among(docs, members).join(members.hint("merge"), "doc_id")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = _sets_of(texts, words).withColumn("other", other)
    paired = paired.select(
        "set_id", "cluster", "copies", "block", "ngrams", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    grouped = paired.groupBy(F.pmod(F.xxhash64("cluster"), F.lit(bins)).alias("bin"), "i", "j")
    links = settled(spark, grouped.applyInArrow(_verified(percent), "a long, b long, linked long"))

    groups = connected_components(spark, links.where("b IS NOT NULL").select("a", "b")).toDF("set_id", "root")
    linked = links.where("b IS NULL").groupBy(F.col("a").alias("set_id")).agg(F.sum("linked").alias("linked"))
    # Most texts are on their own; only the others are joined with the documents.
    of_sets = per_set.join(groups.join(linked, "set_id"), "set_id", "left").where("copies > 1 OR root IS NOT NULL")
    of_sets = of_sets.withColumn("root", F.coalesce("root", "set_id"))
    least = of_sets.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    n_links = F.col("copies") - 1 + F.coalesce("linked", F.lit(0))
    of_sets = of_sets.join(least, "root").select("set_id", "component_id", n_links.alias("n_links"))
    return sets.join(of_sets, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def document_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles, link by link."""
    return similar_texts(spark, load(spark, base_dir, "documents"), words=4, percent=85)
