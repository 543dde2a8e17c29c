"""Hard negatives of anchor vectors, from candidate lists that clusters of anchors share.

Anchors that point the same way form a cluster. By the angles of a candidate and of the cluster's widest
member to the cluster's centre, no member's inner product with that candidate exceeds a bound. The
candidates are sorted by this bound once for the whole cluster. Every member walks the list from the top
and stops where the bound falls below the least score that it can still use: from there on, no candidate
can change its result.

Anchors and candidates are dealt out in blocks of bounded size that all meet once; the best of each block
are then merged. All scores are exact whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfit.llm.stages import settled
from tripfit.llm.vector_dedup import fit_cells
from tripfit.llm.whole_vectors import SCALE, usable_vector, whole_numbers

#: Clusters are fitted on so many anchors at most, drawn by hash; all anchors are then assigned.
SAMPLE_ROWS = 20_000
CLUSTER_ROWS = 128
#: Anchors and candidates that meet in one task, at most about.
ANCHOR_ROWS = 1 << 15
CANDIDATE_ROWS = 1 << 16
_STEP = 2048
_LEAST = np.iinfo(np.int64).min
_NEVER = np.iinfo(np.int64).max


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_lengths(vectors), 1)[:, None]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of a and b, in the narrowest type that holds every sum."""
    most = _lengths(a).max(initial=0) * _lengths(b).max(initial=0)
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def shared_list(members: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The candidates in the order of their bounds, greatest first, and these bounds.

    A member's product with a candidate is at most the member's length times the bound.
    """
    units = _units(members)
    centre = units.sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-12)
    widest = np.arccos(np.clip(units @ centre, -1, 1)).max()
    lengths = _lengths(candidates)
    angles = np.arccos(np.clip(candidates @ centre / np.maximum(lengths, 1), -1, 1))
    bounds = lengths * np.cos(np.maximum(angles - widest, 0)) + 1e-6 * (1 + lengths)
    order = np.argsort(-bounds, kind="stable")
    return order, bounds[order]


Found = Callable[[np.ndarray, np.ndarray, np.ndarray], None]


def walk(members: np.ndarray, candidates: np.ndarray, least: np.ndarray, found: Found, barred: tuple[np.ndarray, np.ndarray] | None = None) -> int:
    """Offers every member the candidates that score at least its `least`; returns the products taken.

    found(member, candidate, score) takes the places of a few pairs at a time and may raise `least`.
    Members leave as soon as no later candidate can reach theirs. barred gives a label for each member
    and candidate; pairs of equal labels are passed over.
    """
    order, bounds = shared_list(members, candidates)
    lengths, active, taken = _lengths(members), np.arange(len(members)), 0
    for first in range(0, len(order), _STEP):
        active = active[lengths[active] * bounds[first] + 1 >= least[active]]
        if not len(active):
            break
        part = order[first : first + _STEP]
        scores = products(members[active], candidates[part])
        taken += scores.size
        wanted = scores >= least[active][:, None]
        if barred:
            wanted &= barred[0][active][:, None] != barred[1][part]
        a, b = np.nonzero(wanted)
        if len(a):
            found(active[a], part[b], scores[a, b])
    return taken


def best_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first `count` of each group by score, ties by the smaller id; groups in order."""
    order = np.lexsort((ids, -scores, groups))
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < count]


class _Best:
    """The best few candidates of every group so far, and the score that a new one needs."""

    def __init__(self, groups: int, count: int, ids: np.ndarray):
        self.count, self.ids = count, ids
        self.rows = np.empty((3, 0), dtype=np.int64)  # group, candidate, score
        self.needed = np.full(groups, _LEAST)

    def add(self, groups: np.ndarray, candidates: np.ndarray, scores: np.ndarray) -> None:
        rows = np.concatenate((self.rows, [groups, candidates, scores]), axis=1)
        self.rows = rows[:, best_of_each(rows[0], rows[2], self.ids[rows[1]], self.count)]
        groups, starts, sizes = np.unique(self.rows[0], return_index=True, return_counts=True)
        full = sizes == self.count
        self.needed[groups[full]] = self.rows[2][starts[full] + self.count - 1]


def _clusters(anchors: pa.Table) -> Iterator[np.ndarray]:
    order = np.argsort(anchors["cluster"].to_numpy(), kind="stable")
    return np.split(order, np.flatnonzero(np.diff(anchors["cluster"].to_numpy()[order])) + 1)


def _positives(count: int, scale: int):
    """The best `count` candidates of each anchor's label, from one block."""

    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        vectors, others = whole_numbers(anchors["embedding"], scale), whole_numbers(candidates["embedding"], scale)
        ids, other_ids = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
        labels, other_labels = anchors["label"].to_numpy(), candidates["label"].to_numpy()
        best = _Best(len(ids), count, other_ids)
        for cluster in _clusters(anchors):
            for label in np.unique(labels[cluster]):
                members, own = cluster[labels[cluster] == label], np.flatnonzero(other_labels == label)
                least = best.needed[members]

                def found(member: np.ndarray, candidate: np.ndarray, score: np.ndarray) -> None:
                    member_, candidate_ = members[member], own[candidate]
                    new = ids[member_] != other_ids[candidate_]
                    best.add(member_[new], candidate_[new], score[new])
                    least[:] = best.needed[members]

                walk(vectors[members], others[own], least, found)
        group, candidate, score = best.rows
        return pa.table({"anchor_id": ids[group], "other_id": other_ids[candidate], "score": score})

    return search


def _negatives(count: int, percents: tuple[int, int], scale: int):
    """For each anchor and positive, the best `count` candidates of other labels within its band, from one block."""
    low, high = percents

    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        vectors, others = whole_numbers(anchors["embedding"], scale), whole_numbers(candidates["embedding"], scale)
        other_ids = candidates["vec_id"].to_numpy()
        labels, other_labels = anchors["label"].to_numpy(), candidates["label"].to_numpy()
        sizes = np.diff(anchors["scores"].combine_chunks().offsets.to_numpy())
        scores = anchors["scores"].combine_chunks().flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        # A positive's band opens at `lowest`; a negative positive_score has none.
        lowest = np.where(scores >= 0, -(-low * scores // 100), _NEVER)
        best = _Best(len(scores), count, other_ids)

        def still_needed(members: np.ndarray) -> np.ndarray:
            return np.minimum.reduceat(np.maximum(best.needed, lowest), starts)[members]

        for members in _clusters(anchors):
            least = still_needed(members)

            def found(member: np.ndarray, candidate: np.ndarray, score: np.ndarray) -> None:
                member_ = members[member]
                for place in range(sizes[member_].max()):
                    has = place < sizes[member_]
                    pair = starts[member_[has]] + place
                    score_, candidate_ = score[has], candidate[has]
                    inside = (score_ >= np.maximum(lowest[pair], best.needed[pair])) & (100 * score_ <= high * scores[pair])
                    if inside.any():
                        best.add(pair[inside], candidate_[inside], score_[inside])
                least[:] = still_needed(members)

            walk(vectors[members], others, least, found, (labels[members], other_labels))
        pair, candidate, score = best.rows
        anchor = np.repeat(np.arange(len(sizes)), sizes)[pair]
        return pa.table({
            "anchor_id": anchors["vec_id"].to_numpy()[anchor],
            "place": (pair - starts[anchor]).astype(np.int32),
            "other_id": other_ids[candidate],
            "score": score,
        })

    return search


def _in_clusters(spark: SparkSession, anchors: DataFrame, scale: int) -> DataFrame:
    """The anchors with the number of the cluster that each is nearest to."""
    centres = {}
    for size, number in anchors.groupBy("size").count().collect():  # one row a dimension
        sample = anchors.where(F.col("size") == size).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS)
        units = _units(whole_numbers(sample.select("embedding").toArrow()["embedding"], scale))
        centres[size] = fit_cells(units, min(-(-number // CLUSTER_ROWS), -(-len(units) // 8)))

    def nearest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, cluster = part.column("size").to_numpy(), np.zeros(part.num_rows, dtype=np.int32)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                units = _units(whole_numbers(part.column("embedding").take(pa.array(own)), scale))
                cluster[own] = (units @ centres[int(size)].T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cluster)], [*part.schema.names, "cluster"])

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema) + ", cluster int"
    return settled(spark, anchors.mapInArrow(nearest, kind))


def hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = SCALE,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Anchors are the rows of (vec_id, embedding, label) for which `is_anchor`, a condition on vec_id,
    holds. A score is the inner product of two vectors whose components are scaled and rounded down.
    An anchor's positives are its best `positives` other rows of the same label. For each, the result
    holds the best `negatives` rows of other labels whose score lies within `band`, in percent of the
    positive's score. Ties go to the smaller vec_id; there may be fewer rows than asked for.

    Rows without vec_id or label, or with a vector that is null, empty or has a null, non-finite or
    huge component, take no part. Rows with the same vec_id count once, as the least by label and
    vector. Vectors of different sizes never meet.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & usable_vector(scale=scale)
    one = vectors.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    rows = settled(spark, one.withColumn("size", F.size("embedding")))
    anchors = _in_clusters(spark, rows.where(is_anchor), scale)

    shares = anchors.count() // ANCHOR_ROWS + 1
    blocks = max(rows.count() // CANDIDATE_ROWS + 1, spark.sparkContext.defaultParallelism)
    share, block = F.pmod(F.xxhash64("vec_id"), F.lit(shares)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every_share, every_block = [F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")) for n in (shares, blocks)]
    keys = ["size", "share", "block"]
    candidates = rows.withColumn("block", block).withColumn("share", every_share).groupBy(keys)

    def searched(members: DataFrame, search, kind: str) -> DataFrame:
        names = [column.split()[0] for column in kind.split(", ")]

        def met(some: pa.Table, others: pa.Table) -> pa.Table:
            if some.num_rows and others.num_rows:
                return search(some, others)
            types = {"place": pa.int32(), "score": pa.int64()}
            return pa.table({name: pa.array([], types.get(name, some.schema.field("vec_id").type)) for name in names})

        dealt = members.withColumn("share", share).withColumn("block", every_block).groupBy(keys)
        return dealt.cogroup(candidates).applyInArrow(met, kind)

    id_type = rows.schema["vec_id"].dataType.simpleString()
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    found = searched(anchors, _positives(positives, scale), f"anchor_id {id_type}, other_id {id_type}, score long")
    found = settled(spark, found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives))

    ordered = F.sort_array(F.collect_list(F.struct("rank", "other_id", "score")))
    own = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(ordered.alias("found"))
    own = own.select("vec_id", F.col("found.score").alias("scores"))
    near = searched(anchors.join(own, "vec_id"), _negatives(negatives, band, scale),
                    f"anchor_id {id_type}, place int, other_id {id_type}, score long")
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    named = found.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
