import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripfit.llm.centroid_clustering import cluster_vectors, distance_bounds, fitted_rotation, rotated
from tripfit.llm.hard_negatives import hard_negatives, walk

VECTORS = "vec_id long, embedding array<float>, label int"


def _plain_clusters(rows, clusters, rounds, seed):
    kept = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in rows]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[:clusters]]

    def assigned():
        found = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((i, distances.index(min(distances)), min(distances)))
        return found

    for _ in range(rounds):
        cells = [cluster for _, cluster, _ in assigned()]
        for c in set(cells):
            own = [v for (_, v), cell in zip(kept, cells) if cell == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return assigned(), [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(400, 6)) * [3, 2, 1, 1, 0.1, 0.1] + rng.integers(0, 3, size=(400, 1))
    points[100:180] = points[7]  # a group of equal vectors
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [3e38] * 6), (905, [])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], VECTORS).repartition(5)
    got = cluster_vectors(spark, table, size=6, clusters=7, rounds=4, leading=2).collect()
    found, digests = _plain_clusters(rows, 7, 4, 2)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == found
    assert all(r.centroid_sha256 == digests[r.cluster] for r in got)
    assert {r.inertia for r in got} == {sum(d for _, _, d in found)}
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in found if c == r.cluster)


def test_fewer_vectors_than_clusters_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], 0), (1, [0.5, 0.5], 0), (None, [9.0, 9.0], 0)], VECTORS)
    got = cluster_vectors(spark, table, size=2, clusters=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    none = cluster_vectors(spark, table.where("vec_id > 5"), size=2)
    assert none.count() == 0
    assert none.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


@pytest.mark.parametrize("leading", [1, 3, 8])
def test_bounds_are_never_above_the_distance(leading):
    rng = np.random.default_rng(leading)
    vectors = np.floor(rng.normal(size=(500, 8)) * rng.choice([1, 1000, 1e6], size=(500, 1)))
    centroids = vectors[rng.permutation(500)[:20]] + rng.integers(0, 2, size=(20, 8))
    rotation = fitted_rotation(vectors)
    bounds = distance_bounds(*rotated(vectors, rotation, leading), *rotated(centroids, rotation, leading))
    assert (bounds <= ((vectors[:, None] - centroids) ** 2).sum(axis=2)).all()


def _plain_negatives(rows, every, positives, negatives, band):
    kept = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label in rows]
    out = []
    for anchor, own, v in kept:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, label) for i, label, w in kept if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == own][:positives]:
            near = [(-s, i) for s, i, label in scored if label != own and -band[0] * score <= -100 * s <= -band[1] * score]
            out += [(anchor, positive, k + 1, i, -score, s) for k, (s, i) in enumerate(near[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("length", [1.0, 300.0, 90_000.0])
def test_hard_negatives_equal_a_plain_version(spark, length):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(900, 6)) + 2 * rng.normal(size=(9, 6))[rng.integers(0, 9, 900)]
    points[300:500] = points[3]  # equal vectors under several labels
    points[500:530] = 0
    points *= length / np.sqrt(6)
    labels = rng.integers(0, 3, 900)
    rows = [(i, [float(x) for x in p], int(label)) for i, (p, label) in enumerate(zip(points, labels))]
    odd = [(None, [1.0] * 6, 1), (2000, None, 1), (2010, [1.0] * 6, None), (2020, [1.0] * 5 + [None], 1), (2030, [float("inf")] * 6, 1), (2040, [], 1)]
    table = spark.createDataFrame(rows + rows[:50] + odd, VECTORS)
    got = hard_negatives(spark, table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _plain_negatives(rows, 10, 5, 3, (50, 95))


def test_walk_ends_early_and_misses_nothing():
    rng = np.random.default_rng(9)
    candidates = np.floor(256 * rng.normal(size=(20_000, 16))).astype(np.int64)
    members = candidates[0] + np.floor(8 * rng.normal(size=(30, 16))).astype(np.int64)
    exact = members @ candidates.T
    least = np.sort(exact, axis=1)[:, -10]
    seen = []
    taken = walk(members, candidates, least, lambda a, b, s: seen.extend(zip(a.tolist(), b.tolist(), s.tolist())))
    assert sorted(seen) == [(a, b, exact[a, b]) for a, b in np.argwhere(exact >= least[:, None]).tolist()]
    assert taken < exact.size / 2


def test_no_anchors_give_no_negatives(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], 0), (3, [0.5, 0.5], 1)], VECTORS)
    got = hard_negatives(spark, table, F.col("vec_id") % 2 == 0)
    assert got.count() == 0
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
