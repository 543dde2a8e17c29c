"""k-means in whole numbers, with most distances ruled out by a few rotated coordinates.

A rotation that puts the directions of largest spread first is fitted on a sample. Every vector is
stored with its first rotated coordinates and the length of the rest. For a vector and a centroid, the
squared distance of the first coordinates plus the squared difference of the two lengths is never more
than their squared distance. So only centroids whose bound is within the distance to the likeliest one
are compared in full, in integers.

Results don't depend on the rotation, the number of tasks or the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfit.llm.stages import settled
from tripfit.llm.whole_vectors import SCALE, usable_vector, whole_numbers
from tripfit.sources.tables import load

#: The rotation is fitted on so many vectors at most, drawn by hash.
SAMPLE_ROWS = 20_000
LEADING = 24
_BLOCK = 4096
_ROUNDING = 1e-5


def fitted_rotation(sample: np.ndarray) -> np.ndarray:
    """Orthogonal directions as columns, those of largest spread first."""
    spread = sample - sample.mean(axis=0)
    return np.linalg.eigh(spread.T @ spread)[1][:, ::-1]


def rotated(vectors: np.ndarray, rotation: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """The first coordinates of each vector after the rotation, and the length of the rest."""
    turned = vectors @ rotation
    return turned[:, :leading], np.sqrt((turned[:, leading:] ** 2).sum(axis=1))


def distance_bounds(lead: np.ndarray, rest: np.ndarray, centre_lead: np.ndarray, centre_rest: np.ndarray) -> np.ndarray:
    """For each vector and centroid, a number that their squared distance is never below."""
    size, centre_size = (lead**2).sum(axis=1) + rest**2, (centre_lead**2).sum(axis=1) + centre_rest**2
    twice = 2 * (lead @ centre_lead.T + np.outer(rest, centre_rest))
    return size[:, None] + centre_size - twice - _ROUNDING * (1 + size[:, None] + centre_size)


def nearest_centroids(vectors: np.ndarray, bounds: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of several, and its squared distance."""
    rows, likely = np.arange(len(vectors)), bounds.argmin(axis=1)
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances[rows, likely] = ((vectors - centroids[likely]) ** 2).sum(axis=1)
    open_ = bounds <= distances[rows, likely][:, None]
    open_[rows, likely] = False
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero(open_[:, number])
        distances[left, number] = ((vectors[left] - centroid) ** 2).sum(axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[rows, nearest]


def _assigned(parts: Iterator[pa.RecordBatch], centroids: np.ndarray, rotation: np.ndarray, leading: int):
    """(rows, whole numbers, nearest centroid, squared distance) of each block of prepared rows."""
    centre_lead, centre_rest = rotated(centroids.astype(np.float64), rotation, leading)
    for whole in parts:
        for part in (whole.slice(i, _BLOCK) for i in range(0, whole.num_rows, _BLOCK)):
            vectors = whole_numbers(part.column("vector"), 1)
            lead = part.column("lead").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
            bounds = distance_bounds(lead, part.column("rest").to_numpy(), centre_lead, centre_rest)
            yield part, vectors, *nearest_centroids(vectors, bounds, centroids)


def _summed(rows: DataFrame, centroids: np.ndarray, rotation: np.ndarray, leading: int) -> dict[int, tuple[int, list[int]]]:
    """For each centroid that is nearest to some vector, their number and sums by component.

    A task sends one row for each centroid; Spark adds them up by centroid and component.
    """

    def partial(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, vectors, nearest, _ in _assigned(parts, centroids, rotation, leading):
            for number in np.unique(nearest):
                own = vectors[nearest == number]
                sums[number] += own.sum(axis=0)
                counts[number] += len(own)
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array([[int(counts[i]), *sums[i].tolist()] for i in used], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "sums"])

    parts = rows.mapInArrow(partial, "cluster long, sums array<long>")
    places = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    totals = places.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("totals"))
    found = {row.cluster: [x.total for x in row.totals] for row in totals.collect()}  # one row a centroid
    return {cluster: (x[0], x[1:]) for cluster, x in found.items()}


def cluster_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    size: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 2,
    scale: int = SCALE,
    leading: int = LEADING,
) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every usable vector.

    Components are scaled and rounded down to whole numbers. The first centroids are the `clusters`
    vectors with the least sha256 of "seed:vec_id" (fewer if there are fewer). Each round gives every
    vector to its nearest centroid, the first of several, and moves each centroid that has vectors to
    their mean, rounded down. A last assignment gives the result; distances are squared.

    Vectors of another size, or with a null, non-finite or huge component, are left out. Repeated
    rows count each time; rows without vec_id count too, but come last among first centroids.
    """
    kept = vectors.select("vec_id", "embedding").where((F.size("embedding") == size) & usable_vector(scale=scale))
    sample = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"]
    if not len(sample):
        return vectors.select("vec_id").limit(0).selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256"
        )
    rotation = fitted_rotation(whole_numbers(sample, scale).astype(np.float64))

    def prepared(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for part in (whole.slice(i, _BLOCK) for i in range(0, whole.num_rows, _BLOCK)):
                numbers = whole_numbers(part.column("embedding"), scale)
                lead, rest = rotated(numbers.astype(np.float64), rotation, leading)
                lists = [_lists(numbers.astype(np.int32)), _lists(lead.astype(np.float32)), pa.array(rest)]
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), *lists], ["vec_id", "vector", "lead", "rest"])

    id_type = vectors.schema["vec_id"].dataType
    kind = f"vec_id {id_type.simpleString()}, vector array<int>, lead array<float>, rest double"
    rows = settled(spark, kept.mapInArrow(prepared, kind))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()["vector"]
    centroids = whole_numbers(first, 1)
    for _ in range(rounds):
        moved = centroids.copy()
        for cluster, (count, sums) in _summed(rows, centroids, rotation, leading).items():
            moved[cluster] = [total // count for total in sums]
        centroids = moved

    def last(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, nearest, distance in _assigned(parts, centroids, rotation, leading):
            columns = [part.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    kinds = [T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
    found = settled(spark, rows.mapInArrow(last, T.StructType([T.StructField("vec_id", id_type), *kinds])))
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    total = sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    figures = [(cluster, own, total, digests[cluster]) for cluster, own in inertia.items()]
    figures = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", *figures.columns[1:])


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.ravel()))


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vectors of the table `embeddings` in 40 clusters."""
    return cluster_vectors(spark, load(spark, base_dir, "embeddings"))
