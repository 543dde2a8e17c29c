"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products within each cell.

The home of a vector is its nearest cell. Every vector also visits each earlier cell that can be the home
of a vector similar to it, so that a similar pair meets once, in the earlier of its two homes. In a cell,
its residents are compared with each other and with the visitors. Equal vectors are compared once, with
their number as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfit.llm.components import connected_components, local_components
from tripfit.llm.stages import settled
from tripfit.sources.tables import load

#: The cells are fitted on so many vectors at most, drawn by hash; all vectors are then assigned.
SAMPLE_ROWS = 20_000
CELL_ROWS = 8192
#: Vectors of two such blocks are compared in one task, some at a time.
_BLOCK = 4096
_AT_ONCE = 512
_ROUNDING = 1e-6


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, scaled to length 1 without overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 15, seed: int = 11) -> np.ndarray:
    """Centres, of length 1, that spherical k-means finds for vectors of length 1."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.permutation(len(sample))[:cells]]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def reached_cells(unit: np.ndarray, centres: np.ndarray, gaps: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home, and for each cell up to it whether it can be the home of a similar vector.

    The border between two homes is the plane halfway between their centres, `gaps` apart. A vector
    at most an angle t away lies beyond it only if this one is within sin(t) of the plane.
    """
    near = unit @ centres.T
    homes = near.argmax(axis=1)
    reach = np.sqrt(1 - min(least_cosine, 1.0) ** 2) if least_cosine > 0 else np.inf
    beyond = near[np.arange(len(unit)), homes][:, None] - near
    reached = beyond <= (gaps[homes] + _ROUNDING) * reach + _ROUNDING
    reached &= np.arange(len(centres)) <= homes[:, None]
    return homes, reached


def _assigned(rows: DataFrame, centres: dict[int, np.ndarray], least_cosine: float) -> DataFrame:
    """The rows with their home and the cells that they join."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gaps = {size: np.sqrt(np.maximum(2 - 2 * (x @ x.T), 0)) for size, x in centres.items()}
        for whole in (part.slice(i, _AT_ONCE) for part in parts for i in range(0, part.num_rows, _AT_ONCE)):
            for size in np.unique(whole.column(2)):
                part = whole.filter(pa.array(whole.column(2).to_numpy() == size))
                homes, reached = reached_cells(directions(_matrix(part.column(3))), centres[int(size)], gaps[int(size)], least_cosine)
                offsets = np.concatenate(([0], np.cumsum(reached.sum(axis=1)))).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.nonzero(reached)[1].astype(np.int32)))
                columns = [*part.columns, pa.array(homes.astype(np.int32)), found]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "home", "cells"])

    added = [T.StructField("home", T.IntegerType()), T.StructField("cells", T.ArrayType(T.IntegerType()))]
    return rows.mapInArrow(batches, T.StructType([*rows.schema.fields, *added]))


def close_pairs(left: np.ndarray, right: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a left and a right vector, of length 1, whose cosine is at least that.

    Single precision rules out most pairs; the others are decided in double precision.
    """
    narrow, found = right.astype(np.float32).T, [np.empty((2, 0), dtype=np.int64)]
    for first in range(0, len(left), _AT_ONCE):
        some = left[first : first + _AT_ONCE]
        a, b = np.nonzero(some.astype(np.float32) @ narrow >= least_cosine - 1e-5)
        for i in range(0, len(a), 1 << 16):
            x, y = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
            sure = np.einsum("ij,ij->i", some[x], right[y]) >= least_cosine
            found.append(np.stack((x[sure] + first, y[sure])))
    return tuple(np.concatenate(found, axis=1))


def _compared(least_cosine: float):
    def compare(group: pa.Table) -> pa.Table:
        unit, ids, copies = directions(_matrix(group["embedding"])), group["vec_id"].to_numpy(), group["copies"].to_numpy()
        resident = group["home"].to_numpy() == group["cell"][0].as_py()
        block, i, j = group["block"].to_numpy(), group["i"][0].as_py(), group["j"][0].as_py()
        pairs = []
        for own, other in {(i, j), (j, i)}:
            left, right = np.flatnonzero(resident & (block == own)), np.flatnonzero(block == other)
            if i != j and own == j:  # residents of both blocks have met
                right = right[~resident[right]]
            a, b = close_pairs(unit[left], unit[right], least_cosine)
            a, b = left[a], right[b]
            once = ~resident[b] | (a < b) | (i != j)
            pairs.append(np.stack((a[once], b[once])))
        a, b = np.concatenate(pairs, axis=1)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        least = local_components(len(ids), a, b)
        rows = np.flatnonzero(links > 0)
        return pa.table({"vec_id": ids[rows], "other": ids[least[rows]], "links": links[rows].astype(np.int64)})

    return compare


def near_vectors(spark: SparkSession, vectors: DataFrame, least_cosine: float = 0.93, cell_rows: int = CELL_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label).

    Vectors link if they have the same label and dimension and a cosine of `least_cosine` or more.
    n_links counts a row's direct links, component_id is the smallest vec_id that links lead to, and
    that row is kept. Rows without a label, or whose vector is null, empty, zero or holds a null or
    non-finite component, are kept on their own. Repeated rows link with each other. All links are
    found, and none below the limit.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = settled(spark, distinct.select("vec_id", "label", F.size("embedding").alias("size"), "embedding", "copies"))

    centres = {}
    for size, number in distinct.groupBy("size").count().collect():  # one row a dimension
        own = distinct.where(F.col("size") == size)
        sample = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"]
        cells = min(-(-number // cell_rows), -(-len(sample) // 8))
        centres[size] = fit_cells(directions(_matrix(sample)), cells)
    assigned = _assigned(distinct, centres, least_cosine).withColumn("cell", F.explode("cells")).drop("cells")
    assigned = settled(spark, assigned)

    keys = ["label", "size", "cell"]
    blocks = assigned.groupBy(keys).agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    blocked = assigned.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = blocked.withColumn("other", other).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    kind = distinct.schema["vec_id"].dataType.simpleString()
    compared = paired.groupBy(*keys, "i", "j").applyInArrow(_compared(least_cosine), f"vec_id {kind}, other {kind}, links long")
    compared = settled(spark, compared)

    groups = connected_components(spark, compared.select("vec_id", "other")).toDF("vec_id", "component")
    counts = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = distinct.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    linked = rows.where("usable").join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors of the table `embeddings`."""
    return near_vectors(spark, load(spark, base_dir, "embeddings"))
