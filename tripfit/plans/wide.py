"""Linear regression by mini-batch descent on wide feature vectors, such as embeddings.

The sums that a batch's gradient needs are one matrix: with z = (x, 1, y), the sum of z z' over its rows.
Tasks add up whole matrices, one for each descent step, and Spark merges them as vectors.  A pass covers
as many steps as fit the memory limit: all of them for 64 features, fewer for wider vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.functions.features import is_finite
from tripfit.functions.hashing import BATCH_MODULUS, batch_threshold
from tripfit.operators import descent as D
from tripfit.operators import examples as X
from tripfit.operators import scoring as S
from tripfit.sources import tables

# Values of all matrices that a task adds up in one pass, at most (8 bytes each).
PASS_VALUES = 8 << 20


def batch_matrices(rows: DataFrame, width: int, batch_fraction: float, first: int, last: int) -> dict[int, np.ndarray]:
    """For each step from ``first`` to ``last``, the sum of z z' over its batch; steps without rows are missing.

    ``rows`` has ``x``, ``label`` and the hashes of :func:`descent.with_batch_hashes`.  A full batch is
    the same at every step and comes as step ``first`` only.
    """
    size, limit = width + 2, batch_threshold(batch_fraction)
    upper = np.triu_indices(size)
    steps = range(first, last + 1) if batch_fraction < 1 else [first]

    def partial(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, used = {t: np.zeros((size, size)) for t in steps}, set()
        for part in parts:
            z = np.ones((part.num_rows, size))
            z[:, :width] = part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            z[:, -1] = part.column("label").to_numpy()
            h1, h2 = part.column("h1").to_numpy(), part.column("h2").to_numpy()
            for t in steps:
                batch = z if batch_fraction >= 1 else z[(h1 + t * h2) % BATCH_MODULUS < limit]
                if len(batch):
                    sums[t] += batch.T @ batch
                    used.add(t)
        for t in sorted(used):
            yield pa.RecordBatch.from_arrays([pa.array([t], pa.int32()), pa.array([sums[t][upper]])], ["t", "sums"])

    summed = rows.select("x", "label", "h1", "h2").mapInArrow(partial, "t int, sums array<double>")
    totals = summed.groupBy("t").agg(Summarizer.sum(array_to_vector("sums")).alias("total"))
    out = {}
    for r in totals.collect():
        matrix = np.zeros((size, size))
        matrix[upper] = r["total"].toArray()
        out[r["t"]] = matrix + np.triu(matrix, 1).T
    return out


def fit_vectors(rows: DataFrame, width: int, step: float, batch_fraction: float, reg_type: str | None,
                reg_param: float, iterations: int = D.DEFAULT_ITERATIONS, pass_values: int = PASS_VALUES) -> D.Fit:
    """The model that the trainer of :mod:`tripfit.operators.descent` gives on rows of (row_id, x, label)."""
    hashed = D.with_batch_hashes(rows)
    model = D.Descent(np.array([step]), [reg_type], np.array([reg_param]), width, iterations)
    at_once = max(pass_values // (width + 2) ** 2, 1) if batch_fraction < 1 else iterations
    for first in range(1, iterations + 1, at_once):
        last = min(first + at_once - 1, iterations)
        sums = batch_matrices(hashed, width, batch_fraction, first, last)
        for t in range(first, last + 1):
            m = sums.get(t if batch_fraction < 1 else first)
            if m is not None:
                model.take(t, m[None, :-1, :-1], m[None, :-1, -1], m[None, -2, -2])
        if model.done.all():
            break
    return D.Fit(model.v[0, :-1].tolist(), float(model.v[0, -1]), int(model.iterations[0]))


def wide_fit(spark: SparkSession, base_dir: str, width: int = 64, step: float = 0.11, batch_fraction: float = 0.1,
             reg_type: str | None = "l1", reg_param: float = 0.001) -> DataFrame:
    """Fit the label of `embeddings` on vectors of ``width`` values and score the holdout rows.

    Rows without a label, and vectors of another width or with a null or non-finite value, are left out.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(is_finite(x), F.lit(False)))
    rows = tables.load(spark, base_dir, "embeddings").where(
        F.col("label").isNotNull() & (F.size("embedding") == width) & whole)
    rows = rows.select(F.col("vec_id").alias("row_id"), F.col("embedding").cast("array<double>").alias("x"),
                       F.col("label").cast("double").alias("label"))
    split = X.with_split(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["is_train"]: r["count"] for r in split.groupBy("is_train").count().collect()}
        if not counts.get(True) or not counts.get(False):
            raise ValueError("wide_fit needs training and holdout rows")
        fit = fit_vectors(split.where("is_train"), width, step, batch_fraction, reg_type, reg_param)
        weights = F.array(*[F.lit(w) for w in fit.weights])
        terms = F.zip_with("x", weights, lambda x, w: x * w)
        prediction = F.aggregate(terms, F.lit(fit.intercept), lambda total, term: total + term)
        scored = split.where("NOT is_train").select("label", prediction.alias("prediction"))
        m = scored.agg(*S.error_metrics()).first()
    finally:
        split.unpersist()
    return spark.createDataFrame(
        [(fit.weights, fit.intercept, fit.iterations, counts[True], counts[False], m["rmse"], m["mae"])],
        "weights array<double>, intercept double, iterations int, n_train long, n_holdout long, rmse double, mae double")
