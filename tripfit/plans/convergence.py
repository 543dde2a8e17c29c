"""The training loss of every configuration of a grid after each descent step.

The gradient sums are fetched once; the descents themselves run in Spark tasks with the configurations
as rows, so a grid may have any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.operators import descent as D
from tripfit.operators import examples as X
from tripfit.operators.grids import invalid_reason
from tripfit.sources import tables

FEATURES = X.DISTANCE_FEATURES
# Configurations that descend side by side in one task.
AT_ONCE = 512


def trace_grid(train: DataFrame, grid: DataFrame) -> DataFrame:
    """config_no, t, train_mse and converged for every valid row of ``grid`` and step it takes.

    train_mse is over all rows of ``train``, without penalty; converged tells whether the configuration
    met the stopping rule at any step.
    """
    valid = grid.where(invalid_reason().isNull()).select(
        F.col("config_no").cast("int").alias("config_no"), "step", "batch_fraction", "reg_type", "reg_param")
    fractions = {r[0] for r in valid.select("batch_fraction").distinct().collect()}
    rows = D.with_batch_hashes(train) if any(f < 1 for f in fractions) else train
    sums = D.gradient_sums(rows, FEATURES, sorted(fractions | {1.0}), group_col=None, groups=[0])
    by_fraction = {f: sums.total_sums(f) for f in sums.fractions}
    G, c, n, yy = D._unpack(by_fraction[1.0][1], len(FEATURES))

    def traced(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for part in (whole.slice(i, AT_ONCE) for i in range(0, whole.num_rows, AT_ONCE)):
                config_no, step, fraction, reg_type, reg_param = (x.to_pylist() for x in part.columns)
                batches = np.stack([by_fraction[f] for f in fraction])
                _, _, history, done = D.descend(batches, np.array(step), reg_type, np.array(reg_param), len(FEATURES),
                                                trace=True)
                for t, active, v in history:
                    with np.errstate(all="ignore"):
                        mse = (yy - 2.0 * v @ c + np.einsum("mi,ij,mj->m", v, G, v)) / n
                    columns = [np.array(config_no, np.int32), np.full(len(v), t, np.int32), mse, done]
                    yield pa.RecordBatch.from_arrays([pa.array(x[active]) for x in columns],
                                                     ["config_no", "t", "train_mse", "converged"])

    return valid.mapInArrow(traced, "config_no int, t int, train_mse double, converged boolean")


def grid_convergence(spark: SparkSession, base_dir: str, grid: str = "default") -> DataFrame:
    """Which configurations of a grid converge on the training trips within the step budget."""
    train = X.with_split(X.trip_examples(tables.load(spark, base_dir, tables.TRIPS))).where("is_train")
    return trace_grid(train, tables.load(spark, base_dir, tables.GRIDS).where(F.col("grid_name") == grid))
