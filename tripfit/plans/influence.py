"""How far each training trip alone pulls the least-squares model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.operators import descent as D
from tripfit.operators import examples as X
from tripfit.sources import tables

# A row whose leverage is within this of 1 is the only one in some direction: without it there is no
# unique fit.
ALONE = 1e-9


def row_influence(train: DataFrame, features: tuple[str, ...] = X.DISTANCE_FEATURES) -> DataFrame:
    """row_id, residual and influence of every example.

    Influence is the sum over all rows of the squared change in prediction if this row is left out of the
    fit, per parameter and residual variance (Cook's distance).  The change follows from the row's
    residual and leverage, so no model is fitted again.  It is null where the fit without the row isn't
    unique, and everywhere if the residuals are all 0 or as few as the parameters.
    """
    d = len(features)
    # Centred and scaled features keep the small system well conditioned; the model is the same.
    first = train.agg(*[F.avg(c).alias(c) for c in features], *[F.stddev_pop(c).alias(f"{c}_spread") for c in features]).first()
    if not all(first[f"{c}_spread"] for c in features):
        raise ValueError("the least-squares fit is not unique")
    scaled = train.select("row_id", "label", *[((F.col(c) - first[c]) / first[f"{c}_spread"]).alias(c) for c in features])
    sums = D.gradient_sums(scaled, features, [1.0], iterations=1, group_col=None, groups=[0]).total_sums()[1]
    G, c, n, _ = D._unpack(sums, d)
    if np.linalg.eigvalsh(G)[0] < 1e-10 * n:
        raise ValueError("the least-squares fit is not unique")
    v, inverse = np.linalg.solve(G, c), np.linalg.inv(G)

    z = [F.col(name) for name in features] + [F.lit(1.0)]

    def total(terms: list[Column]) -> Column:
        return sum(terms[1:], terms[0])

    residual = F.col("label") - total([F.lit(float(w)) * x for w, x in zip(v, z)])
    leverage = total([F.lit(float(inverse[i, j])) * z[i] * z[j] for i in range(d + 1) for j in range(d + 1)])
    rows = scaled.select("row_id", "label", residual.alias("residual"), leverage.alias("leverage"))
    squares = rows.agg(F.sum(F.col("residual") ** 2), F.sum(F.col("label") ** 2)).first()
    left = n - d - 1
    # Rounding leaves tiny residuals where all are 0.
    variance = squares[0] / left if left > 0 and squares[0] > 1e-24 * squares[1] else None
    rest = 1 - F.col("leverage")
    influence = F.col("residual") ** 2 * F.col("leverage") / (F.lit(variance).cast("double") * (d + 1) * rest * rest)
    return rows.select("row_id", "residual", F.when(rest > ALONE, influence).alias("influence"))


def influential_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The influence of every training trip on the model of trip duration by distance."""
    return row_influence(X.with_split(X.trip_examples(tables.load(spark, base_dir, tables.TRIPS))).where("is_train"))
