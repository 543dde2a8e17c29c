"""Choosing trip attributes: every subset of the candidates, from the sums of a single pass.

The least-squares fit and the error of any subset on any fold follow from one matrix of products of all
candidates, so 31 subsets on ten folds cost no more than one.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.operators import descent as D
from tripfit.operators import examples as X
from tripfit.sources import tables

# The columns that each candidate attribute adds to a model.
ATTRIBUTES = {
    "lat_dist": ("lat_dist",),
    "long_dist": ("long_dist",),
    "haversine_km": ("haversine_km",),
    "passengers": ("passengers",),
    "hour": ("hour_sin", "hour_cos"),
}
# A fit is unique if no direction of the scaled columns has less than this share of their spread.
LEAST_SPREAD = 1e-11


def log_duration_examples(trips: DataFrame) -> DataFrame:
    """row_id, label ln(1 + duration) and the columns of all candidate attributes.

    Trips with a null or negative duration or passenger count are left out, as are unusable ones.
    """
    turn = F.hour("pickup_datetime") * F.lit(2 * math.pi / 24)
    logs = {"lat_dist": feat.lat_dist(), "long_dist": feat.long_dist(), "haversine_km": feat.haversine_km(),
            "passengers": F.col("passenger_count")}
    return trips.where(feat.usable_trip() & (F.col("trip_duration") >= 0) & (F.col("passenger_count") >= 0)).select(
        "row_id", F.log1p("trip_duration").alias("label"), *[F.log1p(c).alias(name) for name, c in logs.items()],
        F.sin(turn).alias("hour_sin"), F.cos(turn).alias("hour_cos"))


def _solved(sums: np.ndarray, columns: list[int], d: int) -> tuple[list[float], float] | None:
    """Weights for all d columns, zero outside ``columns``, and intercept; None if the fit isn't unique."""
    G, c, _, _ = D._unpack(sums, d)
    own = [*columns, d]
    G, c = G[np.ix_(own, own)], c[own]
    scale = np.sqrt(np.diag(G))
    if not scale.all():
        return None
    G = G / np.outer(scale, scale)
    if np.linalg.eigvalsh(G)[0] < LEAST_SPREAD * len(own):
        return None
    v = np.zeros(d + 1)
    v[own] = np.linalg.solve(G, c / scale) / scale
    return v[:-1].tolist(), float(v[-1])


def search_attributes(spark: SparkSession, examples: DataFrame, k: int = X.DEFAULT_FOLDS) -> DataFrame:
    """Cross-validated and holdout rmse of the least-squares model on every subset of the candidates."""
    columns = [c for group in ATTRIBUTES.values() for c in group]
    d = len(columns)
    parts = X.split_examples(examples, k=k).withColumn("part", F.coalesce("fold", F.lit(k)))
    sums = D.gradient_sums(parts, columns, [1.0], iterations=1, group_col="part", groups=range(k + 1)).values[0, 1]
    empty = [f"fold {i}" if i < k else "holdout" for i, n in enumerate(D._unpack(sums, d)[2]) if not n]
    if empty:
        raise ValueError(f"empty cross-validation part(s): {', '.join(empty)}")

    def rmse(train: list[int], test: int, own: list[int]) -> float | None:
        model = _solved(sums[train].sum(axis=0), own, d)
        return None if model is None else math.sqrt(max(D.quadratic_mse(sums[test], *model, d), 0.0))

    rows = []
    for size in range(1, len(ATTRIBUTES) + 1):
        for names in combinations(ATTRIBUTES, size):
            own = [columns.index(c) for name in names for c in ATTRIBUTES[name]]
            folds = [rmse([j for j in range(k) if j != i], i, own) for i in range(k)]
            cv = None if None in folds else sum(folds) / k
            rows.append((",".join(names), cv, rmse(list(range(k)), k, own), size))
    found = [r for r in rows if r[1] is not None]
    best = min(found, key=lambda r: (r[1], r[3], r[0]))[0] if found else None
    return spark.createDataFrame([(*r[:3], r[0] == best) for r in rows],
                                 "attributes string, cv_rmse double, holdout_rmse double, best boolean")


def attribute_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which attributes to train a model of log duration on, over all subsets of five candidates."""
    return search_attributes(spark, log_duration_examples(tables.load(spark, base_dir, tables.TRIPS)))
