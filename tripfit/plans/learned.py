"""A learned trip-duration predictor: least squares on the log scale over attributes known at pickup.

The linear models of the grid search use two unscaled distance features and barely beat a constant.
Durations spread multiplicatively, so this job fits ``log1p(duration)`` on the logarithm of the distance,
the time of day and week, the direction and the rest of what is known at pickup.  On that scale a few
trips that ran for a day don't dominate the fit.

One aggregation over the training rows gives the exact solution, whatever their number.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.functions.hashing import DEFAULT_SEED
from tripfit.operators import descent as D
from tripfit.operators import examples as X
from tripfit.sources import tables

def pickup_features() -> dict[str, Column]:
    """Named feature expressions over a trip row, using only what is known at pickup.

    All are finite for a trip with finite coordinates; a missing attribute counts as the usual value.
    """
    pickup = F.col("pickup_datetime")
    turn = (F.hour(pickup) * 60 + F.minute(pickup)) * F.lit(2 * math.pi / 1440)
    weekend = F.dayofweek(pickup).isin(1, 7).cast("double")
    distance = F.log1p(feat.haversine_km())
    return {
        "distance": distance,
        "distance_squared": distance * distance,
        "distance_cubed": distance * distance * distance,
        "north_share": feat.lat_dist() / (feat.manhattan_dist() + F.lit(1e-6)),
        "day_sin": F.sin(turn), "day_cos": F.cos(turn),
        "half_day_sin": F.sin(turn * 2), "half_day_cos": F.cos(turn * 2),
        "weekend": weekend, "weekend_sin": weekend * F.sin(turn), "weekend_cos": weekend * F.cos(turn),
        "vendor_two": F.coalesce((F.col("vendor_id") == 2).cast("double"), F.lit(0.5)),
        "held": F.coalesce((F.col("store_and_fwd_flag") == "Y").cast("double"), F.lit(0.0)),
    }


def learning_examples(trips: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Usable trips with row_id, is_train, log label, raw label and the pickup features."""
    named = pickup_features()
    duration = F.col("trip_duration").cast("double")
    return trips.where(feat.usable_trip()).select(
        "row_id",
        X.is_train_column(seed=seed).alias("is_train"),
        duration.alias("trip_duration"),
        F.log1p(F.greatest(duration, F.lit(0.0))).alias("log_label"),
        *[expr.alias(name) for name, expr in named.items()],
    )


def fit_duration_model(train: DataFrame, feature_names: list[str]) -> np.ndarray:
    """Weights and intercept, last, of the least-squares fit of ``log_label``.

    Where several fits are equally good, as with an attribute that never changes, the smallest is taken.
    """
    rows = train.select(F.col("log_label").alias("label"), *feature_names)
    sums = D.gradient_sums(rows, feature_names, [1.0], iterations=1, group_col=None, groups=[0]).total_sums()[1]
    G, c, n, _ = D._unpack(sums, len(feature_names))
    if not n:
        raise ValueError("no training trips")
    scale = np.sqrt(np.maximum(np.diag(G), 1e-300))
    return np.linalg.lstsq(G / np.outer(scale, scale), c / scale, rcond=1e-12)[0] / scale


def predict_durations(model: np.ndarray, feature_names: list[str], rows: DataFrame) -> DataFrame:
    """row_id and predicted duration in seconds (back from the log scale)."""
    total = sum((F.lit(float(w)) * F.col(c) for w, c in zip(model, feature_names)), F.lit(float(model[-1])))
    # No trip is expected to take longer than a month, however far its coordinates are apart.
    return rows.select("row_id", F.expm1(F.least(F.greatest(total, F.lit(0.0)), F.lit(math.log(30 * 86400)))).alias("prediction"))


def learned_duration_model(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predicted duration for every usable holdout trip, from a model of the training split."""
    ex = learning_examples(tables.load(spark, base_dir, tables.TRIPS), seed)
    names = list(pickup_features())
    return predict_durations(fit_duration_model(ex.where("is_train"), names), names, ex.where("NOT is_train"))


def median_error_ratio(spark: SparkSession, base_dir: str, predictions: DataFrame,
                       seed: int = DEFAULT_SEED) -> float:
    """Median absolute holdout error of ``predictions`` over that of the median training label.

    Medians are exact: ``percentile`` interpolates, so an even count gives
    the mean of the middle two.
    """
    ex = learning_examples(tables.load(spark, base_dir, tables.TRIPS), seed).select(
        "row_id", "is_train", "trip_duration")
    base = ex.where(F.col("is_train")).agg(F.percentile("trip_duration", 0.5).alias("m")).first()["m"]
    hold = ex.where(~F.col("is_train")).join(predictions, "row_id")
    row = hold.agg(
        F.percentile(F.abs(F.col("trip_duration") - F.col("prediction")), 0.5).alias("model"),
        F.percentile(F.abs(F.col("trip_duration") - F.lit(base)), 0.5).alias("constant"),
    ).first()
    if not row["constant"]:
        return math.inf if row["model"] else 0.0
    return float(row["model"] / row["constant"])
