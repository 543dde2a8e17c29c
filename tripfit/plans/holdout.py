"""Inspecting the tuned model on the holdout trips.

Each job tunes the grid by cross-validation (see :mod:`tripfit.plans.tuning`),
refits the winner on the training split and then scores the holdout rows
in one more pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.operators import examples as X
from tripfit.operators import scoring as S
from tripfit.operators.grids import valid_configs
from tripfit.plans import tuning
from tripfit.sources import tables

RESIDUAL_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Relative rank accuracy of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Lower edges, in km, of the great-circle distance bands of the error breakdown;
# each band runs up to the next edge, the last one is open.
DISTANCE_BAND_EDGES_KM = (0.0, 1.0, 2.0, 5.0, 10.0, 20.0)


def _examples_with_hour(trips: DataFrame) -> DataFrame:
    """Usable trips as examples, with the pickup hour carried along."""
    return trips.where(feat.usable_trip()).select(
        "row_id",
        F.col("trip_duration").cast("double").alias("label"),
        feat.lat_dist().alias("lat_dist"),
        feat.long_dist().alias("long_dist"),
        F.hour("pickup_datetime").alias("hour"),
        feat.haversine_km().alias("haversine_km"),
    )


def _tuned_run(spark: SparkSession, base_dir: str, grid: str) -> tuning.TuningRun:
    configs, _ = valid_configs(tables.load(spark, base_dir, tables.GRIDS), grid)
    if not configs:
        raise ValueError(f"grid {grid!r} has no valid configuration")
    trips = tables.load(spark, base_dir, tables.TRIPS)
    return tuning.TuningRun(spark, _examples_with_hour(trips), configs)


def scored_holdout(run: tuning.TuningRun, keep: Sequence[str] = ()) -> DataFrame:
    """Holdout rows scored by the refit winner: row_id, label, prediction, residual."""
    fit = run.refit(run.best()["config_no"])
    s = run.holdout_scored(fit, keep)
    return s.select("row_id", "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual"),
                    *keep)


def holdout_predictions(spark: SparkSession, base_dir: str, grid: str = tuning.DEFAULT_GRID) -> DataFrame:
    """Every usable holdout trip with label, the tuned model's prediction and the residual."""
    run = _tuned_run(spark, base_dir, grid)
    try:
        return scored_holdout(run)
    finally:
        run.release()


def metrics_by_hour(spark: SparkSession, base_dir: str, grid: str = tuning.DEFAULT_GRID) -> DataFrame:
    """The tuned model's holdout rmse, mae and mean label per pickup hour.

    The hour travels with each example, so scoring needs no join back to
    the trips; the breakdown is one aggregation of 24 groups.
    """
    run = _tuned_run(spark, base_dir, grid)
    try:
        s = scored_holdout(run, keep=["hour"])
    finally:
        run.release()
    r = F.col("residual")
    return s.groupBy(F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(F.abs(r)).alias("mae"),
        F.avg("label").alias("mean_label"),
    )


def metrics_by_distance(spark: SparkSession, base_dir: str, grid: str = tuning.DEFAULT_GRID) -> DataFrame:
    """The tuned model's holdout rmse, mae and mean label per band of trip distance.

    The model sees only coordinate differences; the breakdown by
    great-circle distance shows where that fails (short urban hops and
    long airport runs).  Like the hourly breakdown it is one aggregation
    over a handful of groups, with the distance carried on each example.
    """
    run = _tuned_run(spark, base_dir, grid)
    try:
        s = scored_holdout(run, keep=["haversine_km"])
    finally:
        run.release()
    d = F.col("haversine_km")
    edges = DISTANCE_BAND_EDGES_KM
    lo = F.lit(edges[0])
    hi = F.lit(edges[1])
    for a, b in zip(edges[1:], list(edges[2:]) + [None]):
        lo = F.when(d >= a, F.lit(a)).otherwise(lo)
        hi = F.when(d >= a, F.lit(b).cast("double")).otherwise(hi)
    r = F.col("residual")
    return s.groupBy(lo.alias("band_from_km"), hi.alias("band_to_km")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(F.abs(r)).alias("mae"),
        F.avg("label").alias("mean_label"),
        F.avg(d).alias("mean_km"),
    )


def approx_residual_quantiles(spark: SparkSession, base_dir: str, grid: str = tuning.DEFAULT_GRID,
                              qs: Sequence[float] = RESIDUAL_QUANTILES) -> DataFrame:
    """Quantiles of the tuned model's holdout residuals from one mergeable sketch pass."""
    run = _tuned_run(spark, base_dir, grid)
    try:
        s = scored_holdout(run)
    finally:
        run.release()
    agg = s.agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("residual", list(qs), QUANTILE_ACCURACY).alias("vals"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(F.posexplode("vals").alias("i", "value"), "n").select(
        F.element_at(qarr, F.col("i") + 1).alias("q"), "n", "value")
