"""Retraining: a new model replaces the saved one only if it does better on the holdout trips.

Saved models are the table of fitted models plus the versions saved since, one small file each below a
folder.  Spark commits a file with a rename, so a version appears whole or not at all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.operators import examples as X
from tripfit.plans import models as M
from tripfit.plans import tuning
from tripfit.sources import tables


def saved_models(spark: SparkSession, base_dir: str, versions_dir: str | None = None) -> DataFrame:
    """The fitted models of ``base_dir`` and the versions saved in ``versions_dir``."""
    models = tables.load(spark, base_dir, tables.MODELS)
    if versions_dir and tables.path_exists(spark, versions_dir):
        models = models.unionByName(spark.read.schema(models.schema).parquet(versions_dir))
    return models


def save_version(models: DataFrame, versions_dir: str, model_name: str, fit: dict) -> dict:
    """Save a model as the latest version of ``model_name``, with the next free model_id."""
    spark = models.sparkSession
    last = models.agg(
        F.max("model_id").alias("id"),
        F.max(F.when(F.col("model_name") == model_name, F.col("trained_at"))).alias("trained_at")).first()
    version = {**fit, "model_id": (last["id"] or 0) + 1, "model_name": model_name}
    row = spark.createDataFrame([tuple(version.get(c) for c in models.columns)], models.schema)
    now = F.greatest(F.localtimestamp(), F.lit(last["trained_at"]).cast("timestamp_ntz"))
    row = row.withColumn("trained_at", now.cast(models.schema["trained_at"].dataType))
    row.coalesce(1).write.mode("append").parquet(versions_dir)
    return version


def holdout_errors(trips: DataFrame, *models: dict | None) -> list[float | None]:
    """The rmse of each model over the holdout trips that all of the given models can score."""
    holdout = X.with_split(trips.where(feat.usable_trip())).where("NOT is_train")
    scored = holdout.select("trip_duration", *[
        M.model_prediction(m, finite_only=False).alias(f"p{i}") for i, m in enumerate(models)])
    present = [i for i, m in enumerate(models) if m is not None]
    for i in present:
        scored = scored.where(F.col(f"p{i}").isNotNull())
    off = [F.col("trip_duration") - F.col(f"p{i}") for i in range(len(models))]
    return list(scored.agg(*[F.sqrt(F.avg(e * e)) for e in off]).first())


def _is_finite(*numbers: float | None) -> bool:
    return all(x is not None and math.isfinite(x) for x in numbers)


def retrain_and_score(spark: SparkSession, base_dir: str, model_name: str = M.DEFAULT_MODEL,
                      grid: str = tuning.DEFAULT_GRID, versions_dir: str | None = None,
                      scores_dir: str | None = None) -> DataFrame:
    """Tune and fit a new model, keep the better one of it and the saved one, and score all requests.

    The new model wins if it is finite and the latest saved version of ``model_name`` is missing, has no
    finite error or a greater one; it is then saved in ``versions_dir`` as the latest version.  On a tie
    the saved one stays, so running the job again saves nothing.  Predictions replace those in
    ``scores_dir``.  Both folders are by default new ones below the shared folder.
    """
    out = tables.fresh_dir(spark, "retrained")
    versions_dir, scores_dir = versions_dir or f"{out}/versions", scores_dir or f"{out}/scores"
    known = saved_models(spark, base_dir, versions_dir)
    champion = M.latest_model(known, model_name)
    row = tuning.refit_model(spark, base_dir, grid).first()
    challenger = {c: row[c] for c in ("features", "weights", "intercept", "iterations")}
    old, new = holdout_errors(tables.load(spark, base_dir, tables.TRIPS), champion, challenger)
    usable = champion is not None and _is_finite(old)
    if _is_finite(*challenger["weights"], challenger["intercept"]) and (not usable or old > new):
        champion = save_version(known, versions_dir, model_name, challenger)
    elif not usable:
        raise ValueError(f"neither the new model nor the saved {model_name!r} can score the holdout trips")
    requests = tables.load(spark, base_dir, tables.PENDING).dropDuplicates()
    M.score_requests(requests, champion).write.mode("overwrite").parquet(scores_dir)
    return spark.read.parquet(scores_dir)
