"""Jobs over saved models: validation, scoring trips, metrics and leaderboards.

A saved model is a ``fitted_models`` row: ``features`` names the inputs
in weight order (from ``lat_dist``, ``long_dist``, ``manhattan_dist``,
``haversine_km``, ``passenger_count``), ``weights`` and ``intercept``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.operators import examples as X
from tripfit.operators.prefix import key_at_ranks
from tripfit.operators import scoring as S
from tripfit.sources import tables

DEFAULT_MODEL = "baseline_gd"


def _models(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, tables.MODELS)


def model_checks(models: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``reason`` (first failed check) to each model row."""
    nonfinite = F.exists("weights", lambda w: ~feat.is_finite(w)) | ~feat.is_finite("intercept")
    reason = (
        F.when(F.size("weights") != F.size("features"), F.lit("length"))
        .when(~F.forall("features", lambda n: n.isin(*feat.KNOWN_FEATURES)), F.lit("feature"))
        .when(F.col("intercept").isNull(), F.lit("intercept"))
        .when(nonfinite, F.lit("nonfinite"))
    )
    return models.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def model_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags saved models with length mismatches, unknown features, no intercept or non-finite weights."""
    return model_checks(_models(spark, base_dir)).select("model_id", "model_name", "valid", "reason")


MODEL_VALIDATION_SQL = """
SELECT model_id, model_name, reason IS NULL AS valid, reason
FROM (SELECT model_id, model_name,
        CASE WHEN len(weights) <> len(features) THEN 'length'
             WHEN len(list_filter(features, lambda f: f NOT IN
                  ('lat_dist', 'long_dist', 'manhattan_dist', 'haversine_km', 'passenger_count'))) > 0 THEN 'feature'
             WHEN intercept IS NULL THEN 'intercept'
             WHEN len(list_filter(weights, lambda w: NOT isfinite(w))) > 0 OR NOT isfinite(intercept) THEN 'nonfinite'
        END AS reason
      FROM fitted_models)
"""


def latest_versions(models: DataFrame) -> DataFrame:
    """Each model_name's version with the latest trained_at, ties to the greater model_id.

    ``max`` of a struct led by (trained_at, model_id) picks the version in
    one aggregation, reduced map-side, so a name with many versions never
    gathers them in one task.
    """
    rest = [c for c in models.columns if c not in ("model_name", "trained_at", "model_id")]
    best = models.groupBy("model_name").agg(F.max(F.struct("trained_at", "model_id", *rest)).alias("_v"))
    return best.select(*[F.col(f"_v.{c}").alias(c) if c != "model_name" else F.col(c) for c in models.columns])


def score_trips(rows: DataFrame, models: DataFrame, model_count: int) -> DataFrame:
    """Every row against every model, each weight applied to the feature it names.

    The output is rows x models by definition. The models are cut into
    model_id ranges of ``BROADCAST_MODEL_ROWS`` models (exact bounds found
    without sorting), and each range is broadcast and scored in turn, so a
    broadcast has the same bound for a catalogue of any size.  A row's
    features are worked out once, before it meets the models.
    """
    m = S.model_coefficients(models)
    rows = rows.select("row_id", F.col("trip_duration").cast("double").alias("label"), *feat.feature_columns())
    ranks = list(range(S.BROADCAST_MODEL_ROWS, model_count, S.BROADCAST_MODEL_ROWS))
    bounds = key_at_ranks(m, "model_id", ranks) if ranks else {}
    cuts = sorted({bounds[r] for r in ranks} - {None})
    model_id = F.col("model_id")
    ranges = [
        m.where((F.lit(True) if lo is None else model_id > lo) & (F.lit(True) if hi is None else model_id <= hi))
        for lo, hi in zip([None, *cuts], [*cuts, None])
    ]
    if cuts:
        ranges.append(m.where(model_id.isNull()))
    parts = [
        rows.join(F.broadcast(part), how="cross").select(
            "model_id", "row_id", "label", S.coefficient_prediction().alias("prediction"))
        for part in ranges
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _usable_trips(spark, base_dir) -> DataFrame:
    return tables.load(spark, base_dir, tables.TRIPS).where(feat.usable_trip())


def predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable trip scored by every saved model: model_id, row_id, label, prediction."""
    models = _models(spark, base_dir)
    return score_trips(_usable_trips(spark, base_dir), models, models.count())


def _named_value_sql(f: str) -> str:
    return (f"CASE {f} WHEN 'lat_dist' THEN abs(t.dropoff_latitude - t.pickup_latitude) "
            f"WHEN 'long_dist' THEN abs(t.dropoff_longitude - t.pickup_longitude) "
            f"WHEN 'manhattan_dist' THEN abs(t.dropoff_latitude - t.pickup_latitude) "
            f"+ abs(t.dropoff_longitude - t.pickup_longitude) "
            f"WHEN 'haversine_km' THEN t.hav WHEN 'passenger_count' THEN CAST(t.passenger_count AS DOUBLE) END")


PREDICT_SQL = f"""
WITH t AS (
  SELECT *, 2 * 6371.0 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) AS hav
  FROM (SELECT *, pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
                  + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                    * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2) AS a
        FROM taxi_trips
        WHERE trip_duration IS NOT NULL
          AND isfinite(pickup_longitude) AND isfinite(pickup_latitude)
          AND isfinite(dropoff_longitude) AND isfinite(dropoff_latitude))),
terms AS (
  SELECT m.model_id, t.row_id, CAST(t.trip_duration AS DOUBLE) AS label, m.intercept,
         len(m.weights) = len(m.features) AND m.intercept IS NOT NULL AS ok,
         u.i, m.weights[u.i] * ({_named_value_sql('m.features[u.i]')}) AS term,
         m.features[u.i] IN ('lat_dist', 'long_dist', 'manhattan_dist', 'haversine_km', 'passenger_count') AS known
  FROM t CROSS JOIN fitted_models m
  CROSS JOIN LATERAL (SELECT unnest(range(1, len(m.features) + 1)) AS i) u)
SELECT model_id, row_id, label,
       CASE WHEN bool_and(ok) AND bool_and(known) AND count(term) = count(*)
            THEN sum(term) + any_value(intercept) END AS prediction
FROM terms GROUP BY model_id, row_id, label
"""


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved model, n, mse, rmse, mae, exp_var and explained_variance over usable trips."""
    scored = predict(spark, base_dir).where(F.col("prediction").isNotNull())
    return S.regression_metrics(scored, ["model_id"])


REGRESSION_METRICS_SQL = f"""
WITH p AS ({PREDICT_SQL}), s AS (SELECT * FROM p WHERE prediction IS NOT NULL)
SELECT model_id, count(*) AS n, avg((label - prediction) * (label - prediction)) AS mse,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       avg(abs(label - prediction)) AS mae,
       var_pop(label) + pow(avg(label) - avg(prediction), 2) AS exp_var,
       var_pop(prediction) + pow(avg(label) - avg(prediction), 2) AS explained_variance
FROM s GROUP BY model_id
"""


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version of each saved model ranked by holdout RMSE.

    rank is 1 + the number of versions with a finite rmse strictly below;
    a malformed or diverged version (null or NaN rmse) has no rank.
    """
    latest = latest_versions(_models(spark, base_dir))
    holdout = X.with_split(_usable_trips(spark, base_dir)).where(~F.col("is_train"))
    n_models = latest.count()
    scored = score_trips(holdout, latest, n_models).where(F.col("prediction").isNotNull())
    err = F.col("label") - F.col("prediction")
    rmse = scored.groupBy("model_id").agg(F.sqrt(F.avg(err * err)).alias("rmse"))
    board = latest.select("model_name", "model_id").join(rmse, "model_id", "left")
    finite = feat.is_finite("rmse")
    order = Window.orderBy(F.when(finite, F.col("rmse")).asc_nulls_last())
    return board.select(
        "model_name", "model_id", "rmse",
        F.when(finite, F.rank().over(order)).cast("int").alias("rank"),
    )


def model_prediction(model: dict | None, finite_only: bool = True) -> Column:
    """The prediction of one saved model as a column expression on a trip row."""
    if model is None:
        return F.lit(None).cast("double")
    names, weights, b = model["features"], model["weights"], model["intercept"]
    if len(names) != len(weights) or b is None or any(n not in feat.KNOWN_FEATURES for n in names):
        return F.lit(None).cast("double")
    p = F.lit(float(b))
    for n, w in zip(names, weights):
        p = p + F.lit(float(w)) * feat.feature_value(F.lit(n), finite_only)
    return p


def chosen_model(spark: SparkSession, base_dir: str, model_name: str = DEFAULT_MODEL) -> dict | None:
    """The latest saved version of ``model_name``, None if there is none."""
    return latest_model(_models(spark, base_dir), model_name)


def latest_model(models: DataFrame, model_name: str) -> dict | None:
    """The latest version of ``model_name`` as a plain dict (one small row)."""
    rows = latest_versions(models.where(F.col("model_name") == model_name)).collect()
    return rows[0].asDict() if rows else None


def score_requests(requests: DataFrame, model: dict | None) -> DataFrame:
    """id, requested_at, model_id and prediction of each distinct request row."""
    model_id = F.lit(model["model_id"] if model else None).cast("long")
    return requests.select("id", "requested_at", model_id.alias("model_id"),
                           model_prediction(model).alias("prediction"))


def batch_score_pending(spark: SparkSession, base_dir: str, model_name: str = DEFAULT_MODEL,
                        scores_dir: str | None = None) -> DataFrame:
    """Predict every waiting request once with a saved model; overwrite the scores table."""
    model = chosen_model(spark, base_dir, model_name)
    pending = tables.load(spark, base_dir, tables.PENDING).dropDuplicates()
    out = scores_dir or tables.fresh_dir(spark, "pending-scores")
    score_requests(pending, model).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
