"""Scoring rows with linear models and aggregating error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfit.functions import features as feat

# Models are broadcast in slices of this many, one after the other.
BROADCAST_MODEL_ROWS = 20_000


def linear_prediction(features: Sequence[str], weights: str = "weights", intercept: str = "intercept") -> Column:
    """``w.x + b`` for fixed feature columns and an array column of weights."""
    p = F.col(intercept)
    for i, name in enumerate(features):
        p = p + F.element_at(F.col(weights), i + 1) * F.col(name)
    return p


def model_coefficients(models: DataFrame) -> DataFrame:
    """model_id, intercept and one coefficient per known feature of each saved model.

    A feature that a model doesn't name has no coefficient and is left out of its sum, whatever its
    value.  A malformed model (weights and features of different length, an unknown feature name, a
    null intercept) has no intercept, hence no prediction.
    """
    well_formed = (F.size("features") == F.size("weights")) & F.forall("features", lambda n: n.isin(*feat.KNOWN_FEATURES))

    def coefficient(name: str) -> Column:
        own = F.zip_with("features", "weights", lambda n, w: F.when(n == F.lit(name), w).otherwise(0.0))
        return F.struct(
            F.array_contains("features", name).alias("used"),
            F.aggregate(own, F.lit(0.0), lambda total, w: total + w).alias("weight"),
        ).alias(f"of_{name}")

    return models.select("model_id", F.when(well_formed, F.col("intercept")).alias("intercept"),
                         *[coefficient(name) for name in feat.KNOWN_FEATURES])


def coefficient_prediction() -> Column:
    """A model's prediction from the columns of :func:`model_coefficients` and one column per feature."""
    total = F.col("intercept")
    for name in feat.KNOWN_FEATURES:
        own = F.col(f"of_{name}")
        total = total + F.when(own["used"], own["weight"] * F.col(name)).otherwise(0.0)
    return total


def error_metrics(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """n, mse, rmse and mae aggregates of (label - prediction)."""
    e = F.col(label) - F.col(prediction)
    mse = F.avg(e * e)
    return [
        F.count(F.lit(1)).alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    ]


def regression_metrics(scored: DataFrame, group_cols: Sequence[str] = (),
                       label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, mse, rmse, mae, exp_var and explained_variance per group.

    ``exp_var`` is ``mean (y - mean p)^2``, the figure obtained by passing
    (label, prediction) where the metric expects (prediction, label);
    ``explained_variance`` is the intended ``mean (p - mean y)^2``.
    """
    y = F.col(label)
    p = F.col(prediction)
    e = y - p
    mse = F.avg(e * e)
    gap = F.avg(y) - F.avg(p)
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.var_pop(y) + gap * gap).alias("exp_var"),
        (F.var_pop(p) + gap * gap).alias("explained_variance"),
    )


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("config_no", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
    ]
)


def score_fold_models(
    spark: SparkSession,
    rows: DataFrame,
    models: list[tuple[int, int, list[float], float]],
    features: Sequence[str],
    group_col: str = "fold",
) -> DataFrame:
    """Error metrics of each (config_no, fold) model over rows of that fold.

    The model table is bounded by the grid size times the number of folds
    and is broadcast in slices of :data:`BROADCAST_MODEL_ROWS`.  Every row is scored by the models of its own fold.
    """
    parts = []
    for start in range(0, max(len(models), 1), BROADCAST_MODEL_ROWS):
        chunk = spark.createDataFrame(models[start:start + BROADCAST_MODEL_ROWS], MODEL_SCHEMA)
        scored = rows.join(F.broadcast(chunk), rows[group_col] == chunk["fold"]).select(
            chunk["config_no"], chunk["fold"], F.col("label"),
            linear_prediction(features).alias("prediction"),
        )
        parts.append(scored.groupBy("config_no", "fold").agg(*error_metrics()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
