"""Single-model fits: descent variants, exact least squares and scaled ridge.

Every fit aggregates the training rows once (or once per step band for
mini-batches) and solves the small system or descent recursion that the
aggregates determine; scoring is one more pass over the holdout rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfit.operators import descent as D
from tripfit.operators import examples as X
from tripfit.operators import scoring as S
from tripfit.plans.features import standardize_examples
from tripfit.plans.tuning import TuningRun
from tripfit.sources import tables

FEATURES = X.DISTANCE_FEATURES


def _split(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.with_split(X.trip_examples(tables.load(spark, base_dir, tables.TRIPS)))


def _train(spark: SparkSession, base_dir: str) -> DataFrame:
    return _split(spark, base_dir).where("is_train")


def _fit_job(spark, base_dir, step, batch_fraction, reg_type, reg_param) -> DataFrame:
    fit = D.fit_one(_train(spark, base_dir), FEATURES, step, batch_fraction, reg_type, reg_param)
    return D.fit_frame(spark, fit)


def gd_fit(spark: SparkSession, base_dir: str, step: float = 0.11) -> DataFrame:
    """Full-batch, unregularised descent on the training trips."""
    return _fit_job(spark, base_dir, step, 1.0, None, 0.0)


def sgd_fit(spark: SparkSession, base_dir: str, step: float = 0.11, batch_fraction: float = 0.1) -> DataFrame:
    """Mini-batch descent, each step on a reproducible hash sample of the training trips."""
    return _fit_job(spark, base_dir, step, batch_fraction, None, 0.0)


def lasso_fit(spark: SparkSession, base_dir: str, step: float = 0.11, reg_param: float = 0.001) -> DataFrame:
    """Full-batch descent with an L1 penalty (soft-thresholding after each step)."""
    return _fit_job(spark, base_dir, step, 1.0, "l1", reg_param)


def ridge_fit(spark: SparkSession, base_dir: str, step: float = 0.11, reg_param: float = 0.101) -> DataFrame:
    """Full-batch descent with an L2 penalty (weights and intercept shrink each step)."""
    return _fit_job(spark, base_dir, step, 1.0, "l2", reg_param)


def gd_trace(spark: SparkSession, base_dir: str, step: float = 0.11) -> DataFrame:
    """The full-batch descent path: parameters and training MSE after each applied step.

    The training MSE of any parameters follows from the same sums as the
    gradient, ``(sum y^2 - 2 v.c + v'Gv) / n``, so the trace costs no
    extra pass over the data.
    """
    fit, steps, train = D.fit_one(_train(spark, base_dir), FEATURES, step, trace=True)
    d = len(FEATURES)
    rows = [(t, w, b, D.quadratic_mse(train[t], w, b, d)) for t, w, b in steps]
    return spark.createDataFrame(
        rows, "t int, weights array<double>, intercept double, train_mse double")


def _holdout_errors(holdout: DataFrame, features, weights, intercept) -> dict:
    p = F.lit(intercept)
    for w, name in zip(weights, features):
        p = p + F.lit(w) * F.col(name)
    m = holdout.select("label", p.alias("prediction")).agg(*S.error_metrics()).collect()[0]
    return m.asDict()


def fit_evaluate(spark: SparkSession, base_dir: str, step: float = 0.11, batch_fraction: float = 0.1,
                 reg_type: str | None = "l1", reg_param: float = 0.001) -> DataFrame:
    """Train one configuration on the training trips and score the holdout trips."""
    split = _split(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["is_train"]: r["n"] for r in split.groupBy("is_train").agg(F.count(F.lit(1)).alias("n")).collect()}
        n_train, n_holdout = counts.get(True, 0), counts.get(False, 0)
        if n_train == 0 or n_holdout == 0:
            raise ValueError("fit_evaluate needs training and holdout rows")
        fit = D.fit_one(split.where("is_train"), FEATURES, step, batch_fraction, reg_type, reg_param)
        m = _holdout_errors(split.where(~F.col("is_train")), FEATURES, fit.weights, fit.intercept)
    finally:
        split.unpersist()
    return spark.createDataFrame(
        [(fit.weights, fit.intercept, fit.iterations, n_train, n_holdout, m["mse"], m["rmse"], m["mae"])],
        "weights array<double>, intercept double, iterations int, n_train long, n_holdout long, "
        "mse double, rmse double, mae double")


def cross_validate(spark: SparkSession, base_dir: str, step: float = 0.11, batch_fraction: float = 0.1,
                   reg_type: str | None = "l1", reg_param: float = 0.001) -> DataFrame:
    """Ten-fold cross-validation of one configuration: each fold's model and errors."""
    cfg = D.Config(0, step, batch_fraction, reg_type, reg_param)
    trips = tables.load(spark, base_dir, tables.TRIPS)
    run = TuningRun(spark, X.trip_examples(trips), [cfg], require_parts=False)
    try:
        counts = run.counts
        empty = [f for f in range(run.k) if counts.get((True, f), 0) == 0]
        if empty:
            raise ValueError(f"empty cross-validation fold(s): {empty}")
        fm = run.fold_metrics()
        n_train = run.n_train
    finally:
        run.release()
    rows = []
    for g in range(run.k):
        f, n, mse, rmse, mae = fm[(0, g)]
        rows.append((g, n_train - n, n, f.weights, f.intercept, f.iterations, mse, rmse, mae))
    return spark.createDataFrame(
        rows, "fold int, n_train long, n_valid long, weights array<double>, intercept double, "
              "iterations int, mse double, rmse double, mae double")


def three_feature_fit(spark: SparkSession, base_dir: str, step: float = 0.11) -> DataFrame:
    """Full-batch descent on lat_dist, long_dist and passengers; holdout RMSE."""
    ex = X.manhattan_examples(tables.load(spark, base_dir, tables.TRIPS)).where(F.col("passengers").isNotNull())
    split = X.with_split(ex)
    feats = ("lat_dist", "long_dist", "passengers")
    fit = D.fit_one(split.where("is_train"), feats, step)
    m = _holdout_errors(split.where(~F.col("is_train")), feats, fit.weights, fit.intercept)
    return spark.createDataFrame([(fit.weights, fit.intercept, fit.iterations, m["rmse"])],
                                 "weights array<double>, intercept double, iterations int, holdout_rmse double")


def standardized_gd_fit(spark: SparkSession, base_dir: str, step: float = 1.0) -> DataFrame:
    """Full-batch descent on standardised distances; holdout RMSE and MAE."""
    z = standardize_examples(_split(spark, base_dir), ["lat_dist", "long_dist"], ["lat_z", "long_z"])
    feats = ("lat_z", "long_z")
    fit = D.fit_one(z.where("is_train"), feats, step)
    m = _holdout_errors(z.where(~F.col("is_train")), feats, fit.weights, fit.intercept)
    return spark.createDataFrame(
        [(fit.weights, fit.intercept, fit.iterations, m["rmse"], m["mae"])],
        "weights array<double>, intercept double, iterations int, holdout_rmse double, holdout_mae double")


def least_squares(train: DataFrame, features) -> tuple[list[float], float]:
    """Exact unpenalised least squares from one aggregation of ``z z'`` and ``z y``.

    Raises when the minimiser is not unique (the normal matrix is singular).
    """
    d = len(features)
    sums = D.gradient_sums(train, features, [1.0], iterations=1, group_col=None, groups=[0])
    G, c, n, _ = D._unpack(sums.total_sums()[1], d)
    if n == 0 or np.linalg.matrix_rank(G) < d + 1:
        raise ValueError("the least-squares minimiser is not unique")
    v = np.linalg.solve(G, c)
    return [float(x) for x in v[:-1]], float(v[-1])


def exact_least_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary least squares solved exactly on the training trips; holdout errors."""
    split = _split(spark, base_dir)
    w, b = least_squares(split.where("is_train"), FEATURES)
    m = _holdout_errors(split.where(~F.col("is_train")), FEATURES, w, b)
    return spark.createDataFrame([(w, b, m["rmse"], m["mae"])],
                                 "weights array<double>, intercept double, holdout_rmse double, holdout_mae double")


def _scaled_ridge_from_moments(n, sx, sxx, sxy, sy, syy, r):
    """Ridge with internal standardisation and an unpenalised intercept.

    With C the population covariance of x, c that of x with y and s the
    population standard deviation of y, solve (C + (r / s) diag(C)) w = c
    and set b = mean(y) - w.mean(x).
    """
    mx = sx / n
    my = sy / n
    C = sxx / n - np.outer(mx, mx)
    c = sxy / n - mx * my
    s = math.sqrt(max(syy / n - my * my, 0.0))
    A = C + (r / s) * np.diag(np.diag(C)) if s > 0 else C
    w = np.linalg.solve(A, c)
    return w, float(my - w @ mx)


def _moment_sums(df: DataFrame, features, group_col: str | None):
    """Per group: n, sum x, sum x x', sum x y, sum y, sum y^2 as NumPy arrays."""
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("label").alias("sy"), F.sum(F.col("label") ** 2).alias("syy")]
    for i, a in enumerate(features):
        aggs.append(F.sum(a).alias(f"sx{i}"))
        aggs.append(F.sum(F.col(a) * F.col("label")).alias(f"sxy{i}"))
        for j, b in enumerate(features):
            if j >= i:
                aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"sxx{i}{j}"))
    keyed = df.groupBy(F.col(group_col).alias("g")) if group_col else df.groupBy(F.lit(0).alias("g"))
    out = {}
    for r in keyed.agg(*aggs).collect():
        sxx = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}{j}"]
        out[r["g"]] = (float(r["n"]), np.array([r[f"sx{i}"] for i in range(d)], float), sxx,
                       np.array([r[f"sxy{i}"] for i in range(d)], float), float(r["sy"]), float(r["syy"]))
    return out


def scaled_ridge_fit(spark: SparkSession, base_dir: str, reg_param: float = 0.3) -> DataFrame:
    """General-purpose ridge: standardised internally, intercept unpenalised; holdout RMSE."""
    split = _split(spark, base_dir)
    train = split.where("is_train")
    stats = train.agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("my"), F.stddev_pop("label").alias("sy"),
        F.avg("lat_dist").alias("m0"), F.avg("long_dist").alias("m1"),
        F.var_pop("lat_dist").alias("c00"), F.var_pop("long_dist").alias("c11"),
        F.covar_pop("lat_dist", "long_dist").alias("c01"),
        F.covar_pop("lat_dist", "label").alias("cy0"), F.covar_pop("long_dist", "label").alias("cy1"),
    ).collect()[0]
    if not stats["n"]:
        raise ValueError("no training rows")
    C = np.array([[stats["c00"], stats["c01"]], [stats["c01"], stats["c11"]]])
    c = np.array([stats["cy0"], stats["cy1"]])
    s = stats["sy"]
    A = C + (reg_param / s) * np.diag(np.diag(C)) if s else C
    w = np.linalg.solve(A, c)
    b = float(stats["my"] - w @ np.array([stats["m0"], stats["m1"]]))
    weights = [float(x) for x in w]
    m = _holdout_errors(split.where(~F.col("is_train")), FEATURES, weights, b)
    return spark.createDataFrame([(weights, b, m["rmse"])],
                                 "weights array<double>, intercept double, holdout_rmse double")


SCALED_RIDGE_STRENGTHS = (0.0, 0.01, 0.1, 0.3, 1.0)


def scaled_ridge_cv(spark: SparkSession, base_dir: str, strengths=SCALED_RIDGE_STRENGTHS,
                    k: int = X.DEFAULT_FOLDS) -> DataFrame:
    """Ten-fold cross-validation of the scaled ridge model over a list of strengths.

    Per-fold moment sums come from one aggregation; each fold's training
    moments are the sums of the other folds.  All strength-by-fold models
    are then scored in one broadcast pass.
    """
    split = X.split_examples(X.trip_examples(tables.load(spark, base_dir, tables.TRIPS)), k=k)
    train = split.where("is_train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_fold = _moment_sums(train, FEATURES, "fold")
        empty = [f for f in range(k) if f not in per_fold]
        if empty:
            raise ValueError(f"empty cross-validation fold(s): {empty}")
        without = {f: [sum(v[i] for g, v in per_fold.items() if g != f) for i in range(6)] for f in range(k)}
        models = []
        for ri, r in enumerate(strengths):
            for f in range(k):
                part = without[f]
                w, b = _scaled_ridge_from_moments(*part, r)
                models.append((ri, f, [float(x) for x in w], b))
        scored = S.score_fold_models(spark, train, models, FEATURES).collect()
    finally:
        train.unpersist()
    rmse = {}
    for row in scored:
        rmse.setdefault(row["config_no"], []).append(row["rmse"])
    cv = [(float(r), float(np.mean(rmse[ri]))) for ri, r in enumerate(strengths)]
    best = min(range(len(cv)), key=lambda i: (cv[i][1], cv[i][0]))
    return spark.createDataFrame([(r, v, i == best) for i, (r, v) in enumerate(cv)],
                                 "reg_param double, cv_rmse double, best boolean")
