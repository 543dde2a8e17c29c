"""Standardised, three-feature and scaled ridge fits checked against independent versions."""

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from test_fits import brute_descent
from tripfit.operators import examples as X
from tripfit.plans import features, fits
from tripfit.sources import tables


def _errors(rows, w, b):
    err = [sum(wi * xi for wi, xi in zip(w, r[2:])) + b - r[1] for r in rows]
    return math.sqrt(sum(e * e for e in err) / len(err)), sum(abs(e) for e in err) / len(err)


def test_standardized_fit_matches_per_row_trainer(spark, sf_small):
    z = features.standardize(spark, sf_small).collect()
    train = sorted((r["row_id"], r["label"], r["lat_z"], r["long_z"]) for r in z if r["is_train"])
    hold = [(r["row_id"], r["label"], r["lat_z"], r["long_z"]) for r in z if not r["is_train"]]
    w, b, its = brute_descent(train, 1.0)
    got = fits.standardized_gd_fit(spark, sf_small).collect()[0]
    assert got["iterations"] == its
    assert list(got["weights"]) == pytest.approx(w, rel=1e-9, abs=1e-9)
    rmse, mae = _errors(hold, w, b)
    assert got["holdout_rmse"] == pytest.approx(rmse, rel=1e-9)
    assert got["holdout_mae"] == pytest.approx(mae, rel=1e-9)


def test_three_feature_fit_matches_per_row_trainer(spark, odd_dir):
    ex = X.with_split(X.manhattan_examples(tables.load(spark, odd_dir, tables.TRIPS))
                      .where(F.col("passengers").isNotNull())).collect()
    train = sorted((r["row_id"], r["label"], r["lat_dist"], r["long_dist"], r["passengers"])
                   for r in ex if r["is_train"])
    hold = [(r["row_id"], r["label"], r["lat_dist"], r["long_dist"], r["passengers"]) for r in ex if not r["is_train"]]
    w, b, its = brute_descent(train, 0.11)
    got = fits.three_feature_fit(spark, odd_dir).collect()[0]
    assert got["iterations"] == its
    assert list(got["weights"]) == pytest.approx(w, rel=1e-9, abs=1e-9)
    assert got["holdout_rmse"] == pytest.approx(_errors(hold, w, b)[0], rel=1e-9)


def test_scaled_ridge_matches_spark_ml_linear_regression(spark, sf_small):
    split = X.with_split(X.trip_examples(tables.load(spark, sf_small, tables.TRIPS)))
    train = VectorAssembler(inputCols=["lat_dist", "long_dist"], outputCol="x").transform(split.where("is_train"))
    ml = LinearRegression(featuresCol="x", labelCol="label", regParam=0.3, elasticNetParam=0.0,
                          standardization=True, solver="normal").fit(train)
    got = fits.scaled_ridge_fit(spark, sf_small, reg_param=0.3).collect()[0]
    assert list(got["weights"]) == pytest.approx(list(ml.coefficients), rel=1e-6)
    assert got["intercept"] == pytest.approx(ml.intercept, rel=1e-6)
