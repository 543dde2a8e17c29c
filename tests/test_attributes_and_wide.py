"""Wide fits, attribute subsets and convergence traces against direct versions of each."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_fits import brute_descent

from tripfit.operators import examples as X
from tripfit.plans import attributes, convergence, fits, wide
from tripfit.sources import tables


@pytest.mark.parametrize("fraction, reg_type, at_once", [(0.1, "l1", 100), (0.3, "l2", 7), (1.0, None, 100)])
def test_wide_descent_equals_a_per_row_trainer(spark, fraction, reg_type, at_once):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 20))
    y = x @ rng.normal(size=20) + 4
    rows = [(i, [float(v) for v in a], float(b)) for i, (a, b) in enumerate(zip(x, y))]
    table = spark.createDataFrame(rows, "row_id long, x array<double>, label double").repartition(5)
    fit = wide.fit_vectors(table, 20, 0.11, fraction, reg_type, 0.01, pass_values=at_once * 22**2)
    w, b, steps = brute_descent([(i, label, *v) for i, v, label in rows], 0.11, fraction, reg_type, 0.01)
    assert (fit.weights, fit.intercept, fit.iterations) == (pytest.approx(w, abs=1e-9), pytest.approx(b, abs=1e-9), steps)


def test_wide_fit_of_embeddings(spark, odd_dir):
    row = wide.wide_fit(spark, odd_dir).first()
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where("label IS NOT NULL AND size(embedding) = 64")
    rows = X.with_split(rows.withColumnRenamed("vec_id", "row_id")).collect()
    rows = [r for r in rows if all(v is not None and math.isfinite(v) for v in r["embedding"])]
    train = [(r["row_id"], float(r["label"]), *r["embedding"]) for r in rows if r["is_train"]]
    w, b, steps = brute_descent(train, 0.11, 0.1, "l1", 0.001)
    assert list(row["weights"]) == pytest.approx(w, abs=1e-9)
    assert (row["iterations"], row["n_train"], row["n_holdout"]) == (steps, len(train), len(rows) - len(train))
    errors = [r["label"] - np.dot(w, r["embedding"]) - b for r in rows if not r["is_train"]]
    assert row["rmse"] == pytest.approx(math.sqrt(np.mean(np.square(errors))), rel=1e-9)
    assert row["mae"] == pytest.approx(np.mean(np.abs(errors)), rel=1e-9)


def _direct(train, test, names):
    def matrix(rows):
        columns = [c for n in names for c in attributes.ATTRIBUTES[n]]
        return np.array([[r[c] for c in columns] + [1.0] for r in rows]), np.array([r["label"] for r in rows])

    a, y = matrix(train)
    v = np.linalg.lstsq(a, y, rcond=None)[0]
    a, y = matrix(test)
    return math.sqrt(np.mean((a @ v - y) ** 2))


def test_every_subset_equals_a_direct_fit(spark, sf_small):
    examples = attributes.log_duration_examples(tables.load(spark, sf_small, tables.TRIPS))
    rows = X.split_examples(examples).collect()
    got = attributes.attribute_search(spark, sf_small).collect()
    assert len({r["attributes"] for r in got}) == 31
    assert [r["attributes"] for r in got if r["best"]] == [min(got, key=lambda r: r["cv_rmse"])["attributes"]]
    for r in got:
        names = r["attributes"].split(",")
        cv = [_direct([x for x in rows if x["is_train"] and x["fold"] != k], [x for x in rows if x["fold"] == k], names)
              for k in range(10)]
        assert r["cv_rmse"] == pytest.approx(sum(cv) / 10, rel=1e-7)
        holdout = _direct([x for x in rows if x["is_train"]], [x for x in rows if not x["is_train"]], names)
        assert r["holdout_rmse"] == pytest.approx(holdout, rel=1e-7)


def test_subsets_without_a_unique_fit_have_no_errors(spark, sf_small):
    examples = attributes.log_duration_examples(tables.load(spark, sf_small, tables.TRIPS))
    same = examples.withColumn("passengers", F.lit(0.7)).withColumn("long_dist", F.col("lat_dist") * 3)
    for r in attributes.search_attributes(spark, same).collect():
        names = r["attributes"].split(",")
        unique = "passengers" not in names and not {"lat_dist", "long_dist"} <= set(names)
        assert (r["cv_rmse"] is not None, r["holdout_rmse"] is not None) == (unique, unique)


def test_convergence_traces_every_configuration(spark, sf_small):
    train = X.with_split(X.trip_examples(tables.load(spark, sf_small, tables.TRIPS))).where("is_train")
    grid = [(0, 0.11, 1.0, None, 0.0), (1, 0.11, 0.1, "l1", 0.001), (2, 0.11, 0.1, "l1", 0.001), (3, 1e6, 1.0, None, 0.0),
            (4, -1.0, 1.0, None, 0.0), (5, 1.0, 1.0, "l2", 0.1)]
    table = spark.createDataFrame(grid, "config_no int, step double, batch_fraction double, reg_type string, reg_param double")
    got = {}
    for r in convergence.trace_grid(train, table).collect():
        got.setdefault(r["config_no"], {})[r["t"]] = (r["train_mse"], r["converged"])
    assert set(got) == {0, 1, 2, 3, 5} and got[1] == got[2]
    trace = {r["t"]: r["train_mse"] for r in fits.gd_trace(spark, sf_small).collect()}
    assert {t: mse for t, (mse, _) in got[0].items()} == pytest.approx(trace, rel=1e-9)
    rows = [(r["row_id"], r["label"], r["lat_dist"], r["long_dist"]) for r in train.collect()]
    for no in (1, 5):
        w, b, steps = brute_descent(rows, *grid[no][1:])
        mse = sum((w[0] * x + w[1] * z + b - y) ** 2 for _, y, x, z in rows) / len(rows)
        assert max(got[no]) <= steps and got[no][max(got[no])][0] == pytest.approx(mse, rel=1e-9)
    assert len(got[3]) == 100 and not got[3][1][1]
