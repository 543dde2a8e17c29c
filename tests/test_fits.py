"""Descent fits checked against a plain per-row trainer written from the update rules."""

import hashlib
import math

import numpy as np
import pytest

from tripfit.operators import descent as D
from tripfit.operators import examples as X
from tripfit.plans import fits
from tripfit.sources import tables

P = 2**31 - 1


def _batch_hashes(row_id: int, seed: int = 42) -> tuple[int, int]:
    digest = hashlib.md5(f"batch:{seed}:{row_id}".encode()).hexdigest()
    return int(digest[:8], 16), int(digest[8:16], 16)


def brute_descent(rows, step, batch_fraction=1.0, reg_type=None, reg_param=0.0,
                  iterations=100, tolerance=1e-3):
    """rows: (row_id, y, x...) tuples. One pass over the rows per step, no shared sums."""
    d = len(rows[0]) - 2
    v = np.zeros(d + 1)
    v[-1] = 1.0
    hashes = {r[0]: _batch_hashes(r[0]) for r in rows} if batch_fraction < 1 else {}
    threshold = math.floor(batch_fraction * P)
    applied, its = 0, iterations
    for t in range(1, iterations + 1):
        if batch_fraction >= 1:
            batch = rows
        else:
            batch = [r for r in rows if (hashes[r[0]][0] + t * hashes[r[0]][1]) % P < threshold]
        if not batch:
            continue
        g = np.zeros(d + 1)
        for r in batch:
            z = np.array(list(r[2:]) + [1.0])
            g += (z @ v - r[1]) * z
        g /= len(batch)
        eta = step / math.sqrt(t)
        if reg_type == "l2":
            new = v * (1 - eta * reg_param) - eta * g
        elif reg_type == "l1":
            u = v - eta * g
            new = np.sign(u) * np.maximum(0.0, np.abs(u) - eta * reg_param)
        else:
            new = v - eta * g
        applied += 1
        stop = applied >= 2 and np.linalg.norm(new - v) < tolerance * max(np.linalg.norm(new), 1.0)
        v = new
        if stop:
            its = t
            break
    return list(v[:-1]), float(v[-1]), its


def test_small_example_matches_worked_values(spark):
    # Four made-up examples (label, x1, x2), fitted with step 0.1.
    df = spark.createDataFrame([(1, 3.0, 1.0, 0.0), (2, 0.0, 0.0, 1.0), (3, 2.0, 1.0, 1.0), (4, 5.0, 2.0, 1.0)],
                               "row_id long, label double, x1 double, x2 double")
    fit = D.fit_one(df, ("x1", "x2"), 0.1, tolerance=0.0)
    assert fit.iterations == 100
    assert fit.weights == pytest.approx([1.547962199, -0.108868276], abs=1e-8)
    assert fit.intercept == pytest.approx(1.200737085, abs=1e-8)
    w, b, _ = brute_descent([(r[0], r[1], r[2], r[3]) for r in df.collect()], 0.1, tolerance=0.0)
    assert w == pytest.approx(fit.weights, abs=1e-9) and b == pytest.approx(fit.intercept, abs=1e-9)


def _train_rows(spark, base):
    split = X.with_split(X.trip_examples(tables.load(spark, base, tables.TRIPS)))
    return [(r["row_id"], r["label"], r["lat_dist"], r["long_dist"])
            for r in split.where("is_train").orderBy("row_id").collect()]


JOBS = [
    ("gd", lambda s, b: fits.gd_fit(s, b), dict(step=0.11)),
    ("sgd", lambda s, b: fits.sgd_fit(s, b), dict(step=0.11, batch_fraction=0.1)),
    ("lasso", lambda s, b: fits.lasso_fit(s, b), dict(step=0.11, reg_type="l1", reg_param=0.001)),
    ("ridge", lambda s, b: fits.ridge_fit(s, b), dict(step=0.11, reg_type="l2", reg_param=0.101)),
]


@pytest.mark.parametrize("name,job,params", JOBS, ids=[j[0] for j in JOBS])
def test_fit_matches_per_row_trainer(spark, sf_small, name, job, params):
    got = job(spark, sf_small).collect()[0]
    w, b, its = brute_descent(_train_rows(spark, sf_small), **params)
    assert got["iterations"] == its
    assert list(got["weights"]) == pytest.approx(w, rel=1e-9, abs=1e-9)
    assert got["intercept"] == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_sgd_fit_on_odd_tables_matches_per_row_trainer(spark, odd_dir):
    got = fits.sgd_fit(spark, odd_dir).collect()[0]
    w, b, its = brute_descent(_train_rows(spark, odd_dir), 0.11, batch_fraction=0.1)
    assert got["iterations"] == its
    assert list(got["weights"]) == pytest.approx(w, rel=1e-9, abs=1e-9)
    assert got["intercept"] == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_empty_batches_leave_the_start_point(spark, sf_small):
    got = fits.sgd_fit(spark, sf_small, batch_fraction=0.0).collect()[0]
    assert list(got["weights"]) == [0.0, 0.0] and got["intercept"] == 1.0 and got["iterations"] == 100


def test_cross_validation_matches_per_fold_brute_force(spark, sf_small):
    rows = _train_rows(spark, sf_small)
    got = {r["fold"]: r for r in fits.cross_validate(spark, sf_small).collect()}
    assert sorted(got) == list(range(10))
    for k in range(10):
        train = [r for r in rows if r[0] % 10 != k]
        valid = [r for r in rows if r[0] % 10 == k]
        w, b, its = brute_descent(train, 0.11, batch_fraction=0.1, reg_type="l1", reg_param=0.001)
        err = [w[0] * r[2] + w[1] * r[3] + b - r[1] for r in valid]
        g = got[k]
        assert (g["n_train"], g["n_valid"], g["iterations"]) == (len(train), len(valid), its)
        assert list(g["weights"]) == pytest.approx(w, rel=1e-9, abs=1e-9)
        assert g["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in err) / len(err)), rel=1e-9)
        assert g["mae"] == pytest.approx(sum(abs(e) for e in err) / len(err), rel=1e-9)


def test_exact_least_squares_matches_numpy(spark, sf_small):
    rows = _train_rows(spark, sf_small)
    A = np.array([[r[2], r[3], 1.0] for r in rows])
    y = np.array([r[1] for r in rows])
    sol, *_ = np.linalg.lstsq(A, y, rcond=None)
    got = fits.exact_least_squares(spark, sf_small).collect()[0]
    assert list(got["weights"]) == pytest.approx(list(sol[:2]), rel=1e-6)
    assert got["intercept"] == pytest.approx(sol[2], rel=1e-6)
