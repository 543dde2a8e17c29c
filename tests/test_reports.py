"""Per-fold models, one-configuration evaluation, residual quantiles and history appends."""

import math

import pytest

from compare import close
from test_fits import brute_descent
from test_holdout import _split_rows
from tripfit.plans import fits, holdout, tuning


def test_cv_models_rows_equal_single_configuration_folds(spark, sf_small):
    rows = tuning.cv_models(spark, sf_small).collect()
    by_config = {}
    for r in rows:
        by_config.setdefault(r["config_no"], {})[r["fold"]] = r
    assert all(sorted(f) == list(range(10)) for f in by_config.values())
    grid = {r["config_no"]: r for r in tuning.grid_search(spark, sf_small).collect()}
    cno = min(by_config)
    c = grid[cno]
    folds = {r["fold"]: r for r in fits.cross_validate(spark, sf_small, c["step"], c["batch_fraction"],
                                                        c["reg_type"], c["reg_param"]).collect()}
    for k, r in by_config[cno].items():
        f = folds[k]
        assert r["iterations"] == f["iterations"] and r["stopped_early"] == (f["iterations"] < 100)
        for col in ("intercept", "mse", "rmse", "mae"):
            assert close(r[col], f[col], 1e-9, 1e-9), (k, col)


def test_fit_evaluate_matches_per_row_trainer(spark, sf_small):
    rows = _split_rows(spark, sf_small)
    train = sorted(r[:4] for r in rows if r[4])
    hold = [r[:4] for r in rows if not r[4]]
    w, b, its = brute_descent(train, 0.11, 0.1, "l1", 0.001)
    err = [w[0] * r[2] + w[1] * r[3] + b - r[1] for r in hold]
    got = fits.fit_evaluate(spark, sf_small).collect()[0]
    assert (got["n_train"], got["n_holdout"], got["iterations"]) == (len(train), len(hold), its)
    assert got["mse"] == pytest.approx(sum(e * e for e in err) / len(err), rel=1e-9)
    assert got["mae"] == pytest.approx(sum(abs(e) for e in err) / len(err), rel=1e-9)


def test_residual_quantiles_within_one_percent_rank(spark, sf_small):
    residuals = sorted(r["residual"] for r in holdout.holdout_predictions(spark, sf_small).collect())
    n = len(residuals)
    for r in holdout.approx_residual_quantiles(spark, sf_small).collect():
        v, q = r["value"], r["q"]
        assert r["n"] == n
        assert residuals[0] <= v <= residuals[-1]
        assert sum(1 for x in residuals if x <= v) >= math.ceil((q - 0.01) * n)
        assert sum(1 for x in residuals if x >= v) >= math.ceil((1 - q - 0.01) * n)
