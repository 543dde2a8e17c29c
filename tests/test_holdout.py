"""Refit, holdout scoring, per-hour errors, the descent trace and the learning curve."""

import math

import pytest
from pyspark.sql import functions as F

from test_fits import brute_descent
from tripfit.operators import examples as X
from tripfit.plans import fits, holdout, tuning
from tripfit.sources import tables


def _split_rows(spark, base):
    split = X.with_split(X.trip_examples(tables.load(spark, base, tables.TRIPS)))
    return [(r["row_id"], r["label"], r["lat_dist"], r["long_dist"], r["is_train"]) for r in split.collect()]


def test_refit_is_the_best_configuration_on_all_training_rows(spark, sf_small):
    best = tuning.best_params(spark, sf_small).collect()[0]
    refit = tuning.refit_model(spark, sf_small).collect()[0]
    train = [r[:4] for r in _split_rows(spark, sf_small) if r[4]]
    w, b, its = brute_descent(sorted(train), best["step"], best["batch_fraction"], best["reg_type"],
                              best["reg_param"])
    assert refit["config_no"] == best["config_no"] and refit["n_train"] == len(train)
    assert list(refit["features"]) == ["lat_dist", "long_dist"]
    assert list(refit["weights"]) == pytest.approx(w, rel=1e-9, abs=1e-9)
    assert refit["intercept"] == pytest.approx(b, rel=1e-9) and refit["iterations"] == its


def test_holdout_predictions_and_hourly_errors(spark, sf_small):
    refit = tuning.refit_model(spark, sf_small).collect()[0]
    w, b = list(refit["weights"]), refit["intercept"]
    hold = {r[0]: r for r in _split_rows(spark, sf_small) if not r[4]}
    preds = {r["row_id"]: r for r in holdout.holdout_predictions(spark, sf_small).collect()}
    assert set(preds) == set(hold)
    for rid, r in preds.items():
        h = hold[rid]
        p = w[0] * h[2] + w[1] * h[3] + b
        assert r["label"] == h[1]
        assert r["prediction"] == pytest.approx(p, rel=1e-12)
        assert r["residual"] == pytest.approx(h[1] - p, rel=1e-9, abs=1e-9)

    hours = {r["row_id"]: r["pickup_datetime"].hour
             for r in tables.load(spark, sf_small, tables.TRIPS).select("row_id", "pickup_datetime").collect()}
    by_hour = {}
    for rid, r in preds.items():
        by_hour.setdefault(hours[rid], []).append(r)
    got = {r["hour"]: r for r in holdout.metrics_by_hour(spark, sf_small).collect()}
    assert set(got) == set(by_hour)
    for hour, rs in by_hour.items():
        g = got[hour]
        assert g["n"] == len(rs)
        assert g["rmse"] == pytest.approx(math.sqrt(sum(r["residual"] ** 2 for r in rs) / len(rs)), rel=1e-9)
        assert g["mae"] == pytest.approx(sum(abs(r["residual"]) for r in rs) / len(rs), rel=1e-9)
        assert g["mean_label"] == pytest.approx(sum(r["label"] for r in rs) / len(rs), rel=1e-9)


def test_trace_ends_at_the_fit_and_reports_training_loss(spark, sf_small):
    trace = sorted(fits.gd_trace(spark, sf_small).collect(), key=lambda r: r["t"])
    fit = fits.gd_fit(spark, sf_small).collect()[0]
    assert [r["t"] for r in trace] == list(range(1, fit["iterations"] + 1))
    assert list(trace[-1]["weights"]) == pytest.approx(list(fit["weights"]), rel=1e-12)
    train = [r for r in _split_rows(spark, sf_small) if r[4]]
    for r in (trace[0], trace[len(trace) // 2], trace[-1]):
        w, b = r["weights"], r["intercept"]
        mse = sum((w[0] * x[2] + w[1] * x[3] + b - x[1]) ** 2 for x in train) / len(train)
        assert r["train_mse"] == pytest.approx(mse, rel=1e-9)


def test_min_cv_loss_and_running_mae_follow_the_grid(spark, sf_small):
    rows = sorted(tuning.grid_search(spark, sf_small).collect(), key=lambda r: r["config_no"])
    got = tuning.min_cv_loss(spark, sf_small).collect()[0]
    finite = [r["rmse"] for r in rows if r["finite"]]
    assert (got["n_configs"], got["n_finite"]) == (len(rows), len(finite))
    assert got["min_rmse"] == pytest.approx(min(finite), rel=1e-12)
    running = {r["config_no"]: r["mae_running"] for r in tuning.mae_running(spark, sf_small).collect()}
    total = 0.0
    for i, r in enumerate(rows, start=1):
        total += r["mae"]
        assert running[r["config_no"]] == pytest.approx(total / i, rel=1e-12)


def test_distance_bands_cover_every_holdout_row(spark, odd_dir):
    from tripfit.plans import features

    km = {r["row_id"]: r["haversine_km"] for r in features.haversine(spark, odd_dir).collect()}
    preds = holdout.holdout_predictions(spark, odd_dir).collect()
    edges = list(holdout.DISTANCE_BAND_EDGES_KM)
    bands = {}
    for r in preds:
        d = km[r["row_id"]]
        i = max(j for j, e in enumerate(edges) if d >= e)
        hi = edges[i + 1] if i + 1 < len(edges) else None
        bands.setdefault((edges[i], hi), []).append((r, d))
    got = {(r["band_from_km"], r["band_to_km"]): r for r in holdout.metrics_by_distance(spark, odd_dir).collect()}
    assert set(got) == set(bands)
    assert sum(r["n"] for r in got.values()) == len(preds)
    for key, rs in bands.items():
        g = got[key]
        assert g["n"] == len(rs)
        assert g["rmse"] == pytest.approx(math.sqrt(sum(r["residual"] ** 2 for r, _ in rs) / len(rs)), rel=1e-9)
        assert g["mae"] == pytest.approx(sum(abs(r["residual"]) for r, _ in rs) / len(rs), rel=1e-9)
        assert g["mean_km"] == pytest.approx(sum(d for _, d in rs) / len(rs), rel=1e-9)
