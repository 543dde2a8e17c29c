"""Report files that jobs append to, the whole job from raw lines, and the scaled ridge search."""

import csv
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripfit.operators import examples as X
from tripfit.operators.grids import valid_configs
from tripfit.plans import csv_jobs, fits, tuning
from tripfit.sources import tables


def _written(folder):
    return [row for part in sorted(Path(folder).glob("*.csv")) for row in csv.reader(part.open())]


def _same(texts, row):
    for text, value in zip(texts, row, strict=True):
        if isinstance(value, float):
            assert float(text) == pytest.approx(value, rel=1e-12)
        else:
            assert text == ("" if value is None else str(value).lower() if isinstance(value, bool) else str(value))


def test_reports_are_appended_as_csv(spark, sf_small, scratch):
    holdout, cv = f"{scratch}/holdout", f"{scratch}/cv"
    rows = [tuning.run_holdout_report(spark, sf_small, input_name=name, report_dir=holdout, cv_report_dir=cv).first()
            for name in ("first", "second")]
    written = {texts[0]: texts for texts in _written(holdout)}
    assert set(written) == {"first", "second"}
    for row in rows:
        _same(written[row["input_name"]], row)
    search = {(r["step"], r["reg_type"], r["reg_param"]): r for r in tuning.grid_search(spark, sf_small).collect()}
    lines = _written(cv)
    assert len(lines) == 2 * len(search)
    for name, rmse, mse, step, fraction, reg_type, reg_param, _, mae in lines:
        r = search[(float(step), reg_type, float(reg_param))]
        assert name in written and float(fraction) == r["batch_fraction"]
        assert [float(rmse), float(mse), float(mae)] == pytest.approx([r["rmse"], r["mse"], r["mae"]], rel=1e-9)


def test_the_job_from_raw_lines_equals_tuning_on_parsed_trips(spark, sf_small, scratch):
    lines, grids = (tables.load(spark, sf_small, t) for t in (tables.TRIP_LINES, tables.GRIDS))
    row = csv_jobs.run_csv_to_holdout_report(spark, lines, grids, scratch, input_name="lines").first()
    parsed = csv_jobs.parse_trip_csv(spark, sf_small)
    trips = parsed.select("row_id", F.col("trip_duration").cast("double").alias("label"),
                          F.abs(F.col("dropoff_latitude") - F.col("pickup_latitude")).alias("lat_dist"),
                          F.abs(F.col("dropoff_longitude") - F.col("pickup_longitude")).alias("long_dist"))
    run = tuning.TuningRun(spark, trips, valid_configs(grids, "default")[0])
    best = run.best()
    scored = run.holdout_scored(run.refit(best["config_no"])).collect()
    run.release()
    errors = np.array([r["label"] - r["prediction"] for r in scored])
    assert row["input_name"] == "lines" and row["reg_type"] == best["reg_type"]
    got = [row[c] for c in ("cv_rmse", "step", "reg_param", "mse", "mae")]
    assert got == pytest.approx([best["rmse"], best["step"], best["reg_param"], np.mean(errors**2), np.mean(np.abs(errors))])
    _same(_written(f"{scratch}/holdout_report")[0], row)
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.count() == csv_jobs.trip_csv_rejects(spark, sf_small).count()


def test_scaled_ridge_search_equals_plain_fits(spark, sf_small):
    split = X.split_examples(X.trip_examples(tables.load(spark, sf_small, tables.TRIPS))).where("is_train").collect()
    x = np.array([[r["lat_dist"], r["long_dist"]] for r in split])
    y, fold = np.array([r["label"] for r in split]), np.array([r["fold"] for r in split])
    got = {r["reg_param"]: r for r in fits.scaled_ridge_cv(spark, sf_small).collect()}
    assert set(got) == set(fits.SCALED_RIDGE_STRENGTHS)
    for strength, row in got.items():
        errors = []
        for k in range(10):
            a, b = x[fold != k], y[fold != k]
            # Standardised columns and label, then ridge: the penalty is on weights of unit spread.
            z, t = (a - a.mean(0)) / a.std(0), (b - b.mean()) / b.std()
            w = np.linalg.solve(z.T @ z / len(z) + strength / b.std() * np.eye(2), z.T @ t / len(z)) * b.std() / a.std(0)
            p = x[fold == k] @ w + b.mean() - a.mean(0) @ w
            errors.append(np.sqrt(np.mean((y[fold == k] - p) ** 2)))
        assert row["cv_rmse"] == pytest.approx(np.mean(errors), rel=1e-9)
    assert [r["best"] for r in got.values()].count(True) == 1
    assert min(got.values(), key=lambda r: r["cv_rmse"])["best"]
