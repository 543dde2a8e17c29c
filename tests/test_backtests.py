import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tripfit.operators import examples as X
from tripfit.operators import prefix
from tripfit.operators.grids import valid_configs
from tripfit.plans import backtests as B
from tripfit.plans import tuning
from tripfit.sources import tables


def _configs(spark, base):
    return valid_configs(tables.load(spark, base, tables.GRIDS), "default")[0]


def _same_winner(row, best):
    assert row["cv_rmse"] == pytest.approx(best["rmse"], rel=1e-9)
    assert [row[c] for c in ("step", "batch_fraction", "reg_type", "reg_param")] == [
        best[c] for c in ("step", "batch_fraction", "reg_type", "reg_param")]


def test_each_prefix_equals_a_run_of_its_own(spark, sf_small):
    examples = X.trip_examples(tables.load(spark, sf_small, tables.TRIPS))
    grids = tables.load(spark, sf_small, tables.GRIDS)
    curve = B.run_learning_curve(spark, examples, grids, sizes=(3, 150, 400, 10**6, None)).collect()
    ids = sorted(r["row_id"] for r in examples.select("row_id").collect())
    assert [(r["size"], r["n_rows"]) for r in curve] == [
        (3, 3), (150, 150), (400, 400), (10**6, len(ids)), (None, len(ids))]
    assert tuple(curve[0])[2:] == (None,) * 7
    assert tuple(curve[3])[2:] == tuple(curve[4])[2:]
    for row in (curve[1], curve[2], curve[4]):
        cut = examples.where(F.col("row_id") <= ids[row["n_rows"] - 1])
        run = tuning.TuningRun(spark, cut, _configs(spark, sf_small))
        best = run.best()
        _same_winner(row, best)
        residuals = [r["label"] - r["prediction"] for r in run.holdout_scored(run.refit(best["config_no"])).collect()]
        run.release()
        assert row["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in residuals) / len(residuals)), rel=1e-9)
        assert row["mae"] == pytest.approx(sum(map(abs, residuals)) / len(residuals), rel=1e-9)


def test_each_month_equals_a_run_on_what_was_known(spark, sf_small):
    trips = tables.load(spark, sf_small, tables.TRIPS)
    rows = sorted(B.monthly_backtest(spark, sf_small).collect(), key=lambda r: r["month"])
    assert [r["month"] for r in rows] == [date(2016, m, 1) for m in range(1, 7)]
    assert rows[0]["n_train"] == 0 and tuple(rows[0])[3:] == (None,) * 8
    for row in (rows[1], rows[5]):
        start = F.lit(datetime(row["month"].year, row["month"].month, 1)).cast("timestamp_ntz")
        known = X.trip_examples(trips.where((F.col("pickup_datetime") < start) & (F.col("received_at") < start)))
        month = X.trip_examples(trips.where(F.trunc("pickup_datetime", "month") == F.lit(row["month"]))).collect()
        labels = [r["label"] for r in known.collect()]
        assert (row["n_train"], row["n_test"]) == (len(labels), len(month))
        run = tuning.TuningRun(spark, known, _configs(spark, sf_small), train_fraction=1.0, require_parts=False)
        best = run.best()
        fit = run.refit(best["config_no"])
        run.release()
        _same_winner(row, best)
        errors = [r["label"] - fit.weights[0] * r["lat_dist"] - fit.weights[1] * r["long_dist"] - fit.intercept for r in month]
        off = [r["label"] - sum(labels) / len(labels) for r in month]
        assert row["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)), rel=1e-9)
        assert row["mae"] == pytest.approx(sum(map(abs, errors)) / len(errors), rel=1e-9)
        assert row["constant_rmse"] == pytest.approx(math.sqrt(sum(e * e for e in off) / len(off)), rel=1e-9)


def test_a_seed_stands_alone_and_42_is_the_holdout_report(spark, sf_small):
    report = tuning.holdout_report(spark, sf_small).collect()[0]
    several = B.split_seed_spread(spark, sf_small, seeds=(42, 43, 44)).collect()
    assert [r["seed"] for r in several] == [42, 43, 44]
    assert len({r["rmse"] for r in several}) == 3
    for name in ("cv_rmse", "rmse", "mae", "step", "batch_fraction", "reg_param"):
        assert several[0][name] == pytest.approx(report[name], rel=1e-9)
    assert several[0]["reg_type"] == report["reg_type"]
    alone = B.split_seed_spread(spark, sf_small, seeds=(44,)).collect()[0]
    assert tuple(alone)[:3] == tuple(several[2])[:3]
    assert alone["rmse"] == pytest.approx(several[2]["rmse"], rel=1e-9)


def test_an_empty_part_leaves_a_seed_without_figures(spark, sf_small):
    few = X.trip_examples(tables.load(spark, sf_small, tables.TRIPS)).limit(4)
    rows = B.seed_spread(spark, few, _configs(spark, sf_small), seeds=(1, 2)).collect()
    assert all(r["n_train"] + r["n_holdout"] == 4 and tuple(r)[3:] == (None,) * 7 for r in rows)


def test_ranks_of_keys_further_apart_than_a_long(spark):
    keys = [-(2**63), -5, 2**53 + 1, 2**53 + 2, 2**53 + 3, 2**63 - 1]
    got = prefix.key_at_ranks(spark.createDataFrame([(k,) for k in keys], "k long"), "k", range(1, 7), buckets=16)
    assert [got[r] for r in range(1, 7)] == keys
