"""Grid search, prefix bounds and approximate summaries checked against exact versions."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tripfit.operators import prefix
from tripfit.plans import fits, quality, tuning
from tripfit.sources import tables


def test_grid_search_equals_single_configuration_cross_validation(spark, sf_small):
    grid = {r["config_no"]: r for r in tuning.grid_search(spark, sf_small).collect()}
    # Spot-check one plain, one L1 and one L2 configuration of the grid.
    picks = {}
    for r in sorted(grid.values(), key=lambda r: r["config_no"]):
        picks.setdefault(r["reg_type"], r)
    assert picks
    for r in picks.values():
        folds = fits.cross_validate(spark, sf_small, step=r["step"], batch_fraction=r["batch_fraction"],
                                    reg_type=r["reg_type"], reg_param=r["reg_param"]).collect()
        assert len(folds) == 10
        for metric in ("rmse", "mse", "mae"):
            expected = sum(f[metric] for f in folds) / 10
            if math.isnan(expected):
                assert math.isnan(r[metric])
            else:
                assert r[metric] == pytest.approx(expected, rel=1e-9)


def test_best_params_is_least_finite_rmse_in_grid_order(spark, sf_small):
    rows = sorted(tuning.grid_search(spark, sf_small).collect(), key=lambda r: r["config_no"])
    finite = [r for r in rows if r["finite"]]
    want = min(finite, key=lambda r: (r["rmse"], r["config_no"]))
    got = tuning.best_params(spark, sf_small).collect()[0]
    assert got["config_no"] == want["config_no"]


def test_key_at_ranks_equals_sorted_keys(spark):
    rng = random.Random(7)
    # Made-up keys: a skewed mix of one hot value, repeats, negatives and nulls.
    keys = [5] * 3000 + [rng.randint(-10**9, 10**9) for _ in range(5000)] + list(range(100, 140)) * 7
    rows = [(k,) for k in keys] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k long").repartition(7)
    ordered = sorted(keys)
    ranks = [1, 2, 777, 3000, 4321, len(keys) - 1, len(keys), len(keys) + 1]
    got = prefix.key_at_ranks(df, "k", ranks, buckets=16)
    for r in ranks:
        assert got[r] == (ordered[r - 1] if r <= len(keys) else None), r


def test_approx_distinct_within_five_percent(spark, sf_mid):
    trips = tables.load(spark, sf_mid, tables.TRIPS)
    exact = {r["month"]: r["n"] for r in trips.groupBy(F.trunc("pickup_datetime", "month").alias("month"))
             .agg(F.countDistinct("id").alias("n")).collect()}
    got = {r["month"]: r for r in quality.approx_distinct_trips(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m]["distinct_ids"] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    trips = tables.load(spark, sf_mid, tables.TRIPS).where(F.col("trip_duration").isNotNull())
    values = {}
    for r in trips.select("vendor_id", "trip_duration").collect():
        values.setdefault(r["vendor_id"], []).append(r["trip_duration"])
    for r in quality.approx_duration_quantiles(spark, sf_mid).collect():
        v = sorted(values[r["vendor_id"]])
        n = len(v)
        assert r["n"] == n
        below = sum(1 for x in v if x < r["value"])
        at_most = sum(1 for x in v if x <= r["value"])
        target = r["q"] * n
        # The sketch's rank error is at most n / accuracy; allow one row more for ties.
        slack = n / quality.QUANTILE_ACCURACY + 1
        assert below - slack <= target <= at_most + slack
