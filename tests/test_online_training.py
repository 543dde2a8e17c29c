import math

import numpy as np
import pytest
from test_streaming import _arrive, _forget_last_commit, _split_table

from tripfit.streaming import online


def test_days_equal_plain_steps_whatever_the_order_and_restarts(spark, odd_dir, scratch):
    staged = _split_table(odd_dir, "taxi_trips", scratch, 3)
    state = f"{scratch}/state"
    _arrive(staged[:2], scratch, "taxi_trips")
    online.online_training(spark, scratch, state, 1)
    _forget_last_commit(state)
    _arrive(staged[2:], scratch, "taxi_trips")
    got = sorted(online.online_training(spark, scratch, state, 1).collect(), key=lambda r: r["day"])

    days = {}
    for r in spark.read.parquet(f"{odd_dir}/taxi_trips.parquet").collect():
        places = [r["pickup_latitude"], r["dropoff_latitude"], r["pickup_longitude"], r["dropoff_longitude"]]
        if r["trip_duration"] is not None and all(x is not None and math.isfinite(x) for x in places):
            row = (abs(places[1] - places[0]), abs(places[3] - places[2]), 1.0, r["trip_duration"])
            days.setdefault(r["received_at"].date(), []).append(row)
    v = np.array([0.0, 0.0, 1.0])
    assert [r["day"] for r in got] == sorted(days)
    for t, row in enumerate(got, start=1):
        rows = np.array(days[row["day"]])
        errors = rows[:, 3] - rows[:, :3] @ v
        assert (row["t"], row["n"]) == (t, len(rows))
        assert row["rmse"] == pytest.approx(math.sqrt(np.mean(errors**2)), rel=1e-9)
        assert row["mae"] == pytest.approx(np.mean(np.abs(errors)), rel=1e-9)
        v = v + 0.11 / math.sqrt(t) * rows[:, :3].T @ errors / len(rows)
        assert [*row["weights"], row["intercept"]] == pytest.approx(v.tolist(), rel=1e-9)
    model = online.latest_model(spark, state)
    assert [*model["weights"], model["intercept"]] == pytest.approx(v.tolist(), rel=1e-9)
