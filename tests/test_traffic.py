from compare import assert_same

from tripfit.plans import traffic


def test_forecast_matches_its_sql(spark, sf_small, odd_dir):
    for base in (sf_small, odd_dir):
        assert_same(traffic.traffic_aware_forecast(spark, base), base, traffic.TRAFFIC_AWARE_FORECAST_SQL, rel=1e-6)


def test_a_trip_counts_once_known_and_for_two_hours(spark):
    trips = spark.createDataFrame([(0, 100, 2.0), (50, 50, 4.0), (0, traffic.RECENT + 1, 9.0)], "picked_up long, received long, pace double")
    moments = [0, 50, 51, 99, 100, traffic.HOUR, traffic.RECENT, traffic.RECENT + 1, traffic.RECENT + 50, traffic.RECENT + 51]
    got = traffic.with_traffic(spark.createDataFrame([(m,) for m in moments], "at long"), trips).collect()
    found = {r["at"]: (r["recent_trips"], r["traffic"]) for r in got}
    both, second, none = (2, 3.0), (1, 4.0), (0, None)
    want = [none, none, second, second, both, both, both, second, second, none]
    assert {m: (n or 0, t) for m, (n, t) in found.items()} == dict(zip(moments, want))
