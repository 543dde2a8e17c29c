import math

from pyspark.sql import functions as F

from tripfit.plans import learned


def test_learned_model_beats_median_guess_on_holdout(spark, sf_mid):
    preds = learned.learned_duration_model(spark, sf_mid).persist()
    ex = learned.learning_examples(spark.read.parquet(f"{sf_mid}/taxi_trips.parquet"))
    holdout = ex.where(~F.col("is_train")).select("row_id")
    rows = preds.collect()
    assert len(rows) == holdout.count() == len({r["row_id"] for r in rows})
    assert all(r["prediction"] is not None and math.isfinite(r["prediction"]) for r in rows)
    assert learned.median_error_ratio(spark, sf_mid, preds) <= 0.7
    preds.unpersist()


def test_features_use_only_pickup_time_attributes(spark):
    from datetime import datetime

    from tripfit.sources import tables

    # Made-up trips: two rows equal in every pickup attribute, different in the rest.
    pickup = datetime(2016, 3, 1, 8, 15)
    base = (1, "t1", None, pickup)
    tail = (2, -73.98, 40.75, -73.95, 40.78, None)
    a = base + (datetime(2016, 3, 1, 8, 30),) + tail + (900, datetime(2016, 3, 1, 9, 0))
    b = base + (datetime(2016, 3, 2, 8, 30),) + tail + (5, datetime(2016, 4, 1, 9, 0))
    df = spark.createDataFrame([a, b], tables.TRIP_SCHEMA)
    names = list(learned.pickup_features())
    feats = [tuple(r) for r in learned.learning_examples(df).select(*names).collect()]
    assert len(feats) == 2 and feats[0] == feats[1]
    assert all(v is not None for v in feats[0])
