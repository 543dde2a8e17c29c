"""A model that keeps learning from received trips: tested on each day's trips, then trained on them.

The stream only stores each batch's examples, so batches may come in any order and a repeated one
replaces itself.  What a day's step needs are sums over its examples; with these, all steps follow one
after the other, and one more pass scores every day with the model it found.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.operators import descent as D
from tripfit.operators import examples as X
from tripfit.operators import scoring as S
from tripfit.sources import tables
from tripfit.streaming import runner as R

FEATURES = X.DISTANCE_FEATURES
EPOCH = date(1970, 1, 1)
EXAMPLES = "day int, label double, lat_dist double, long_dist double"


def store_examples(trips: DataFrame, out_dir: str) -> None:
    """Streams usable trips into ``out_dir``/examples, each under the day it was received."""
    examples = trips.where(feat.usable_trip() & F.col("received_at").isNotNull()).select(
        F.unix_date(F.to_date("received_at")).alias("day"), F.col("trip_duration").cast("double").alias("label"),
        feat.lat_dist().alias("lat_dist"), feat.long_dist().alias("long_dist"))
    R.run_to_end(examples.writeStream.foreachBatch(
        lambda batch, batch_id: R.write_batch(batch, batch_id, f"{out_dir}/examples")), f"{out_dir}/checkpoint")


def train_by_day(spark: SparkSession, examples: DataFrame, step: float = 0.11) -> DataFrame:
    """One row per day with examples: errors of the model before the day's step, and the model after it."""
    d = len(FEATURES)
    sums = D.gradient_sums(examples, FEATURES, [1.0], iterations=1, group_col="day")
    model = D.Descent(np.array([step]), [None], np.array([0.0]), d, len(sums.groups), tolerance=0.0)
    before, after = [], []
    for t, day in enumerate(sums.groups, start=1):
        before.append((day, model.v[0, :-1].tolist(), float(model.v[0, -1])))
        G, c, n, _ = D._unpack(sums.values[0, 1, t - 1], d)
        model.take(t, G[None], c[None], n[None])
        after.append((day, EPOCH + timedelta(days=day), t, model.v[0, :-1].tolist(), float(model.v[0, -1])))
    models = spark.createDataFrame(before, "day int, weights array<double>, intercept double")
    scored = examples.join(F.broadcast(models), "day").select("day", "label", S.linear_prediction(FEATURES).alias("prediction"))
    errors = scored.groupBy("day").agg(*S.error_metrics()).withColumnRenamed("day", "number")
    steps = spark.createDataFrame(after, "number int, day date, t int, weights array<double>, intercept double")
    return steps.join(errors, "number").select("day", "t", "n", "rmse", "mae", "weights", "intercept")


def latest_model(spark: SparkSession, out_dir: str) -> dict:
    """The saved model after the last day, in the form that requests are scored with."""
    return spark.read.parquet(f"{out_dir}/model").first().asDict()


def online_training(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the received trips, learn from them day by day, and save the latest model.

    Passing the same ``state_dir`` again goes on where the stream stopped.
    """
    out = R.job_dir(spark, "online-training", state_dir)
    store_examples(R.table_stream(spark, base_dir, tables.TRIPS, tables.TRIP_SCHEMA, max_files_per_trigger), out)
    schema = spark.createDataFrame([], EXAMPLES).schema
    days = train_by_day(spark, R.read_batches(spark, f"{out}/examples", schema))
    last = days.select("t", F.array(*map(F.lit, FEATURES)).alias("features"), "weights", "intercept", "day")
    last.orderBy(F.desc("t")).limit(1).write.mode("overwrite").parquet(f"{out}/model")
    return days
