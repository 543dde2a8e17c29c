"""The tuned model under other training sets: as of each month, on growing prefixes, on other splits.

Each job takes one pass for the sums of all its training sets (:mod:`tripfit.operators.cuts`) and one
to score their models.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.operators import cuts as C
from tripfit.operators import descent as D
from tripfit.operators import examples as X
from tripfit.operators import scoring as S
from tripfit.operators.grids import valid_configs
from tripfit.operators.prefix import key_at_ranks
from tripfit.sources import tables

FEATURES = X.DISTANCE_FEATURES
DEFAULT_GRID = "default"
LEARNING_CURVE_SIZES = (1_000, 10_000, 50_000, 100_000, 500_000, 1_000_000, None)
SPREAD_SEEDS = tuple(range(42, 52))
PARAMETERS = "step double, batch_fraction double, reg_type string, reg_param double"


def _parameters(winner: C.Winner | None) -> tuple:
    if winner is None:
        return (None,) * 4
    c = winner.config
    return c.step, c.batch_fraction, c.reg_type, c.reg_param


def _model_errors(rows: DataFrame, models: list[tuple], key: str) -> dict:
    """rmse and mae by ``key``, and the rmse of a constant, of models (key, weights, intercept, constant).

    There is one model for each cut, so they are few whatever the size of the data.
    """
    if not models:
        return {}
    kind = f"{key} int, weights array<double>, intercept double, constant double"
    table = F.broadcast(rows.sparkSession.createDataFrame(models, kind))
    scored = rows.join(table, key).select(
        key, "label", (F.col("label") - F.col("constant")).alias("off"), S.linear_prediction(FEATURES).alias("prediction"))
    errors = scored.groupBy(key).agg(*S.error_metrics(), F.sqrt(F.avg(F.col("off") * F.col("off"))).alias("constant_rmse"))
    return {r[key]: r for r in errors.collect()}


# ---- month by month -------------------------------------------------------
def _month_number(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time) - 1


def backtest_months(spark: SparkSession, trips: DataFrame, configs: Sequence[D.Config],
                    k: int = X.DEFAULT_FOLDS) -> DataFrame:
    """One row per month of pickups: the model tuned on what was known before, scored on the month."""
    known = F.when(F.col("pickup_datetime").isNotNull() & F.col("received_at").isNotNull(),
                   _month_number(F.greatest("pickup_datetime", "received_at")) + 1)
    rows = trips.where(feat.usable_trip()).select(
        "row_id", F.col("trip_duration").cast("double").alias("label"),
        feat.lat_dist().alias("lat_dist"), feat.long_dist().alias("long_dist"),
        _month_number(F.col("pickup_datetime")).alias("month"), (known * k + X.fold_column(k=k)).alias("part"))
    rows = D.with_batch_hashes(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tested = {r["month"]: r["count"] for r in rows.where("month IS NOT NULL").groupBy("month").count().collect()}
        sums = D.gradient_sums(rows.where("part IS NOT NULL"), FEATURES, C.fractions_of(configs), group_col="part")
        found, models, sizes = {}, [], {}
        for month in sorted(tested):
            before = C.fold_sums(sums, k, lambda known_from: known_from <= month)
            sizes[month] = sum(C.row_counts(before))
            winner = found[month] = C.tuned(before, configs)
            if winner:
                _, c, n, _ = D._unpack(before.total_sums()[1], len(FEATURES))
                models.append((month, winner.fit.weights, winner.fit.intercept, float(c[-1] / n)))
        errors = _model_errors(rows, models, "month")
    finally:
        rows.unpersist()
    out = []
    for month, winner in found.items():
        e = errors.get(month)
        out.append((date(month // 12, month % 12 + 1, 1), sizes[month], tested[month], winner and winner.cv_rmse,
                    *_parameters(winner), *([e["rmse"], e["mae"], e["constant_rmse"]] if e else [None] * 3)))
    return spark.createDataFrame(out, f"month date, n_train long, n_test long, cv_rmse double, {PARAMETERS}, "
                                      "rmse double, mae double, constant_rmse double")


def monthly_backtest(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID) -> DataFrame:
    """How the tuned model would have done in each month, trained only on trips received before it."""
    configs, _ = valid_configs(tables.load(spark, base_dir, tables.GRIDS), grid)
    return backtest_months(spark, tables.load(spark, base_dir, tables.TRIPS), configs)


# ---- growing prefixes -----------------------------------------------------
def run_learning_curve(spark: SparkSession, examples: DataFrame, grids: DataFrame, grid: str = DEFAULT_GRID,
                       sizes: Sequence[int | None] = LEARNING_CURVE_SIZES, k: int = X.DEFAULT_FOLDS) -> DataFrame:
    """The tune-refit-score job on each prefix of ``examples`` by row_id.

    Size None means all rows.  A row keeps its split and fold in every cut, since both come from its
    key.  A cut with an empty fold or holdout, or without a finite configuration, has no figures.
    """
    configs, _ = valid_configs(grids, grid)
    rows = D.with_batch_hashes(X.split_examples(examples, k=k)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = rows.count()
        at = key_at_ranks(rows, "row_id", [n for n in sizes if n is not None and n < total])
        bounds = sorted(set(at.values()))
        cut_of = {n: bounds.index(at[n]) if n in at else len(bounds) for n in sizes}
        later = [(F.col("row_id") > bound).cast("int") for bound in bounds]
        ranged = rows.withColumn("range", sum(later, F.lit(0)))
        train = ranged.where("is_train").withColumn("part", F.col("range") * k + F.col("fold"))
        sums = D.gradient_sums(train, FEATURES, C.fractions_of(configs), group_col="part")
        holdout = ranged.where("NOT is_train")
        held = {r["range"]: r["count"] for r in holdout.groupBy("range").count().collect()}
        found = {}
        for cut in set(cut_of.values()):
            scored = any(place <= cut for place in held)
            found[cut] = C.tuned(C.fold_sums(sums, k, lambda place: place <= cut), configs) if scored else None
        models = [(cut, w.fit.weights, w.fit.intercept, 0.0) for cut, w in found.items() if w]
        # A holdout row counts in its own range's cut and in all larger ones.
        cuts = F.explode(F.sequence(F.col("range"), F.lit(len(bounds)))).alias("cut")
        errors = _model_errors(holdout.select("label", *FEATURES, cuts), models, "cut")
    finally:
        rows.unpersist()
    out = []
    for n in sizes:
        winner, e = found[cut_of[n]], errors.get(cut_of[n])
        out.append((n, n if n in at else total, winner and winner.cv_rmse, e and e["rmse"], e and e["mae"],
                    *_parameters(winner)))
    return spark.createDataFrame(out, f"size long, n_rows long, cv_rmse double, rmse double, mae double, {PARAMETERS}")


def learning_curve(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID) -> DataFrame:
    """Holdout error and winner of the tuned job on growing prefixes of the usable trips."""
    trips = tables.load(spark, base_dir, tables.TRIPS)
    return run_learning_curve(spark, X.trip_examples(trips), tables.load(spark, base_dir, tables.GRIDS), grid)


# ---- other splits ---------------------------------------------------------
def seed_spread(spark: SparkSession, examples: DataFrame, configs: Sequence[D.Config],
                seeds: Sequence[int] = SPREAD_SEEDS, k: int = X.DEFAULT_FOLDS) -> DataFrame:
    """The tune-refit-score job on one random split per seed; each row takes part in all of them."""
    trains = [X.is_train_column(seed=seed) for seed in seeds]
    parts = [F.when(train, F.lit(i * k) + X.fold_column(k=k)) for i, train in enumerate(trains)]
    held = [F.when(~train, F.lit(i)) for i, train in enumerate(trains)]
    rows = examples.select(
        "row_id", "label", *FEATURES, F.array_compact(F.array(*parts)).alias("parts"),
        F.array_compact(F.array(*held)).alias("held"))
    rows = D.with_batch_hashes(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = rows.count()
        sums = D.gradient_sums(rows, FEATURES, C.fractions_of(configs), group_col="parts")
        of_seed = [C.fold_sums(sums, k, lambda place, i=i: place == i) for i in range(len(seeds))]
        n_train = [sum(C.row_counts(x)) for x in of_seed]
        found = [C.tuned(x, configs) if n < total else None for x, n in zip(of_seed, n_train)]
        models = [(i, w.fit.weights, w.fit.intercept, 0.0) for i, w in enumerate(found) if w]
        errors = _model_errors(rows.select("label", *FEATURES, F.explode("held").alias("place")), models, "place")
    finally:
        rows.unpersist()
    out = []
    for i, (seed, winner) in enumerate(zip(seeds, found)):
        e = errors.get(i)
        out.append((seed, n_train[i], total - n_train[i], winner and winner.cv_rmse, e and e["rmse"], e and e["mae"],
                    *_parameters(winner)))
    return spark.createDataFrame(out, "seed int, n_train long, n_holdout long, cv_rmse double, rmse double, "
                                      f"mae double, {PARAMETERS}")


def split_seed_spread(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID,
                      seeds: Sequence[int] = SPREAD_SEEDS) -> DataFrame:
    """How much the tuned model's holdout error varies between random splits of the same trips."""
    configs, _ = valid_configs(tables.load(spark, base_dir, tables.GRIDS), grid)
    return seed_spread(spark, X.trip_examples(tables.load(spark, base_dir, tables.TRIPS)), configs, seeds)
