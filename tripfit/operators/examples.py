"""Regression examples from trips: labels, features, splits and folds.

An *example* table has a long key ``row_id``, a double ``label`` and one
double column per feature.  Splits and folds are columns computed from
the key alone, so they never depend on partitioning, order or other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.functions.hashing import DEFAULT_SEED, DEFAULT_TRAIN_FRACTION, key_hash, split_threshold

DISTANCE_FEATURES = ("lat_dist", "long_dist")
DEFAULT_FOLDS = 10


def trip_examples(trips: DataFrame) -> DataFrame:
    """Usable trips as examples: row_id, label, lat_dist, long_dist.

    Trips without a label or with a missing or non-finite coordinate are
    left out; repeated trip ids stay, each under its own row_id.
    """
    return trips.where(feat.usable_trip()).select(
        "row_id",
        F.col("trip_duration").cast("double").alias("label"),
        feat.lat_dist().alias("lat_dist"),
        feat.long_dist().alias("long_dist"),
    )


def manhattan_examples(trips: DataFrame) -> DataFrame:
    """Usable trips with lat/long differences, their sum and the passenger count."""
    return trips.where(feat.usable_trip()).select(
        "row_id",
        F.col("trip_duration").cast("double").alias("label"),
        feat.lat_dist().alias("lat_dist"),
        feat.long_dist().alias("long_dist"),
        feat.manhattan_dist().alias("manhattan_dist"),
        F.col("passenger_count").cast("double").alias("passengers"),
    )


def feature_vectors(examples: DataFrame, features: Sequence[str] = DISTANCE_FEATURES) -> DataFrame:
    """row_id, label and the named feature columns packed into ``features``."""
    return examples.select(
        "row_id", "label", F.array(*[F.col(c).cast("double") for c in features]).alias("features")
    )


def haversine_distances(trips: DataFrame) -> DataFrame:
    """row_id and the great-circle pickup-to-drop-off distance of every trip."""
    return trips.select("row_id", feat.haversine_km().alias("haversine_km"))


def is_train_column(key: str = "row_id", seed: int = DEFAULT_SEED,
                    train_fraction: float = DEFAULT_TRAIN_FRACTION):
    return key_hash("split", key, seed) < F.lit(split_threshold(train_fraction))


def with_split(examples: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED,
               train_fraction: float = DEFAULT_TRAIN_FRACTION) -> DataFrame:
    """Adds ``is_train``: about ``train_fraction`` of rows, chosen by a seeded key hash."""
    return examples.withColumn("is_train", is_train_column(key, seed, train_fraction))


def fold_column(key: str = "row_id", k: int = DEFAULT_FOLDS, randomized: bool = False,
                seed: int = DEFAULT_SEED):
    """Fold of a row: its key modulo k (non-negative), or a seeded hash modulo k."""
    base = key_hash("fold", key, seed) if randomized else F.col(key)
    return F.pmod(base, F.lit(k)).cast("int")


def with_folds(examples: DataFrame, key: str = "row_id", k: int = DEFAULT_FOLDS,
               randomized: bool = False, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``fold`` on training rows and null on holdout rows."""
    return examples.withColumn(
        "fold", F.when(F.col("is_train"), fold_column(key, k, randomized, seed)).cast("int")
    )


def split_examples(examples: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED,
                   train_fraction: float = DEFAULT_TRAIN_FRACTION, k: int = DEFAULT_FOLDS,
                   randomized_folds: bool = False) -> DataFrame:
    """Examples with ``is_train`` and ``fold`` (null for holdout rows)."""
    return with_folds(with_split(examples, key, seed, train_fraction), key, k, randomized_folds, seed)


def split_counts(split: DataFrame, k: int = DEFAULT_FOLDS) -> DataFrame:
    """Rows per fold of the training split and in the holdout, refusing empty parts.

    The counts are one small aggregate; an empty fold or holdout raises a
    ValueError naming it, since a cross-validation over it is meaningless.
    """
    counts = (
        split.groupBy("is_train", "fold").agg(F.count(F.lit(1)).alias("rows"))
    )
    found = {(r["is_train"], r["fold"]): r["rows"] for r in counts.collect()}
    missing = [f"fold {f}" for f in range(k) if found.get((True, f), 0) == 0]
    if found.get((False, None), 0) == 0:
        missing.append("holdout")
    if missing:
        raise ValueError(f"empty cross-validation part(s): {', '.join(missing)}")
    return counts.orderBy(F.col("is_train").desc(), "fold")
