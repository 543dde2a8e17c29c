"""Feature, split and summary jobs over the trip table.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their names; the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.functions.hashing import DEFAULT_SEED
from tripfit.operators import examples as X
from tripfit.sources import tables


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, tables.TRIPS)


# Usable examples and the split, shared by the SQL statements below.
EXAMPLES_CTE = """
ex AS (
  SELECT row_id,
         CAST(trip_duration AS DOUBLE) AS label,
         abs(dropoff_latitude - pickup_latitude) AS lat_dist,
         abs(dropoff_longitude - pickup_longitude) AS long_dist,
         CAST(('0x' || substr(md5('split:42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT)
           < 3435973836 AS is_train
  FROM taxi_trips
  WHERE trip_duration IS NOT NULL
    AND isfinite(pickup_longitude) AND isfinite(pickup_latitude)
    AND isfinite(dropoff_longitude) AND isfinite(dropoff_latitude)
)"""


def trip_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable trips as regression examples: row_id, label, lat_dist, long_dist."""
    return X.trip_examples(_trips(spark, base_dir))


TRIP_FEATURES_SQL = f"WITH {EXAMPLES_CTE} SELECT row_id, label, lat_dist, long_dist FROM ex"


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable trips with the features packed into one vector [lat_dist, long_dist]."""
    return X.feature_vectors(X.trip_examples(_trips(spark, base_dir)))


FEATURE_VECTORS_SQL = f"WITH {EXAMPLES_CTE} SELECT row_id, label, [lat_dist, long_dist] AS features FROM ex"


def haversine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle distance in km between pickup and drop-off, for every trip."""
    return X.haversine_distances(_trips(spark, base_dir))


HAVERSINE_SQL = """
WITH r AS (
  SELECT row_id,
         radians(pickup_latitude) AS p1, radians(dropoff_latitude) AS p2,
         radians(dropoff_longitude) - radians(pickup_longitude) AS dl
  FROM taxi_trips),
a AS (
  SELECT row_id,
         pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2) AS a
  FROM r)
SELECT row_id,
       2 * 6371.0 * atan2(sqrt(CASE WHEN isnan(a) THEN a WHEN a > 1 THEN 1.0 ELSE a END),
                          sqrt(1 - CASE WHEN isnan(a) THEN a WHEN a > 1 THEN 1.0 ELSE a END))
         AS haversine_km
FROM a
"""


def manhattan_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable trips with lat/long differences, their Manhattan sum and passengers."""
    return X.manhattan_examples(_trips(spark, base_dir))


MANHATTAN_FEATURES_SQL = """
SELECT row_id, CAST(trip_duration AS DOUBLE) AS label,
       abs(dropoff_latitude - pickup_latitude) AS lat_dist,
       abs(dropoff_longitude - pickup_longitude) AS long_dist,
       abs(dropoff_latitude - pickup_latitude) + abs(dropoff_longitude - pickup_longitude) AS manhattan_dist,
       CAST(passenger_count AS DOUBLE) AS passengers
FROM taxi_trips
WHERE trip_duration IS NOT NULL
  AND isfinite(pickup_longitude) AND isfinite(pickup_latitude)
  AND isfinite(dropoff_longitude) AND isfinite(dropoff_latitude)
"""


def train_test_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """row_id and is_train for every usable trip, by a seeded hash of row_id."""
    return X.with_split(X.trip_examples(_trips(spark, base_dir)), seed=seed).select("row_id", "is_train")


TRAIN_TEST_SPLIT_SQL = f"WITH {EXAMPLES_CTE} SELECT row_id, is_train FROM ex"


def kfold_split(spark: SparkSession, base_dir: str, k: int = X.DEFAULT_FOLDS) -> DataFrame:
    """row_id and fold = row_id mod k (non-negative) for every training row."""
    s = X.split_examples(X.trip_examples(_trips(spark, base_dir)), k=k)
    return s.where("is_train").select("row_id", "fold")


KFOLD_SPLIT_SQL = f"WITH {EXAMPLES_CTE} SELECT row_id, CAST(((row_id % 10) + 10) % 10 AS INTEGER) AS fold FROM ex WHERE is_train"


def random_folds(spark: SparkSession, base_dir: str, k: int = X.DEFAULT_FOLDS) -> DataFrame:
    """row_id and fold = H('fold') mod k for every training row."""
    s = X.split_examples(X.trip_examples(_trips(spark, base_dir)), k=k, randomized_folds=True)
    return s.where("is_train").select("row_id", "fold")


RANDOM_FOLDS_SQL = f"""WITH {EXAMPLES_CTE}
SELECT row_id,
       CAST(CAST(('0x' || substr(md5('fold:42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10 AS INTEGER) AS fold
FROM ex WHERE is_train"""


def split_summary(spark: SparkSession, base_dir: str, k: int = X.DEFAULT_FOLDS) -> DataFrame:
    """Rows per training fold and in the holdout; fails naming an empty part."""
    s = X.split_examples(X.trip_examples(_trips(spark, base_dir)), k=k)
    counts = X.split_counts(s, k).collect()
    return spark.createDataFrame([(r["is_train"], r["fold"], r["rows"]) for r in counts],
                                 "is_train boolean, fold int, rows long")


SPLIT_SUMMARY_SQL = f"""WITH {EXAMPLES_CTE}
SELECT is_train, CASE WHEN is_train THEN CAST(((row_id % 10) + 10) % 10 AS INTEGER) END AS fold,
       count(*) AS rows
FROM ex GROUP BY ALL"""


def _moments(df: DataFrame, cols: list[str]) -> dict:
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_samp(c).alias(f"{c}__s")]
    return df.agg(*aggs).collect()[0].asDict()


def standardize_examples(split: DataFrame, cols: list[str], out_names: list[str]) -> DataFrame:
    """Replace each feature by (x - m) / s with m, s from training rows only.

    The statistics are one small aggregate over training rows; when s is
    0 or undefined the standardised value is 0.
    """
    stats = _moments(split.where(F.col("is_train")), cols)
    out = split
    for c, name in zip(cols, out_names):
        m, s = stats[f"{c}__m"], stats[f"{c}__s"]
        if m is None or s is None or s == 0 or s != s:
            z = F.lit(0.0)
        else:
            z = (F.col(c) - F.lit(m)) / F.lit(s)
        out = out.withColumn(name, z)
    return out


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance features standardised with training-row statistics."""
    s = X.with_split(X.trip_examples(_trips(spark, base_dir)))
    z = standardize_examples(s, ["lat_dist", "long_dist"], ["lat_z", "long_z"])
    return z.select("row_id", "is_train", "label", "lat_z", "long_z")


STANDARDIZE_SQL = f"""WITH {EXAMPLES_CTE},
st AS (SELECT avg(lat_dist) AS ml, stddev_samp(lat_dist) AS sl,
              avg(long_dist) AS mo, stddev_samp(long_dist) AS so FROM ex WHERE is_train)
SELECT row_id, is_train, label,
       CASE WHEN sl IS NULL OR sl = 0 THEN 0.0 ELSE (lat_dist - ml) / sl END AS lat_z,
       CASE WHEN so IS NULL OR so = 0 THEN 0.0 ELSE (long_dist - mo) / so END AS long_z
FROM ex, st"""


SUMMARY_FEATURES = ("label", "lat_dist", "long_dist", "manhattan_dist", "haversine_km", "passengers")


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each candidate feature over training rows.

    All six summaries come from one aggregation; ``stack`` turns the wide
    result row into one row per feature.
    """
    trips = _trips(spark, base_dir)
    rows = X.with_split(
        trips.where(feat.usable_trip()).select(
            "row_id",
            F.col("trip_duration").cast("double").alias("label"),
            feat.lat_dist().alias("lat_dist"),
            feat.long_dist().alias("long_dist"),
            feat.manhattan_dist().alias("manhattan_dist"),
            feat.haversine_km().alias("haversine_km"),
            F.col("passenger_count").cast("double").alias("passengers"),
        )
    ).where("is_train")
    aggs = []
    for c in SUMMARY_FEATURES:
        aggs += [
            F.count(c).alias(f"{c}_n"), F.avg(c).alias(f"{c}_mean"),
            F.stddev_samp(c).alias(f"{c}_sd"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"),
        ]
    wide = rows.agg(*aggs)
    stack_args = ", ".join(
        f"'{c}', {c}_n, {c}_mean, {c}_sd, {c}_min, {c}_max" for c in SUMMARY_FEATURES
    )
    return wide.selectExpr(
        f"stack({len(SUMMARY_FEATURES)}, {stack_args}) AS (feature, n, mean, stddev, min, max)"
    )


FEATURE_SUMMARY_SQL = f"""WITH {EXAMPLES_CTE},
t AS (
  SELECT e.label, e.lat_dist, e.long_dist, e.lat_dist + e.long_dist AS manhattan_dist,
         2 * 6371.0 * atan2(sqrt(least(a.a, 1.0)), sqrt(1 - least(a.a, 1.0))) AS haversine_km,
         CAST(t.passenger_count AS DOUBLE) AS passengers
  FROM ex e JOIN taxi_trips t USING (row_id)
  CROSS JOIN LATERAL (SELECT
      pow(sin((radians(t.dropoff_latitude) - radians(t.pickup_latitude)) / 2), 2)
      + cos(radians(t.pickup_latitude)) * cos(radians(t.dropoff_latitude))
        * pow(sin((radians(t.dropoff_longitude) - radians(t.pickup_longitude)) / 2), 2) AS a) a
  WHERE e.is_train)
SELECT 'label' AS feature, count(label) AS n, avg(label) AS mean, stddev_samp(label) AS stddev, min(label) AS min, max(label) AS max FROM t
UNION ALL SELECT 'lat_dist', count(lat_dist), avg(lat_dist), stddev_samp(lat_dist), min(lat_dist), max(lat_dist) FROM t
UNION ALL SELECT 'long_dist', count(long_dist), avg(long_dist), stddev_samp(long_dist), min(long_dist), max(long_dist) FROM t
UNION ALL SELECT 'manhattan_dist', count(manhattan_dist), avg(manhattan_dist), stddev_samp(manhattan_dist), min(manhattan_dist), max(manhattan_dist) FROM t
UNION ALL SELECT 'haversine_km', count(haversine_km), avg(haversine_km), stddev_samp(haversine_km), min(haversine_km), max(haversine_km) FROM t
UNION ALL SELECT 'passengers', count(passengers), avg(passengers), stddev_samp(passengers), min(passengers), max(passengers) FROM t
"""
