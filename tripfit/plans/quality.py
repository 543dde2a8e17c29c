"""Data-quality and summary jobs over the trip table.

Per-id jobs use hash aggregations, never a window over all rows of an
id, so that an id (or vendor, or month) holding a large share of the rows
is reduced map-side before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.sources import tables
from tripfit.sources.keyed_table import KeyedTable

TRIP_COLUMNS = [f.name for f in tables.TRIP_SCHEMA.fields]
# Columns that make up a trip's content: everything but the arrival bookkeeping.
CONTENT_COLUMNS = [c for c in TRIP_COLUMNS if c not in ("row_id", "received_at")]


def trips_table(spark: SparkSession, path: str, newest: bool = True) -> KeyedTable:
    """The stored trips table at ``path``: one version per trip id, the last received or the first."""
    return KeyedTable(spark, path, tables.TRIP_SCHEMA, "id", ["received_at", "row_id"], newest)


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, tables.TRIPS)


def trip_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of all, usable, unlabelled, badly placed and re-sent trip rows."""
    bad_coord = None
    for c in feat.COORDINATES:
        cond = ~feat.is_finite(c)
        bad_coord = cond if bad_coord is None else bad_coord | cond
    t = _trips(spark, base_dir)
    return t.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(feat.usable_trip(), 1)).alias("usable"),
        F.count(F.when(F.col("trip_duration").isNull(), 1)).alias("null_label"),
        F.count(F.when(bad_coord, 1)).alias("bad_coordinate"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("repeat_rows"),
    )


TRIP_QUALITY_REPORT_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE trip_duration IS NOT NULL AND isfinite(pickup_longitude) AND isfinite(pickup_latitude)
                          AND isfinite(dropoff_longitude) AND isfinite(dropoff_latitude)) AS usable,
       count(*) FILTER (WHERE trip_duration IS NULL) AS null_label,
       count(*) FILTER (WHERE NOT coalesce(isfinite(pickup_longitude) AND isfinite(pickup_latitude)
                          AND isfinite(dropoff_longitude) AND isfinite(dropoff_latitude), false)) AS bad_coordinate,
       count(*) - count(DISTINCT id) AS repeat_rows
FROM taxi_trips
"""


def latest_trips(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the received trips into the trips table, which holds the latest version of each id.

    The table lies in ``table_dir``, by default a new folder below the shared one.  The version with
    the greatest received_at stays, ties go to the greatest row_id.
    """
    table = trips_table(spark, table_dir or tables.fresh_dir(spark, "latest-trips"))
    table.merge(_trips(spark, base_dir))
    return table.rows().select("id", *[c for c in TRIP_COLUMNS if c != "id"])


LATEST_TRIPS_SQL = f"""
SELECT {', '.join(['id'] + [c for c in TRIP_COLUMNS if c != 'id'])}
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, row_id DESC) AS rn
      FROM taxi_trips) WHERE rn = 1
"""


def _micros_between(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


DAY_MICROS = 86_400_000_000


def late_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips received more than a day after pickup, with whole days late."""
    lag = _micros_between("pickup_datetime", "received_at")
    return (
        _trips(spark, base_dir)
        .where(lag > DAY_MICROS)
        .select("row_id", "id", "pickup_datetime", "received_at",
                F.floor(lag / F.lit(DAY_MICROS)).cast("int").alias("days_late"))
    )


LATE_TRIPS_SQL = """
SELECT row_id, id, pickup_datetime, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(pickup_datetime)) / 86400000000) AS INTEGER) AS days_late
FROM taxi_trips
WHERE epoch_us(received_at) - epoch_us(pickup_datetime) > 86400000000
"""


def duplicate_trip_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids received more than once, telling plain re-sends from corrections.

    Two aggregations: by (id, content) and then by id.  Grouping treats
    null as equal to null, as the content comparison requires.
    """
    per_version = _trips(spark, base_dir).groupBy(*CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("c"), F.min("row_id").alias("lo"), F.max("row_id").alias("hi"))
    per_id = per_version.groupBy("id").agg(
        F.sum("c").alias("copies"), F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_row_id"), F.max("hi").alias("last_row_id"))
    return per_id.where(F.col("copies") > 1).select(
        "id", "copies", "versions", "first_row_id", "last_row_id",
        (F.col("versions") > 1).alias("corrected"))


DUPLICATE_TRIP_IDS_SQL = f"""
WITH v AS (SELECT {', '.join(CONTENT_COLUMNS)}, count(*) AS c, min(row_id) AS lo, max(row_id) AS hi
           FROM taxi_trips GROUP BY ALL)
SELECT id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions, min(lo) AS first_row_id,
       max(hi) AS last_row_id, count(*) > 1 AS corrected
FROM v GROUP BY id HAVING sum(c) > 1
"""


def vendor_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vendor: labelled trips, mean/min/max duration and implausible durations."""
    d = F.col("trip_duration")
    return (
        _trips(spark, base_dir).where(d.isNotNull()).groupBy("vendor_id").agg(
            F.count(F.lit(1)).alias("trips"), F.avg(d).alias("mean_duration"),
            F.min(d).alias("min_duration"), F.max(d).alias("max_duration"),
            F.count(F.when((d < 60) | (d > 86000), 1)).alias("implausible"))
    )


VENDOR_DURATION_STATS_SQL = """
SELECT vendor_id, count(*) AS trips, avg(trip_duration) AS mean_duration,
       min(trip_duration) AS min_duration, max(trip_duration) AS max_duration,
       count(*) FILTER (WHERE trip_duration < 60 OR trip_duration > 86000) AS implausible
FROM taxi_trips WHERE trip_duration IS NOT NULL GROUP BY vendor_id
"""

DURATION_QUANTILES = (0.5, 0.9, 0.99)
# Relative rank accuracy of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_duration_quantiles(spark: SparkSession, base_dir: str, qs=DURATION_QUANTILES) -> DataFrame:
    """Median, 90th and 99th percentile duration per vendor from one mergeable sketch pass."""
    d = F.col("trip_duration")
    agg = _trips(spark, base_dir).where(d.isNotNull()).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(d, list(qs), QUANTILE_ACCURACY).alias("vals"))
    return agg.select(
        "vendor_id", F.posexplode("vals").alias("i", "value"), "n"
    ).select(
        "vendor_id", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        "n", F.col("value").cast("long").alias("value"))


def approx_distinct_trips(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct trip ids per pickup month (HyperLogLog++)."""
    return (
        _trips(spark, base_dir)
        .groupBy(F.trunc("pickup_datetime", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"))
    )
