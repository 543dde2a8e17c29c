"""Durations of waiting requests from their distance and the traffic at that moment.

Traffic is the mean pace of the trips picked up in the last two hours, as far as they had been received by
then.  A trip therefore counts from the moment it is known until two hours after its pickup.  With +1 at the
first of these times and -1 after the last, the running total at any time is the number of trips that count
then.  Each hour is totalled on its own: a trip enters every hour that it reaches into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.plans.fits import least_squares
from tripfit.sources import tables

HOUR = 3_600_000_000
RECENT = 2 * HOUR


def _micros(time: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {time})")


def with_traffic(moments: DataFrame, trips: DataFrame) -> DataFrame:
    """``moments`` with recent_trips and traffic at the microsecond ``at``; traffic is null without trips.

    ``trips`` has picked_up and received, in microseconds, and pace.  The output rows are those with ``at``.
    """
    since, until = F.greatest(F.col("picked_up") + 1, "received"), F.col("picked_up") + RECENT + 1
    counted = trips.select(since.alias("since"), until.alias("until"), "pace").where("since < until")
    hours = F.explode(F.sequence(F.floor(F.col("since") / HOUR), F.floor(F.col("until") / HOUR)))
    parts = counted.withColumn("hour", hours)
    begins = parts.select("hour", F.greatest("since", F.col("hour") * HOUR).alias("at"), F.lit(1).alias("n"), "pace")
    ends = parts.where(F.floor(F.col("until") / HOUR) == F.col("hour")).select(
        "hour", F.col("until").alias("at"), F.lit(-1).alias("n"), (-F.col("pace")).alias("pace"))
    # Changes at the same moment become one row, so that an hour holds few however many trips it has.
    changes = begins.union(ends).groupBy("hour", "at").agg(F.sum("n").alias("n"), F.sum("pace").alias("pace"))
    rows = changes.withColumn("moment", F.lit(None).cast(moments.select(F.struct("*")).schema[0].dataType)).unionByName(
        moments.select(F.floor(F.col("at") / HOUR).alias("hour"), "at", F.lit(0).cast("long").alias("n"),
                       F.lit(0.0).alias("pace"), F.struct("*").alias("moment")))
    so_far = Window.partitionBy("hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.sum("n").over(so_far)
    totals = rows.select("moment", number.alias("recent_trips"), F.sum("pace").over(so_far).alias("total"))
    traffic = F.when(F.col("recent_trips") > 0, F.col("total") / F.col("recent_trips"))
    return totals.where("moment IS NOT NULL").select("moment.*", "recent_trips", traffic.alias("traffic"))


def forecast_requests(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """id, requested_at, recent_trips, traffic and prediction of every request.

    ln(1 + duration) is fitted by least squares on ln(1 + km) and the traffic at each trip's pickup, over all
    trips that have traffic.  A request without traffic or distance has no prediction.
    """
    distance = F.log1p(feat.finite_or_null(feat.haversine_km()))
    known = trips.where(feat.usable_trip() & (F.col("trip_duration") >= 0)).select(
        _micros("pickup_datetime").alias("at"), _micros("received_at").alias("received"), distance.alias("distance"),
        F.log1p("trip_duration").alias("label")).where("at IS NOT NULL AND distance IS NOT NULL")
    past = known.where("received IS NOT NULL").select(
        F.col("at").alias("picked_up"), "received", (F.col("label") - F.col("distance")).alias("pace"))
    train = with_traffic(known.select("at", "distance", "label"), past).where("traffic IS NOT NULL")
    (a, c), b = least_squares(train, ("distance", "traffic"))
    waiting = requests.select("id", "requested_at", _micros("pickup_datetime").alias("at"), distance.alias("distance"))
    return with_traffic(waiting, past).select(
        "id", "requested_at", "recent_trips", "traffic",
        F.expm1(F.lit(a) * F.col("distance") + F.lit(c) * F.col("traffic") + F.lit(b)).alias("prediction"))


def traffic_aware_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Durations of waiting requests, given the traffic known when each was picked up."""
    requests = tables.load(spark, base_dir, tables.PENDING).dropDuplicates()
    return forecast_requests(requests, tables.load(spark, base_dir, tables.TRIPS))


TRAFFIC_AWARE_FORECAST_SQL = """
WITH k AS (
  SELECT *, CASE WHEN isfinite(a) THEN ln(1 + 2 * 6371.0 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0)))) END AS d
  FROM (SELECT pickup_datetime AS t, received_at, trip_duration, NULL AS id, NULL AS requested_at,
               pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
               + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                 * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2) AS a
        FROM taxi_trips
        WHERE trip_duration >= 0 AND isfinite(pickup_longitude) AND isfinite(pickup_latitude)
          AND isfinite(dropoff_longitude) AND isfinite(dropoff_latitude)
        UNION ALL
        SELECT pickup_datetime, NULL, NULL, id, requested_at,
               pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
               + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                 * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2)
        FROM (SELECT DISTINCT * FROM pending_trips))),
n AS (SELECT row_number() OVER () AS i, * FROM k),
s AS (SELECT n.i, any_value(n.id) AS id, any_value(n.requested_at) AS requested_at, any_value(n.d) AS d,
             any_value(ln(1 + n.trip_duration)) AS y, count(p.t) AS recent_trips, avg(ln(1 + p.trip_duration) - p.d) AS traffic
      FROM n LEFT JOIN (SELECT * FROM k WHERE trip_duration IS NOT NULL) p
        ON p.t >= n.t - INTERVAL 2 HOUR AND p.t < n.t AND p.received_at <= n.t
      GROUP BY n.i),
m AS (SELECT var_pop(d) AS dd, var_pop(traffic) AS tt, covar_pop(d, traffic) AS dt, covar_pop(d, y) AS dy,
             covar_pop(traffic, y) AS ty, avg(d) AS md, avg(traffic) AS mt, avg(y) AS my
      FROM s WHERE y IS NOT NULL AND traffic IS NOT NULL),
w AS (SELECT *, (dy * tt - ty * dt) / (dd * tt - dt * dt) AS a, (ty * dd - dy * dt) / (dd * tt - dt * dt) AS c FROM m)
SELECT id, requested_at, recent_trips, traffic, exp(a * d + c * traffic + my - a * md - c * mt) - 1 AS prediction
FROM s, w WHERE id IS NOT NULL
"""
