"""Structured Streaming jobs over arriving trips, trip lines and requests.

Each job has a ``start_*`` function that wires a streaming DataFrame to
its sink and state and returns the running query, and a table-level
function of ``(spark, base_dir)`` that streams a stored table through the
job until everything available has been processed and returns the
resulting table.  Passing the same ``state_dir`` again resumes a job: its
checkpoint records which input was consumed and which batches were
committed, so a stop at any point followed by a restart neither loses
nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripfit.plans import csv_jobs, models
from tripfit.plans.quality import trips_table
from tripfit.sources import csv_lines as C
from tripfit.sources import tables
from tripfit.streaming import runner as R

TRIP_COLUMNS = tables.TRIP_SCHEMA.fieldNames()

# ---------------------------------------------------------------------------
# Raw line ingest: parse valid lines into a trips table, quarantine the rest.

PARSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in C.COORDINATE_FIELDS]
    + [T.StructField("trip_duration", T.LongType())]
)
REJECT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
)


def _checked_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields, typed values and reject reason (null when valid)."""
    data = C.classify(lines).where(F.col("kind") == "data")
    return C.with_validation(C.with_fields(data, text="text"))


def start_trip_ingest(lines: DataFrame, out_dir: str) -> StreamingQuery:
    """Streams raw lines into ``out_dir``/trips and ``out_dir``/rejects.

    Each physical line arrives once. A batch that a restart repeats replaces
    its own earlier output, so no state is kept for lines already seen.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = _checked_data_lines(batch).persist()
        R.write_batch(C.typed_trip(checked, "file_name", "line_no"), batch_id, f"{out_dir}/trips")
        rejects = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
        R.write_batch(rejects, batch_id, f"{out_dir}/rejects")
        checked.unpersist()

    return R.run_to_end(lines.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")


def ingested_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    return R.read_batches(spark, f"{out_dir}/trips", PARSED_SCHEMA).drop(R.BATCH_COLUMN)


def ingest_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return R.read_batches(spark, f"{out_dir}/rejects", REJECT_SCHEMA).drop(R.BATCH_COLUMN)


def streaming_trip_ingest(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the trip lines table as a stream; the parsed trips table when done."""
    out = R.job_dir(spark, "trip-ingest", state_dir)
    lines = R.table_stream(spark, base_dir, tables.TRIP_LINES, tables.TRIP_LINE_SCHEMA, max_files_per_trigger)
    start_trip_ingest(lines, out)
    return ingested_trips(spark, out)


STREAMING_TRIP_INGEST_SQL = f"""WITH {csv_jobs.VALID_LINES_CTE}
SELECT DISTINCT file_name, line_no, p[1] AS id,
       CAST(trim(p[6]) AS DOUBLE) AS pickup_longitude, CAST(trim(p[7]) AS DOUBLE) AS pickup_latitude,
       CAST(trim(p[8]) AS DOUBLE) AS dropoff_longitude, CAST(trim(p[9]) AS DOUBLE) AS dropoff_latitude,
       CAST(trim(p[11]) AS BIGINT) AS trip_duration
FROM v WHERE reason IS NULL"""


# ---------------------------------------------------------------------------
# One row per trip id: first received version (dedup) or latest (upsert).

def start_keyed_trips(trips: DataFrame, out_dir: str, newest: bool) -> StreamingQuery:
    """Merges each batch of trips into the table at ``out_dir``/trips.

    The table itself is the state: the stream keeps none, and a batch that a restart repeats changes
    nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        trips_table(batch.sparkSession, f"{out_dir}/trips", newest).merge(batch)

    return R.run_to_end(trips.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")


def _keyed_trips(spark, base_dir, newest, label, state_dir, max_files_per_trigger) -> DataFrame:
    out = R.job_dir(spark, label, state_dir)
    trips = R.table_stream(spark, base_dir, tables.TRIPS, tables.TRIP_SCHEMA, max_files_per_trigger)
    start_keyed_trips(trips, out, newest)
    return trips_table(spark, f"{out}/trips", newest).rows()


def streaming_dedup(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Each trip id once, in its first received version; re-sends are dropped."""
    return _keyed_trips(spark, base_dir, False, "trip-dedup", state_dir, max_files_per_trigger)


STREAMING_DEDUP_SQL = f"""
SELECT {', '.join(TRIP_COLUMNS)}
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, row_id) AS rn FROM taxi_trips)
WHERE rn = 1"""


def streaming_trip_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The trips table kept current by id: a newer version replaces an older one."""
    return _keyed_trips(spark, base_dir, True, "trip-upsert", state_dir, max_files_per_trigger)


STREAMING_TRIP_UPSERT_SQL = f"""
SELECT {', '.join(TRIP_COLUMNS)}
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, row_id DESC) AS rn FROM taxi_trips)
WHERE rn = 1"""


# ---------------------------------------------------------------------------
# Trips per pickup hour, with late arrivals counted in their own hour.

LATE_LIMIT = "30 days"
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("trips", T.LongType()),
    T.StructField("mean_duration", T.DoubleType()),
])


def _hourly_totals(trips: DataFrame) -> DataFrame:
    """Per pickup hour, the on-time rows' totals and the newest arrival of any row."""
    on_time = F.col("received_at") <= F.col("pickup_datetime") + F.expr(f"INTERVAL {LATE_LIMIT}")
    duration = F.when(on_time, F.col("trip_duration"))
    return trips.groupBy(F.date_trunc("hour", "pickup_datetime").alias("window_start")).agg(
        F.count(F.when(on_time, 1)).alias("trips"), F.sum(duration).alias("duration_sum"),
        F.count(duration).alias("durations"), F.max("received_at").alias("newest_arrival"))


def _mean(total: str, n: str) -> F.Column:
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def start_hourly_counts(trips: DataFrame, out_dir: str) -> StreamingQuery:
    """Emits each pickup hour's count and mean duration once the hour is final.

    An hour is final when the newest arrival is over the lateness limit past
    its end.  The clock is the arrival time, so a trip with a pickup dated in
    the future closes no hour.  The state holds one row per pickup hour, not
    per trip.  If files come out of order and an on-time row turns up for an
    hour already emitted, the hour is emitted again and replaces its old row.
    """

    def sink(totals: DataFrame, batch_id: int) -> None:
        totals = totals.persist()
        clock = totals.agg(F.max("newest_arrival")).first()[0]
        closes = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {LATE_LIMIT}")
        final = _hours(totals).where(closes < F.lit(clock and str(clock)).cast("timestamp_ntz"))
        emitted = final_hours(totals.sparkSession, out_dir, before=batch_id).alias("emitted")
        same = [F.col(f"final.{c}").eqNullSafe(F.col(f"emitted.{c}")) for c in HOURLY_SCHEMA.fieldNames()]
        R.write_batch(final.alias("final").join(emitted, same, "left_anti"), batch_id, f"{out_dir}/hours")
        totals.unpersist()

    writer = _hourly_totals(trips).writeStream.outputMode("complete").foreachBatch(sink)
    return R.run_to_end(writer, f"{out_dir}/checkpoint")


def _hours(totals: DataFrame) -> DataFrame:
    mean = _mean("duration_sum", "durations").alias("mean_duration")
    return totals.where("trips > 0").select("window_start", "trips", mean)


def final_hours(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The hours emitted as final so far, or by the batches before one."""
    return R.current_rows(spark, f"{out_dir}/hours", HOURLY_SCHEMA, ["window_start"], before)


def open_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hours still open: their running counts, read from the job's committed state."""
    if not tables.path_exists(spark, f"{out_dir}/checkpoint/state"):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    state = spark.read.format("statestore").load(f"{out_dir}/checkpoint")
    key = F.col("key").cast("struct<window_start:timestamp_ntz>")
    value = F.col("value").cast(
        "struct<trips:bigint,duration_sum:bigint,durations:bigint,newest_arrival:timestamp_ntz>")
    totals = state.select(key.alias("k"), value.alias("v")).select("k.*", "v.*")
    return _hours(totals).join(final_hours(spark, out_dir), "window_start", "left_anti")


def hourly_trip_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Trips and mean duration per pickup hour once the stored table has been streamed.

    Hours already closed come from the job's output; hours the stream
    still holds open (the most recent ones) come from its state, so the
    table covers every hour with at least one on-time row.
    """
    out = R.job_dir(spark, "hourly-trips", state_dir)
    trips = R.table_stream(spark, base_dir, tables.TRIPS, tables.TRIP_SCHEMA, max_files_per_trigger)
    start_hourly_counts(trips, out)
    return final_hours(spark, out).unionByName(open_hours(spark, out))


HOURLY_TRIP_COUNTS_SQL = """
SELECT date_trunc('hour', pickup_datetime) AS window_start, count(*) AS trips,
       avg(trip_duration) AS mean_duration
FROM taxi_trips
WHERE received_at <= pickup_datetime + INTERVAL 30 DAY
GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Share of invalid data lines per arriving file, with an alert above 5%.

ALERT_SHARE = 0.05
FILE_COUNTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("data_lines", T.LongType()),
    T.StructField("invalid_lines", T.LongType()),
])


def start_error_monitor(lines: DataFrame, out_dir: str) -> StreamingQuery:
    """Keeps per-file data and invalid line counts current as lines arrive."""
    counts = _checked_data_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid_lines"),
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: R.write_batch(batch, batch_id, f"{out_dir}/changes"))
    return R.run_to_end(writer, f"{out_dir}/checkpoint")


def file_error_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-file counts with the invalid share and the alert flag."""
    cur = R.current_rows(spark, f"{out_dir}/changes", FILE_COUNTS_SCHEMA, ["file_name"])
    share = F.col("invalid_lines") / F.col("data_lines")
    return cur.select("file_name", "data_lines", "invalid_lines", share.alias("invalid_share"),
                      (share > F.lit(ALERT_SHARE)).alias("alert"))


def streaming_error_monitor(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-file invalid line shares and alerts after streaming the trip lines table."""
    out = R.job_dir(spark, "line-errors", state_dir)
    lines = R.table_stream(spark, base_dir, tables.TRIP_LINES, tables.TRIP_LINE_SCHEMA, max_files_per_trigger)
    start_error_monitor(lines, out)
    return file_error_report(spark, out)


STREAMING_ERROR_MONITOR_SQL = f"""WITH {csv_jobs.VALID_LINES_CTE}
SELECT file_name, count(*) AS data_lines, count(reason) AS invalid_lines,
       count(reason) / count(*) AS invalid_share, count(reason) / count(*) > {ALERT_SHARE} AS alert
FROM v GROUP BY file_name"""


# ---------------------------------------------------------------------------
# Scoring arriving trip requests once each.

def start_request_scoring(requests: DataFrame, model: dict | None, out_dir: str) -> StreamingQuery:
    """Appends one prediction per distinct request to ``out_dir``/scores.

    An exact copy of an earlier request, in the same or a later batch, is
    dropped by a de-duplication on the whole row; the file sink commits
    each batch's predictions exactly once.
    """
    scored = models.score_requests(requests.dropDuplicates(), model)
    writer = scored.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/scores")
    return R.run_to_end(writer, f"{out_dir}/checkpoint")


SCORE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("model_id", T.LongType()), T.StructField("prediction", T.DoubleType()),
])


def scores_table(spark: SparkSession, out_dir: str) -> DataFrame:
    if not tables.path_exists(spark, f"{out_dir}/scores"):
        return spark.createDataFrame([], SCORE_SCHEMA)
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{out_dir}/scores")


def streaming_scoring(spark: SparkSession, base_dir: str, model_name: str = models.DEFAULT_MODEL,
                      state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Predictions for the pending requests table streamed through a saved model."""
    out = R.job_dir(spark, "request-scores", state_dir)
    model = models.chosen_model(spark, base_dir, model_name)
    requests = R.table_stream(spark, base_dir, tables.PENDING, tables.PENDING_SCHEMA, max_files_per_trigger)
    start_request_scoring(requests, model, out)
    return scores_table(spark, out)
