"""Jobs over raw trip CSV lines: scan, summary, numbering, parsing, quarantine.

``csv_to_holdout_report`` runs the whole chain from raw lines to the
holdout report: number the data lines and write the numbered table,
parse and quarantine, then tune, refit and report as the main job does.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.functions import features as feat
from tripfit.plans import tuning
from tripfit.operators.grids import valid_configs
from tripfit.sources import csv_lines as C
from tripfit.sources import tables


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, tables.TRIP_LINES)


def scan_lines(lines: DataFrame) -> DataFrame:
    """One row per data line: file_name, line_no, n_fields and the 11 fields as text."""
    return C.with_fields(C.data_lines(lines)).select("file_name", "line_no", "n_fields", *C.FIELDS)


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trip lines as eleven named text columns, headers and blank lines skipped."""
    return scan_lines(_lines(spark, base_dir))


_CLEAN_CTE = """
l AS (SELECT file_name, line_no, line,
             CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text,
             suffix(line, chr(13)) AS had_cr
      FROM trip_lines),
c AS (SELECT *, CASE WHEN text = 'id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration'
                     THEN 'header' WHEN text = '' THEN 'blank' ELSE 'data' END AS kind
      FROM l)"""

CSV_SCAN_SQL = f"""WITH {_CLEAN_CTE},
d AS (SELECT file_name, line_no, string_split(text, ',') AS p FROM c WHERE kind = 'data')
SELECT file_name, line_no, CAST(len(p) AS INTEGER) AS n_fields,
       p[1] AS id, p[2] AS vendor_id, p[3] AS pickup_datetime, p[4] AS dropoff_datetime,
       p[5] AS passenger_count, p[6] AS pickup_longitude, p[7] AS pickup_latitude,
       p[8] AS dropoff_longitude, p[9] AS dropoff_latitude, p[10] AS store_and_fwd_flag,
       p[11] AS trip_duration
FROM d"""


def csv_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: header, blank and data line counts and whether every line ends in CRLF."""
    c = C.classify(_lines(spark, base_dir))
    k = F.col("kind")
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(k == "header", 1)).alias("header_lines"),
        F.count(F.when(k == "blank", 1)).alias("blank_lines"),
        F.count(F.when(k == "data", 1)).alias("data_lines"),
        F.bool_and("had_cr").alias("crlf"),
    )


CSV_FILE_SUMMARY_SQL = f"""WITH {_CLEAN_CTE}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines, count(*) FILTER (WHERE kind = 'data') AS data_lines,
       bool_and(had_cr) AS crlf
FROM c GROUP BY file_name"""


def numbered_lines(lines: DataFrame) -> DataFrame:
    """row_id, file_name, line_no and line (CR removed) of every data line."""
    n = C.number_lines(C.data_lines(lines))
    return n.select("row_id", "file_name", "line_no", F.col("text").alias("line"))


NUMBERED_CTE = f"""{_CLEAN_CTE},
n AS (SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id, file_name, line_no, text AS line
      FROM c WHERE kind = 'data')"""

NUMBER_TRIP_FILES_SQL = f"WITH {NUMBERED_CTE} SELECT row_id, file_name, line_no, line FROM n"


def write_numbered(numbered: DataFrame, out_dir: str) -> DataFrame:
    """Write the numbered table (Parquet) and the numbered CSV file; return the table.

    The CSV has the header ``row_id`` plus the original header and holds
    ``row_id,line`` in row order; both outputs replace earlier ones.
    """
    table_dir = f"{out_dir}/numbered"
    numbered.write.mode("overwrite").parquet(table_dir)
    table = numbered.sparkSession.read.parquet(table_dir)
    csv_text = F.concat(F.col("row_id").cast("string"), F.lit(","), F.col("line"))
    header = numbered.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("row_id"), F.lit(f"row_id,{C.HEADER}").alias("text"))
    (header.union(table.select("row_id", csv_text)).orderBy("row_id").select("text")
     .write.mode("overwrite").text(f"{out_dir}/csv"))
    return table


def number_trip_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number every data line 1..N in path then line order and write the numbered table."""
    out = out_dir or tables.fresh_dir(spark, "numbered-trips")
    return write_numbered(numbered_lines(_lines(spark, base_dir)), out)


def read_numbered_examples(spark: SparkSession, path: str, rejects_dir: str | None = None) -> DataFrame:
    """Training examples (row_id, label, lat_dist, long_dist) from a numbered CSV file or folder.

    This reads what :func:`write_numbered` writes; the order and number of files don't matter.  Only a
    line feed ends a line, and every line equal to the header is skipped.  Lines without a whole-number
    row_id, or whose trip is invalid, are left out and go to ``rejects_dir``, if given, with a reason.
    """
    lines = spark.read.text(path, lineSep="\n").where(F.col("value") != f"row_id,{C.HEADER}")
    comma = F.instr("value", ",")
    parts = lines.select(
        F.col("value").alias("line"), F.when(comma > 0, F.substring("value", F.lit(1), comma - 1)).alias("row_id"),
        F.when(comma > 0, F.substring("value", comma + 1, F.length("value"))).otherwise("").alias("trip"))
    number = F.when(F.col("row_id").rlike(C.INTEGER_PATTERN), F.col("row_id").try_cast("long"))
    checked = C.with_validation(C.with_fields(parts.withColumn("row_id", number), text="trip"))
    reason = F.coalesce("reason", F.when(F.col("row_id").isNull(), "row_id"))
    checked = checked.withColumn("reason", reason)
    if rejects_dir:
        checked.where("reason IS NOT NULL").select("line", "reason").write.mode("overwrite").parquet(rejects_dir)
    return C.typed_trip(checked, "row_id").select(
        "row_id", F.col("trip_duration").cast("double").alias("label"),
        feat.lat_dist().alias("lat_dist"), feat.long_dist().alias("long_dist"))


def validated(numbered: DataFrame) -> DataFrame:
    """Numbered lines with their fields, typed values and reject reason."""
    return C.with_validation(C.with_fields(numbered, text="line"))


def parsed_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """keys, typed values and reject reason of each line, and the text of invalid ones alone."""
    v = validated(lines)
    return v.select(
        *keys, "id", *[F.col(f"_{c}").alias(c) for c in (*C.COORDINATE_FIELDS, "trip_duration")],
        "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"))


def write_parsed(parsed: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Write numbered, parsed lines and return the typed trips of the valid ones.

    ``parsed`` below ``out_dir`` holds all of them and ``rejects`` the invalid ones with their reason;
    both replace earlier tables.  With ``strict`` the first invalid line (lowest row_id) then fails the job.
    """
    parsed.write.mode("overwrite").parquet(f"{out_dir}/parsed")
    stored = parsed.sparkSession.read.schema(parsed.schema).parquet(f"{out_dir}/parsed")
    rejects_of(stored).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    if strict:
        key = F.struct("row_id", "file_name", "line_no", "reason")
        bad = rejects_of(stored).agg(F.min(key).alias("first")).first().first
        if bad:
            raise ValueError(f"invalid trip line {bad.file_name}:{bad.line_no} ({bad.reason})")
    return stored.where("reason IS NULL").drop("reason", "line")


def rejects_of(v: DataFrame) -> DataFrame:
    return v.where(F.col("reason").isNotNull()).select("row_id", "file_name", "line_no", "line", "reason")


def parse_trip_csv(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Valid numbered trip lines as typed trips; invalid lines go to a rejects table.

    Lines are parsed where they are read, so numbering shuffles typed values and only the invalid lines' text.
    """
    lines = C.data_lines(_lines(spark, base_dir)).withColumnRenamed("text", "line")
    numbered = C.number_lines(parsed_lines(lines, "file_name", "line_no"))
    trips = write_parsed(numbered, tables.fresh_dir(spark, "parsed-trips"), strict)
    return trips.select("row_id", *[c for c in trips.columns if c != "row_id"])


def trip_csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data lines that cannot be parsed, each with its row_id and reason."""
    return rejects_of(validated(numbered_lines(_lines(spark, base_dir))))


VALID_LINES_CTE = f"""{NUMBERED_CTE},
f AS (SELECT *, string_split(line, ',') AS p FROM n),
v AS (SELECT *,
        CASE WHEN len(p) <> 11 THEN 'field_count'
             WHEN NOT (coalesce(regexp_full_match(trim(p[6]), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND isfinite(TRY_CAST(trim(p[6]) AS DOUBLE)), false)
                   AND coalesce(regexp_full_match(trim(p[7]), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND isfinite(TRY_CAST(trim(p[7]) AS DOUBLE)), false)
                   AND coalesce(regexp_full_match(trim(p[8]), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND isfinite(TRY_CAST(trim(p[8]) AS DOUBLE)), false)
                   AND coalesce(regexp_full_match(trim(p[9]), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND isfinite(TRY_CAST(trim(p[9]) AS DOUBLE)), false)) THEN 'coordinate'
             WHEN NOT coalesce(regexp_full_match(trim(p[11]), '[+-]?[0-9]+')
                               AND TRY_CAST(trim(p[11]) AS BIGINT) IS NOT NULL, false) THEN 'label'
        END AS reason
      FROM f)"""

TRIP_CSV_REJECTS_SQL = f"WITH {VALID_LINES_CTE} SELECT row_id, file_name, line_no, line, reason FROM v WHERE reason IS NOT NULL"

PARSE_TRIP_CSV_SQL = f"""WITH {VALID_LINES_CTE}
SELECT row_id, file_name, line_no, p[1] AS id,
       CAST(trim(p[6]) AS DOUBLE) AS pickup_longitude, CAST(trim(p[7]) AS DOUBLE) AS pickup_latitude,
       CAST(trim(p[8]) AS DOUBLE) AS dropoff_longitude, CAST(trim(p[9]) AS DOUBLE) AS dropoff_latitude,
       CAST(trim(p[11]) AS BIGINT) AS trip_duration
FROM v WHERE reason IS NULL"""


def raw_layout_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression features straight from raw lines, label named flight_time; no numbering."""
    v = C.with_validation(C.with_fields(C.data_lines(_lines(spark, base_dir))))
    t = C.typed_trip(v, "file_name", "line_no")
    return t.select(
        "file_name", "line_no", F.col("trip_duration").cast("double").alias("flight_time"),
        feat.lat_dist().alias("lat_dist"), feat.long_dist().alias("long_dist"))


RAW_LAYOUT_FEATURES_SQL = f"""WITH {VALID_LINES_CTE}
SELECT file_name, line_no, CAST(CAST(trim(p[11]) AS BIGINT) AS DOUBLE) AS flight_time,
       abs(CAST(trim(p[9]) AS DOUBLE) - CAST(trim(p[7]) AS DOUBLE)) AS lat_dist,
       abs(CAST(trim(p[8]) AS DOUBLE) - CAST(trim(p[6]) AS DOUBLE)) AS long_dist
FROM v WHERE reason IS NULL"""


# A pickup time written as yyyy-MM-dd HH:mm:ss.
PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def file_line_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw file, how many valid lines have a readable pickup and the span they cover."""
    v = C.with_validation(C.with_fields(C.data_lines(_lines(spark, base_dir))))
    text = F.trim(F.col("pickup_datetime"))
    pickup = F.when(text.rlike(PICKUP_PATTERN), text.try_cast("timestamp_ntz"))
    ok = v.where(F.col("reason").isNull()).select("file_name", pickup.alias("pickup")).where(
        F.col("pickup").isNotNull())
    return ok.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("pickup").alias("first_pickup"),
        F.max("pickup").alias("last_pickup"))


FILE_LINE_LAG_SQL = f"""WITH {VALID_LINES_CTE},
t AS (SELECT file_name,
             CASE WHEN regexp_full_match(trim(p[3]), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN TRY_CAST(trim(p[3]) AS TIMESTAMP) END AS pickup
      FROM v WHERE reason IS NULL)
SELECT file_name, count(*) AS lines, min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM t WHERE pickup IS NOT NULL GROUP BY file_name"""


def run_csv_to_holdout_report(spark: SparkSession, lines: DataFrame, grids: DataFrame, out_dir: str,
                              grid: str = tuning.DEFAULT_GRID, input_name: str = tables.TRIP_LINES) -> DataFrame:
    """The whole job from raw lines: number, parse, quarantine, tune, refit, report.

    Writes below ``out_dir``: the numbered table and CSV, the parsed trips
    and rejects, and appends the CV report rows and the holdout report row.
    """
    started = time.time()
    numbered = write_numbered(numbered_lines(lines), out_dir)
    trips = write_parsed(parsed_lines(numbered, "row_id", "file_name", "line_no"), out_dir)
    examples = trips.select(
        "row_id", F.col("trip_duration").cast("double").alias("label"),
        feat.lat_dist().alias("lat_dist"), feat.long_dist().alias("long_dist"))
    configs, _ = valid_configs(grids, grid)
    if not configs:
        raise ValueError(f"grid {grid!r} has no valid configuration")
    run = tuning.TuningRun(spark, examples, configs)
    try:
        row = tuning.holdout_report_row(run, input_name, started)
        cv_rows = tuning.cv_report_rows(run, input_name)
    finally:
        run.release()
    tuning.append_csv(spark.createDataFrame(cv_rows, tuning.CV_REPORT_SCHEMA), f"{out_dir}/cv_report")
    report = spark.createDataFrame([row], tuning.HOLDOUT_REPORT_SCHEMA)
    tuning.append_csv(report, f"{out_dir}/holdout_report")
    return report


def csv_to_holdout_report(spark: SparkSession, base_dir: str, grid: str = tuning.DEFAULT_GRID,
                          input_name: str = tables.TRIP_LINES) -> DataFrame:
    """The main job run from raw trip lines, writing below the shared folder."""
    return run_csv_to_holdout_report(
        spark, _lines(spark, base_dir), tables.load(spark, base_dir, tables.GRIDS),
        tables.fresh_dir(spark, "csv-holdout-report"), grid, input_name)

