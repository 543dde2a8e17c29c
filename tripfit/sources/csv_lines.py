"""Raw trip CSV lines: classification, field splitting, validation and numbering.

The input is a table of physical lines ``(file_name, line_no, line)``.
Files are plain comma-separated text without quoting rules: a field is
whatever lies between two commas.  Everything here is column
expressions, so a line is never handled by Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfit.functions.features import is_finite

# The header line of a trip file, and its field names in order.
HEADER = ("id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,"
          "pickup_latitude,dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration")
FIELDS = tuple(HEADER.split(","))
N_FIELDS = len(FIELDS)
COORDINATE_FIELDS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A whole number: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Lines are numbered block by block: a block holds the lines of one file
# whose line_no falls in one range of this width, so no task ever sorts
# more than this many lines, however large one file is.
NUMBERING_BLOCK = 1 << 18


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (one trailing CR removed), ``had_cr`` and ``kind``.

    ``kind`` is 'header' for a line equal to the header, 'blank' for an
    empty line and 'data' otherwise.
    """
    had_cr = F.col("line").endswith("\r")
    text = F.when(had_cr, F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    kind = F.when(F.col("text") == HEADER, "header").when(F.col("text") == "", "blank").otherwise("data")
    return lines.withColumn("had_cr", had_cr).withColumn("text", text).withColumn("kind", kind)


def data_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no and text of every data line."""
    return classify(lines).where(F.col("kind") == "data").select("file_name", "line_no", "text")


def pieces(text: str | Column = "text") -> Column:
    """The comma-separated pieces of a line, empty ones included."""
    t = F.col(text) if isinstance(text, str) else text
    return F.split(t, ",", -1)


def piece(arr: Column, i: int) -> Column:
    """Piece ``i`` (from 1), or null when the line has fewer pieces."""
    return F.try_element_at(arr, F.lit(i))


def with_fields(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_fields`` and one text column per header field (pieces 1 to 11)."""
    arr = pieces(text)
    out = df.withColumn("_p", arr).withColumn("n_fields", F.size("_p").cast("int"))
    for i, name in enumerate(FIELDS, start=1):
        out = out.withColumn(name, piece(F.col("_p"), i))
    return out.drop("_p")


def _decimal(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _integer(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def with_validation(fields: DataFrame) -> DataFrame:
    """Typed coordinates and duration plus ``reason`` (null for a valid line).

    A valid line has exactly 11 fields, four finite decimal coordinates
    (spaces trimmed) and a whole-number duration that fits in 64 bits.
    The reason is the first failed rule: 'field_count', 'coordinate' or
    'label'.
    """
    out = fields
    for c in COORDINATE_FIELDS:
        out = out.withColumn(f"_{c}", _decimal(c))
    out = out.withColumn("_trip_duration", _integer("trip_duration"))
    coords_ok = None
    for c in COORDINATE_FIELDS:
        ok = is_finite(f"_{c}")
        coords_ok = ok if coords_ok is None else coords_ok & ok
    reason = (
        F.when(F.col("n_fields") != N_FIELDS, F.lit("field_count"))
        .when(~coords_ok, F.lit("coordinate"))
        .when(F.col("_trip_duration").isNull(), F.lit("label"))
    )
    return out.withColumn("reason", reason)


def typed_trip(df: DataFrame, *keys: str) -> DataFrame:
    """The typed columns of valid lines: keys, id, coordinates, duration."""
    return df.where(F.col("reason").isNull()).select(
        *keys, "id", *[F.col(f"_{c}").alias(c) for c in COORDINATE_FIELDS],
        F.col("_trip_duration").alias("trip_duration"),
    )


def number_lines(data: DataFrame, block: int = NUMBERING_BLOCK) -> DataFrame:
    """Adds ``row_id``: the position (from 1) of each line in (file_name, line_no) order.

    (file_name, line_no) must be unique.  Lines are grouped in blocks of
    one file and a line_no range; a small table of per-block counts gives
    each block's offset by a running sum, and a row number within the
    block completes the id.  The result depends only on the data, not on
    how it is split or partitioned, and no task handles more than one
    block of lines however the lines are spread over files.
    """
    blk = F.floor(F.col("line_no") / F.lit(block)).cast("long")
    tagged = data.withColumn("_blk", blk)
    counts = tagged.groupBy("file_name", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("file_name", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("file_name", "_blk").orderBy("line_no")
    return (
        tagged.join(offsets, ["file_name", "_blk"])
        .withColumn("row_id", (F.col("_off") + F.row_number().over(within)).cast("long"))
        .drop("_blk", "_off")
    )


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files at ``path``: file_name, line_no from 1, and line.

    Only a line feed ends a line, so carriage returns stay.  Large files are
    read in byte ranges side by side: one pass counts the lines of each
    range, and a line's number is its place in its range plus the lines of
    the ranges before it.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        lines.groupBy("file", "range").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
        .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
        .drop("lines")
    )
    name = F.url_decode(F.replace(F.element_at(F.split("file", "/"), -1), F.lit("+"), F.lit("%2B")))
    return lines.join(ranges, ["file", "range"]).select(
        name.alias("file_name"), (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line"
    )
