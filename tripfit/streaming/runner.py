"""Stream sources, run control and idempotent per-batch sinks.

Every streaming job here keeps its progress in a checkpoint folder and
writes its output so that a batch replayed after a crash overwrites what
the first attempt wrote instead of adding to it:

* appending jobs use Spark's file sink, whose commit log makes each batch
  visible exactly once;
* the trips tables merge each batch by id (:mod:`tripfit.sources.keyed_table`),
  which gives the same table when a batch comes again;
* jobs that keep running totals per key emit changed keys in update
  mode and store them as a change log, one folder per batch id written
  with overwrite, so a replay replaces its own folder.  The current table
  is the newest change of each key.

State (seen keys, best versions, open windows) lives in Spark's state
store, partitioned by key across the shuffle partitions.  For large state
set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider before the first run of a query.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripfit.sources import tables

BATCH_COLUMN = "batch_id"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``base_dir`` read as a stream of Parquet files.

    A table stored as a folder is watched as such: every new file dropped
    into it becomes input.  A table stored as a single file is read as a
    one-file stream of its parent folder.
    """
    path = tables.table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, leaf = posixpath.split(path)
    return reader.option("pathGlobFilter", leaf).parquet(parent)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Processes everything available now, then stops; resumes from ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Writes one micro-batch to its own folder below ``path``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written by :func:`write_batch`, with their ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def current_rows(spark: SparkSession, path: str, schema: T.StructType, key: list[str],
                 before: int | None = None) -> DataFrame:
    """The newest change of each key in a change log, columns as in ``schema``.

    With ``before``, only the changes of earlier batches than that one count.
    """
    log = read_batches(spark, path, schema)
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN) < before)
    rest = [f.name for f in schema.fields if f.name not in key]
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(BATCH_COLUMN)).alias("_v"))
    return newest.select(*[F.col(f"_v.{c}").alias(c) if c in rest else F.col(c) for c in schema.fieldNames()])


def job_dir(spark: SparkSession, label: str, state_dir: str | None) -> str:
    """``state_dir`` when given (to resume a job), else a new folder in shared storage."""
    return state_dir.rstrip("/") if state_dir else tables.fresh_dir(spark, label)
