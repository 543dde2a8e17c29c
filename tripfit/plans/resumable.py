"""A grid search that can be stopped at any point and restarted.

Configurations are scored in chunks.  Each finished chunk is written to
its own folder in the job's state folder; Spark's commit protocol marks
a folder complete with ``_SUCCESS`` only after all its files are in
place, so a chunk interrupted while writing is simply scored again.  A
restart with the same arguments skips every recorded configuration and
scores only the rest.  When all are recorded, the report is written once;
a rerun after that returns it unchanged.  The first attempt records the
input and the grid's configurations; a restart with others is refused, as
its rows would not belong together.

The fold gradient sums are computed for the whole grid in every attempt,
and each configuration's descent and validation scoring depend only on
those sums and the data, so results do not depend on where stops fell.
Each chunk costs one scoring pass over the training rows; a larger chunk
means fewer passes and more work lost to a stop.
"""

from __future__ import annotations

import json
import time
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfit.operators.grids import valid_configs
from tripfit.plans import tuning
from tripfit.sources import tables

DEFAULT_CHUNK = 16

RESUMABLE_REPORT_SCHEMA = T.StructType(
    [T.StructField("config_no", T.IntegerType())] + list(tuning.CV_REPORT_SCHEMA.fields))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath.suffix("/_SUCCESS")))


def committed_chunks(spark: SparkSession, chunks_dir: str) -> list[str]:
    """The chunk folders below ``chunks_dir`` whose write completed."""
    hpath, fs = _fs(spark, chunks_dir)
    if not fs.exists(hpath):
        return []
    found = [s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(p for p in found if _committed(spark, p))


def recorded_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """One recorded row per configuration (a chunk scored twice counts once)."""
    paths = committed_chunks(spark, f"{state_dir}/chunks")
    if not paths:
        return spark.createDataFrame([], RESUMABLE_REPORT_SCHEMA)
    rows = spark.read.schema(RESUMABLE_REPORT_SCHEMA).parquet(*paths)
    rest = [c for c in RESUMABLE_REPORT_SCHEMA.fieldNames() if c != "config_no"]
    first = rows.groupBy("config_no").agg(F.min(F.struct(*rest)).alias("_r"))
    return first.select("config_no", *[F.col(f"_r.{c}").alias(c) for c in rest])


def _check_arguments(spark: SparkSession, state_dir: str, **arguments: object) -> None:
    """Record the search's arguments, or raise ValueError if the folder belongs to a search with others."""
    path, text = f"{state_dir}/arguments", json.dumps(arguments, sort_keys=True)
    if not _committed(spark, path):
        if _committed(spark, f"{state_dir}/report") or committed_chunks(spark, f"{state_dir}/chunks"):
            raise ValueError(f"{state_dir} holds results of a search whose arguments are unknown")
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
        return
    before = json.loads(spark.read.text(path).first().value)
    changed = [name for name, value in json.loads(text).items() if before.get(name) != value]
    if changed:
        raise ValueError(f"{state_dir} belongs to a search with another {', '.join(changed)}")


def run_resumable_search(spark: SparkSession, base_dir: str, state_dir: str, grid: str = tuning.DEFAULT_GRID,
                         input_name: str = tables.TRIPS, chunk_size: int = DEFAULT_CHUNK,
                         max_chunks: int | None = None) -> DataFrame | None:
    """Scores the configurations not yet recorded in ``state_dir``; returns the report when complete.

    ``max_chunks`` bounds the chunks scored in this attempt (a planned
    stop); the report is returned only once every configuration is
    recorded, else None.
    """
    configs, _ = valid_configs(tables.load(spark, base_dir, tables.GRIDS), grid)
    _check_arguments(spark, state_dir, base_dir=base_dir, input_name=input_name, grid=[astuple(c) for c in configs])
    report = f"{state_dir}/report"
    if _committed(spark, report):
        return spark.read.schema(RESUMABLE_REPORT_SCHEMA).parquet(report)
    run = tuning.default_run(spark, base_dir, grid)
    try:
        if not run.configs:
            raise ValueError(f"grid {grid!r} has no valid configuration")
        done = {r["config_no"] for r in recorded_rows(spark, state_dir).select("config_no").collect()}
        todo = [c for c in run.configs if c.config_no not in done]
        chunks = [todo[i:i + chunk_size] for i in range(0, len(todo), chunk_size)]
        for n, chunk in enumerate(chunks):
            if max_chunks is not None and n >= max_chunks:
                return None
            t0 = time.time()
            fm = run.score_configs(chunk)
            per_config = (time.time() - t0) / len(chunk)
            rows = [(r["config_no"], input_name, r["rmse"], r["mse"], r["step"], r["batch_fraction"],
                     r["reg_type"], r["reg_param"], per_config, r["mae"])
                    for r in run.grid_rows(chunk, fm)]
            (spark.createDataFrame(rows, RESUMABLE_REPORT_SCHEMA).coalesce(1)
             .write.mode("overwrite").parquet(f"{state_dir}/chunks/from-{chunk[0].config_no:09d}"))
    finally:
        run.release()
    recorded_rows(spark, state_dir).coalesce(1).write.mode("overwrite").parquet(report)
    return spark.read.schema(RESUMABLE_REPORT_SCHEMA).parquet(report)


def restart_grid_search(spark: SparkSession, base_dir: str, grid: str = tuning.DEFAULT_GRID,
                        input_name: str = tables.TRIPS, state_dir: str | None = None,
                        chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """The CV report with config_no, computed so that a restart resumes where a stop fell."""
    state = state_dir.rstrip("/") if state_dir else tables.fresh_dir(spark, "grid-search")
    return run_resumable_search(spark, base_dir, state, grid, input_name, chunk_size)
