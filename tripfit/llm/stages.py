"""Intermediate results and sums that several jobs for texts share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.sources.tables import fresh_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows, written once to the cluster's shared folder and read from there.

    Later steps neither repeat the work behind them nor depend on the executors that did it. So Spark
    drops the shuffle files behind the rows at once; else those of all steps pile up on the disks.
    """
    path, before = fresh_dir(spark, "stage"), spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, True)
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)


def summed_vectors(rows: DataFrame) -> dict[str | None, np.ndarray]:
    """The sum of the vectors of each name, from rows of (name, part, vector).

    Vectors are 64-bit integers as bytes and as long as each other; there is one sum for each name,
    whatever the number of rows. They are added in two steps, first by part, so that no task adds
    those of all tasks before it.
    """

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(0, dtype=np.int64)
        for vector in group["vector"]:
            values = np.frombuffer(vector.as_buffer(), dtype=np.int64)
            total = values.copy() if not len(total) else np.add(total, values, out=total)
        return group.slice(0, 1).set_column(2, "vector", pa.array([total.tobytes()], pa.binary()))

    kind = "name string, part int, vector binary"
    parts = rows.withColumn("part", F.col("part") % 1024).groupBy("name", "part").applyInArrow(add, kind)
    totals = parts.groupBy("name").applyInArrow(add, kind).collect()
    return {row.name: np.frombuffer(row.vector, dtype=np.int64) for row in totals}
