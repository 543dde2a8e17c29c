"""Hyperparameter grids: validation, duplicates and configuration lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfit.functions.features import is_finite
from tripfit.operators.descent import Config


def parameter_grid(
    spark: SparkSession,
    grid_name: str,
    steps: Sequence[float],
    batch_fractions: Sequence[float],
    reg_types: Sequence[str | None],
    reg_params: Sequence[float],
) -> DataFrame:
    """One configuration for each combination of one value from each list.

    config_no counts from 0: the strength changes fastest, then the type,
    the batch fraction and the step.  Executors work the combinations out
    from config_no, so a grid may have any size.  Every list needs a value.
    """
    lists = {
        "step": (steps, "double"),
        "batch_fraction": (batch_fractions, "double"),
        "reg_type": (reg_types, "string"),
        "reg_param": (reg_params, "double"),
    }
    size, columns = 1, {}
    for name, (values, kind) in reversed(lists.items()):
        if not values:
            raise ValueError(f"no values for {name}")
        place = F.floor(F.col("id") / size) % len(values)
        columns[name] = F.get(F.array(*[F.lit(v).cast(kind) for v in values]), place.cast("int"))
        size *= len(values)
    return spark.range(size).select(
        F.lit(grid_name).alias("grid_name"), F.col("id").cast("int").alias("config_no"),
        *[columns[name].alias(name) for name in lists],
    )


def invalid_reason() -> Column:
    """The first check that a configuration fails, null if it is valid.

    A finite positive step; a finite batch fraction in (0, 1]; reg_type null or exactly 'l1' or 'l2'; a
    finite, non-negative reg_param.
    """
    step, frac, reg, param = (F.col(c) for c in ("step", "batch_fraction", "reg_type", "reg_param"))
    return (
        F.when(~(is_finite(step) & (step > 0)), F.lit("step"))
        .when(~(is_finite(frac) & (frac > 0) & (frac <= 1)), F.lit("batch_fraction"))
        .when(reg.isNotNull() & ~reg.isin("l1", "l2"), F.lit("reg_type"))
        .when(~(is_finite(param) & (param >= 0)), F.lit("reg_param"))
    )


def validate_grid(grids: DataFrame) -> DataFrame:
    """One row per configuration: grid_name, config_no, valid, reason, duplicate_of.

    ``reason`` is that of :func:`invalid_reason`.  ``duplicate_of`` is the lowest smaller config_no of
    the same grid with equal parameters (null equals null).
    """
    reason = invalid_reason()
    same = Window.partitionBy("grid_name", "step", "batch_fraction", "reg_type", "reg_param")
    first = F.min("config_no").over(same)
    return grids.select(
        "grid_name",
        F.col("config_no").cast("int").alias("config_no"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(first < F.col("config_no"), first).cast("int").alias("duplicate_of"),
    )


def valid_configs(grids: DataFrame, grid_name: str) -> tuple[list[Config], int]:
    """The valid configurations of one grid in config_no order, and the grid's size."""
    g = grids.where(F.col("grid_name") == grid_name)
    checked = validate_grid(g).select("config_no", "valid")
    rows = (
        g.select("config_no", "step", "batch_fraction", "reg_type", "reg_param")
        .join(checked, "config_no")
        .orderBy("config_no")
        .collect()
    )
    configs = [
        Config(int(r["config_no"]), float(r["step"]), float(r["batch_fraction"]),
               r["reg_type"], float(r["reg_param"]))
        for r in rows if r["valid"]
    ]
    return configs, len(rows)
