"""Cross-validated grid search, model selection, refit and holdout report.

One tuning run needs, whatever the grid size:

1. one aggregation for the split and fold counts;
2. one aggregation of full-batch gradient sums per fold, plus one of
   mini-batch sums per (fraction band, step, fold) - see
   :mod:`tripfit.operators.descent`;
3. the descent recursion for every (configuration, fold) model and the
   refit, run on those small sums;
4. one scoring pass over the training rows with all fold models
   broadcast, grouped by (configuration, fold);
5. one scoring pass over the holdout rows with the refit model.

The example table is persisted for the run and released at the end.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfit.functions.features import is_finite
from tripfit.functions.hashing import DEFAULT_SEED, DEFAULT_TRAIN_FRACTION
from tripfit.operators import descent as D
from tripfit.operators import examples as X
from tripfit.operators import scoring as S
from tripfit.operators.grids import parameter_grid, valid_configs
from tripfit.sources import tables

DEFAULT_GRID = "default"


def _finite(x) -> bool:
    return x is not None and math.isfinite(x)


@dataclass
class TuningRun:
    """A cross-validated grid search over an example table.

    ``examples`` has row_id, label and the feature columns.  All results
    are computed on first use and kept on the object.
    """

    spark: SparkSession
    examples: DataFrame
    configs: list[D.Config]
    features: tuple[str, ...] = X.DISTANCE_FEATURES
    k: int = X.DEFAULT_FOLDS
    seed: int = DEFAULT_SEED
    train_fraction: float = DEFAULT_TRAIN_FRACTION
    iterations: int = D.DEFAULT_ITERATIONS
    tolerance: float = D.DEFAULT_TOLERANCE
    randomized_folds: bool = False
    require_parts: bool = True
    _split: DataFrame | None = None
    _counts: dict | None = None
    _sums: D.GradientSums | None = None
    _fits: dict = field(default_factory=dict)
    _fold_metrics: dict | None = None
    search_seconds: float = 0.0

    # ---- data -----------------------------------------------------------
    @property
    def split(self) -> DataFrame:
        if self._split is None:
            s = X.split_examples(self.examples, seed=self.seed, train_fraction=self.train_fraction,
                                 k=self.k, randomized_folds=self.randomized_folds)
            if any(c.batch_fraction < 1 for c in self.configs):
                s = D.with_batch_hashes(s, seed=self.seed)
            self._split = s.persist(StorageLevel.MEMORY_AND_DISK)
        return self._split

    def release(self) -> None:
        if self._split is not None:
            self._split.unpersist()

    @property
    def counts(self) -> dict:
        """Rows per (is_train, fold); raises on an empty fold or holdout when required."""
        if self._counts is None:
            rows = self.split.groupBy("is_train", "fold").agg(F.count(F.lit(1)).alias("rows")).collect()
            self._counts = {(r["is_train"], r["fold"]): r["rows"] for r in rows}
            if self.require_parts:
                self.check_parts()
        return self._counts

    def check_parts(self) -> None:
        found = self._counts
        missing = [f"fold {f}" for f in range(self.k) if found.get((True, f), 0) == 0]
        if found.get((False, None), 0) == 0:
            missing.append("holdout")
        if missing:
            raise ValueError(f"empty cross-validation part(s): {', '.join(missing)}")

    def parts_ok(self) -> bool:
        c = self.counts
        return all(c.get((True, f), 0) > 0 for f in range(self.k)) and c.get((False, None), 0) > 0

    @property
    def n_train(self) -> int:
        return sum(v for (tr, _), v in self.counts.items() if tr)

    @property
    def n_holdout(self) -> int:
        return self.counts.get((False, None), 0)

    # ---- training -------------------------------------------------------
    @property
    def sums(self) -> D.GradientSums:
        if self._sums is None:
            fracs = {c.batch_fraction for c in self.configs if c.batch_fraction > 0} | {1.0}
            train = self.split.where(F.col("is_train"))
            self._sums = D.gradient_sums(train, self.features, sorted(fracs), self.iterations,
                                         group_col="fold", groups=range(self.k))
        return self._sums

    def fits(self, configs: Sequence[D.Config], groups: Sequence[int | None]) -> dict:
        """(config_no, excluded fold or None) -> Fit, computed once per pair."""
        todo = [c for c in configs if any((c.config_no, g) not in self._fits for g in groups)]
        if todo:
            for cfg, g, fit in D.fit_configs(self.sums, todo, list(groups), self.tolerance):
                self._fits[(cfg.config_no, g)] = fit
        return {(c.config_no, g): self._fits[(c.config_no, g)] for c in configs for g in groups}

    # ---- cross-validation ----------------------------------------------
    def score_configs(self, configs: Sequence[D.Config]) -> dict:
        """(config_no, fold) -> (fit, n, mse, rmse, mae) over validation rows, in one pass.

        Every fold model of ``configs`` is broadcast and each training row
        is scored by the models of its own fold.
        """
        _ = self.counts
        fits = self.fits(configs, list(range(self.k)))
        models = [(c, g, f.weights, f.intercept) for (c, g), f in fits.items()]
        valid = self.split.where(F.col("is_train"))
        scored = S.score_fold_models(self.spark, valid, models, self.features).collect()
        by_key = {(r["config_no"], r["fold"]): r for r in scored}
        out = {}
        for (c, g), f in fits.items():
            r = by_key.get((c, g))
            out[(c, g)] = (f, r["n"] if r else 0, r["mse"] if r else None,
                           r["rmse"] if r else None, r["mae"] if r else None)
        return out

    def fold_metrics(self) -> dict:
        """(config_no, fold) -> (fit, n, mse, rmse, mae) for every configuration."""
        if self._fold_metrics is None:
            t0 = time.time()
            self._fold_metrics = self.score_configs(self.configs)
            self.search_seconds = time.time() - t0
        return self._fold_metrics

    def grid_rows(self, configs: Sequence[D.Config] | None = None, fm: dict | None = None) -> list[dict]:
        """Per configuration: parameters, fold-averaged rmse/mse/mae and finiteness."""
        if configs is None:
            configs = self.configs
        if fm is None:
            fm = self.fold_metrics()
        rows = []
        for c in configs:
            vals = [fm[(c.config_no, g)] for g in range(self.k)]

            def mean(i):
                xs = [v[i] for v in vals]
                if any(x is None for x in xs):
                    return None
                return float(sum(xs) / len(xs))

            rows.append(dict(
                config_no=c.config_no, step=c.step, batch_fraction=c.batch_fraction,
                reg_type=c.reg_type, reg_param=c.reg_param,
                rmse=mean(3), mse=mean(2), mae=mean(4),
                finite=all(_finite(v[3]) for v in vals),
            ))
        return rows

    def best(self) -> dict:
        """The finite configuration with the least mean rmse, ties to the lowest config_no."""
        cands = [r for r in self.grid_rows() if r["finite"]]
        if not cands:
            raise ValueError("no configuration has a finite cross-validated rmse on every fold")
        return min(cands, key=lambda r: (r["rmse"], r["config_no"]))

    def config(self, config_no: int) -> D.Config:
        return next(c for c in self.configs if c.config_no == config_no)

    def refit(self, config_no: int) -> D.Fit:
        return self.fits([self.config(config_no)], [None])[(config_no, None)]

    def holdout_scored(self, fit: D.Fit, keep: Sequence[str] = ()) -> DataFrame:
        """Holdout rows with prediction ``w.x + b`` of the given model.

        ``keep`` names further example columns to carry along.
        """
        p = F.lit(fit.intercept)
        for w, name in zip(fit.weights, self.features):
            p = p + F.lit(w) * F.col(name)
        return self.split.where(~F.col("is_train")).select("row_id", "label", *self.features, *keep,
                                                             p.alias("prediction"))


def default_run(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID,
                grids_dir: str | None = None, **kw) -> TuningRun:
    """A tuning run over the usable taxi trips with the configurations of ``grid``.

    The grid is looked up in the tuning_grids table of ``grids_dir``, by
    default that of ``base_dir``.
    """
    trips = tables.load(spark, base_dir, tables.TRIPS)
    configs, _ = valid_configs(tables.load(spark, grids_dir or base_dir, tables.GRIDS), grid)
    return TuningRun(spark, X.trip_examples(trips), configs, **kw)


# ---- result tables ------------------------------------------------------
CV_MODELS_SCHEMA = T.StructType([
    T.StructField("config_no", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("stopped_early", T.BooleanType()),
])

GRID_SEARCH_SCHEMA = T.StructType([
    T.StructField("config_no", T.IntegerType()),
    T.StructField("step", T.DoubleType()),
    T.StructField("batch_fraction", T.DoubleType()),
    T.StructField("reg_type", T.StringType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("finite", T.BooleanType()),
])

BEST_SCHEMA = T.StructType([
    T.StructField("config_no", T.IntegerType()),
    T.StructField("step", T.DoubleType()),
    T.StructField("batch_fraction", T.DoubleType()),
    T.StructField("reg_type", T.StringType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("cv_rmse", T.DoubleType()),
])

REFIT_SCHEMA = T.StructType([
    T.StructField("config_no", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("n_train", T.LongType()),
])

HOLDOUT_REPORT_SCHEMA = T.StructType([
    T.StructField("input_name", T.StringType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("exp_var", T.DoubleType()),
    T.StructField("cv_rmse", T.DoubleType()),
    T.StructField("step", T.DoubleType()),
    T.StructField("batch_fraction", T.DoubleType()),
    T.StructField("reg_type", T.StringType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("sgd_run", T.BooleanType()),
    T.StructField("reg_run", T.BooleanType()),
    T.StructField("refit_seconds", T.DoubleType()),
    T.StructField("total_seconds", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("explained_variance", T.DoubleType()),
])

CV_REPORT_SCHEMA = T.StructType([
    T.StructField("input_name", T.StringType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("step", T.DoubleType()),
    T.StructField("batch_fraction", T.DoubleType()),
    T.StructField("reg_type", T.StringType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("cv_seconds", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
])


def cv_models_frame(run: TuningRun) -> DataFrame:
    fm = run.fold_metrics()
    rows = []
    for c in run.configs:
        for g in range(run.k):
            f, n, mse, rmse, mae = fm[(c.config_no, g)]
            rows.append((c.config_no, g, f.weights, f.intercept, f.iterations, mse, rmse, mae,
                         f.iterations < run.iterations))
    return run.spark.createDataFrame(rows, CV_MODELS_SCHEMA)


def grid_search_frame(run: TuningRun) -> DataFrame:
    rows = [tuple(r[f.name] for f in GRID_SEARCH_SCHEMA.fields) for r in run.grid_rows()]
    return run.spark.createDataFrame(rows, GRID_SEARCH_SCHEMA)


def best_frame(run: TuningRun) -> DataFrame:
    b = run.best()
    return run.spark.createDataFrame(
        [(b["config_no"], b["step"], b["batch_fraction"], b["reg_type"], b["reg_param"], b["rmse"])],
        BEST_SCHEMA)


def refit_frame(run: TuningRun) -> DataFrame:
    b = run.best()
    fit = run.refit(b["config_no"])
    return run.spark.createDataFrame(
        [(b["config_no"], list(run.features), fit.weights, fit.intercept, fit.iterations, run.n_train)],
        REFIT_SCHEMA)


def holdout_report_row(run: TuningRun, input_name: str, started: float) -> tuple:
    """The one-row holdout report of a tuning run, as a tuple in report field order."""
    b = run.best()
    t0 = time.time()
    fit = run.refit(b["config_no"])
    m = S.regression_metrics(run.holdout_scored(fit)).collect()[0]
    refit_seconds = time.time() - t0
    sgd_run = any(c.batch_fraction < 1 for c in run.configs)
    reg_run = any(c.reg_type is not None for c in run.configs)
    return (input_name, m["mse"], m["rmse"], m["exp_var"], b["rmse"], b["step"], b["batch_fraction"],
            b["reg_type"], b["reg_param"], sgd_run, reg_run, refit_seconds, time.time() - started,
            m["mae"], m["explained_variance"])


def cv_report_rows(run: TuningRun, input_name: str) -> list[tuple]:
    rows = run.grid_rows()
    per_config = run.search_seconds / max(len(rows), 1)
    return [(input_name, r["rmse"], r["mse"], r["step"], r["batch_fraction"], r["reg_type"],
             r["reg_param"], per_config, r["mae"]) for r in rows]


def append_csv(df: DataFrame, location: str) -> None:
    """Append rows, without a header, to a CSV report location; earlier files stay."""
    df.coalesce(1).write.mode("append").option("header", False).csv(location)


def run_holdout_report(
    spark: SparkSession,
    base_dir: str,
    grid: str = DEFAULT_GRID,
    input_name: str = tables.TRIPS,
    report_dir: str | None = None,
    cv_report_dir: str | None = None,
) -> DataFrame:
    """The main job: tune, refit the winner, score the holdout, append both reports.

    Returns the one-row holdout report.  When report locations are given
    the holdout row and the per-configuration CV rows are appended there
    as header-less CSV.
    """
    started = time.time()
    run = default_run(spark, base_dir, grid)
    try:
        if not run.configs:
            raise ValueError(f"grid {grid!r} has no valid configuration")
        row = holdout_report_row(run, input_name, started)
        cv_rows = cv_report_rows(run, input_name)
    finally:
        run.release()
    report = spark.createDataFrame([row], HOLDOUT_REPORT_SCHEMA)
    if cv_report_dir:
        append_csv(spark.createDataFrame(cv_rows, CV_REPORT_SCHEMA), cv_report_dir)
    if report_dir:
        append_csv(report, report_dir)
    return report


# ---- registered jobs (spark, base_dir) -> DataFrame -----------------------
def _with_run(spark, base_dir, build, grid=DEFAULT_GRID, grids_dir=None):
    run = default_run(spark, base_dir, grid, grids_dir)
    try:
        return build(run)
    finally:
        run.release()


def cv_models(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID) -> DataFrame:
    """Every configuration fitted on every fold, with its validation errors."""
    return _with_run(spark, base_dir, cv_models_frame, grid)


def grid_search(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID,
                grids_dir: str | None = None) -> DataFrame:
    """Per configuration, the fold-averaged rmse, mse and mae and whether all are finite."""
    return _with_run(spark, base_dir, grid_search_frame, grid, grids_dir)


def fold_metric_spread(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID) -> DataFrame:
    """Per configuration, how much its rmse varies between the folds.

    A winner with a small spread is stable; one with a large spread may be
    lucky.  A configuration with a fold that isn't finite has no figures.
    """
    folds = cv_models(spark, base_dir, grid)
    rmse = F.col("rmse")
    per_config = folds.groupBy("config_no").agg(
        F.avg(rmse).alias("mean"), F.min(rmse).alias("least"), F.max(rmse).alias("most"),
        F.stddev_samp(rmse).alias("deviation"), F.every(F.coalesce(is_finite(rmse), F.lit(False))).alias("finite"),
    )
    names = {"rmse": "mean", "min_rmse": "least", "max_rmse": "most", "stddev_rmse": "deviation"}
    return per_config.select("config_no", *[F.when(F.col("finite"), F.col(v)).alias(k) for k, v in names.items()],
                             "finite")


def best_params(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID) -> DataFrame:
    """The winning configuration: least finite cross-validated rmse, ties to grid order."""
    return _with_run(spark, base_dir, best_frame, grid)


def refit_model(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID) -> DataFrame:
    """The winner refit on the whole training split, as a saved-model row."""
    return _with_run(spark, base_dir, refit_frame, grid)


def min_cv_loss(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID) -> DataFrame:
    """The least finite cross-validated rmse and how many configurations counted."""
    def build(run):
        rows = run.grid_rows()
        finite = [r["rmse"] for r in rows if r["finite"]]
        if not finite:
            raise ValueError("no configuration has a finite cross-validated rmse on every fold")
        return spark.createDataFrame([(min(finite), len(rows), len(finite))],
                                     "min_rmse double, n_configs long, n_finite long")
    return _with_run(spark, base_dir, build, grid)


def mae_running(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID) -> DataFrame:
    """True fold-averaged MAE beside the running mean over configurations in grid order."""
    from pyspark.sql import Window
    gs = grid_search(spark, base_dir, grid)
    w = Window.orderBy("config_no").rowsBetween(Window.unboundedPreceding, 0)
    return gs.select("config_no", "mae", F.avg("mae").over(w).alias("mae_running"))


def holdout_report(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID,
                   input_name: str = tables.TRIPS) -> DataFrame:
    """Tune, refit, score the holdout and append the reports below the shared folder."""
    out = tables.fresh_dir(spark, "holdout-report")
    return run_holdout_report(spark, base_dir, grid, input_name,
                              report_dir=f"{out}/holdout", cv_report_dir=f"{out}/cv")


def cv_report(spark: SparkSession, base_dir: str, grid: str = DEFAULT_GRID,
              input_name: str = tables.TRIPS, report_dir: str | None = None) -> DataFrame:
    """The per-configuration CV report, appended header-less to ``report_dir``."""
    def build(run):
        _ = run.fold_metrics()
        return spark.createDataFrame(cv_report_rows(run, input_name), CV_REPORT_SCHEMA)
    df = _with_run(spark, base_dir, build, grid)
    append_csv(df, report_dir or f"{tables.fresh_dir(spark, 'cv-report')}")
    return df


def build_tuning_grid(
    spark: SparkSession,
    base_dir: str,
    grid_name: str = "new",
    steps: Sequence[float] = (0.08, 0.09, 0.1, 0.11),
    batch_fractions: Sequence[float] = (0.1,),
    reg_types: Sequence[str | None] = ("l1", "l2"),
    reg_params: Sequence[float] = (0.001, 0.101, 0.201, 0.301, 0.401),
    grids_dir: str | None = None,
) -> DataFrame:
    """Save a grid of all combinations of the given values beside the saved grids.

    The table goes to ``grids_dir``, by default a new folder below the shared one; :func:`grid_search`
    finds the grid there by its name.  The first grid saved there takes all others of ``base_dir``
    along.  Each grid has a partition of its own, so saving one again replaces it and leaves the rest.
    """
    new = parameter_grid(spark, grid_name, steps, batch_fractions, reg_types, reg_params)
    path = tables.table_path(grids_dir or tables.fresh_dir(spark, "grids"), tables.GRIDS)
    rows = new
    if not tables.path_exists(spark, path):
        saved = tables.load(spark, base_dir, tables.GRIDS).where(~F.col("grid_name").eqNullSafe(grid_name))
        rows = new.unionByName(saved.select([F.col(f.name).cast(f.dataType) for f in new.schema]))
    # Names as they are could clash once they are folder names; their digests can't.
    rows.withColumn("saved_as", F.concat(F.lit("grid-"), F.md5(F.coalesce(F.concat(F.lit("="), "grid_name"), F.lit(""))))).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("saved_as").parquet(path)
    return spark.read.parquet(path).select(new.columns)


def grid_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every configuration of every grid with valid, reason and duplicate_of."""
    from tripfit.operators.grids import validate_grid
    return validate_grid(tables.load(spark, base_dir, tables.GRIDS))


GRID_VALIDATION_SQL = """
SELECT grid_name, CAST(config_no AS INTEGER) AS config_no, reason IS NULL AS valid, reason,
       CAST(CASE WHEN first_no < config_no THEN first_no END AS INTEGER) AS duplicate_of
FROM (SELECT *,
        CASE WHEN NOT coalesce(isfinite(step) AND step > 0, false) THEN 'step'
             WHEN NOT coalesce(isfinite(batch_fraction) AND batch_fraction > 0 AND batch_fraction <= 1, false)
               THEN 'batch_fraction'
             WHEN reg_type IS NOT NULL AND reg_type NOT IN ('l1', 'l2') THEN 'reg_type'
             WHEN NOT coalesce(isfinite(reg_param) AND reg_param >= 0, false) THEN 'reg_param'
        END AS reason,
        min(config_no) OVER (PARTITION BY grid_name, step, batch_fraction, reg_type, reg_param) AS first_no
      FROM tuning_grids)
"""
