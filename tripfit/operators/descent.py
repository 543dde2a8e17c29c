"""Linear regression by gradient descent, trained from shared aggregates.

The least-squares gradient over a batch B at parameters ``v = (w, b)`` is

    g = (G v - c) / n,   G = sum_B z z',  c = sum_B z y,  z = (x, 1),

and neither ``G`` nor ``c`` depends on ``v``.  So one Spark aggregation
can produce the sums of *every* batch of *every* descent step, for every
cross-validation fold at once, before any model exists:

* full batch: one group of sums per fold;
* mini-batch: the training rows are exploded over steps ``t = 1..T``
  and each (row, t) is kept when its hash draw falls in the batch.
  Batches of smaller fractions are nested inside larger ones, so each
  (row, t) is tagged with the narrowest fraction band it belongs to and
  per-fraction sums are cumulative sums over bands.

The result is a table of ``bands x T x folds`` rows of a few numbers -
its size depends on the grid, never on the data - which is fetched once
and the descent recursion for all models runs on it in vectorised NumPy.
The training sums of fold ``k`` are those of the other folds, added up.

Descent rule (per model): start at ``w = 0, b = 1``; for ``t = 1..T``
skip the step if its batch is empty, else with ``eta = step / sqrt(t)``

* none: ``v' = v - eta g``
* l2:   ``v' = v (1 - eta L) - eta g``
* l1:   ``u = v - eta g``, ``v' = sign(u) max(0, |u| - eta L)``

with the intercept penalised like the weights.  From the second applied
step on, stop when ``|v' - v| < tol max(|v'|, 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfit.functions.hashing import DEFAULT_SEED, batch_draw, batch_threshold, key_hash_pair

DEFAULT_ITERATIONS = 100
DEFAULT_TOLERANCE = 1e-3
REG_TYPES = ("l1", "l2")


@dataclass(frozen=True)
class Config:
    """One hyperparameter configuration of the trainer."""

    config_no: int
    step: float
    batch_fraction: float
    reg_type: str | None
    reg_param: float

    @property
    def full_batch(self) -> bool:
        return self.batch_fraction >= 1.0


@dataclass
class Fit:
    """A fitted model: weights in feature order, intercept and steps taken."""

    weights: list[float]
    intercept: float
    iterations: int


def _sum_columns(features: Sequence[str]) -> list[tuple[str, F.Column]]:
    """Aggregates that determine every gradient: sum z_i z_j, sum z_i y, sum y^2."""
    z = [F.col(c) for c in features] + [F.lit(1.0)]
    y = F.col("label")
    out = []
    d1 = len(z)
    for i in range(d1):
        for j in range(i, d1):
            out.append((f"zz_{i}_{j}", F.sum(z[i] * z[j])))
    for i in range(d1):
        out.append((f"zy_{i}", F.sum(z[i] * y)))
    out.append(("yy", F.sum(y * y)))
    return out


def _n_sums(d: int) -> int:
    d1 = d + 1
    return d1 * (d1 + 1) // 2 + d1 + 1


def _unpack(sums: np.ndarray, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split the trailing axis of ``sums`` into G, c, n and sum y^2."""
    d1 = d + 1
    lead = sums.shape[:-1]
    G = np.zeros(lead + (d1, d1))
    k = 0
    for i in range(d1):
        for j in range(i, d1):
            G[..., i, j] = sums[..., k]
            G[..., j, i] = sums[..., k]
            k += 1
    c = sums[..., k:k + d1]
    k += d1
    yy = sums[..., k]
    n = G[..., d1 - 1, d1 - 1]
    return G, c, n, yy


@dataclass
class GradientSums:
    """Per-(fraction, step, group) sums over training rows.

    ``values[j, t, g]`` holds the sums of the batch of ``fractions[j]`` at
    step ``t`` (index 0 is unused) over rows of group ``groups[g]``.  A
    full-batch fraction has the same sums at every step.
    """

    features: tuple[str, ...]
    fractions: tuple[float, ...]
    groups: tuple[int, ...]
    iterations: int
    values: np.ndarray

    def train_sums(self, fraction: float, exclude_group: int | None) -> np.ndarray:
        """Sums per step over every group except ``exclude_group``; shape (T + 1, K)."""
        j = self.fractions.index(fraction)
        if exclude_group is None:
            return self.values[j].sum(axis=1)
        # Adding up the others, not subtracting one: an extreme row of a
        # group must leave no trace in the sums without that group.
        return np.delete(self.values[j], self.groups.index(exclude_group), axis=1).sum(axis=1)

    def total_sums(self, fraction: float = 1.0) -> np.ndarray:
        return self.train_sums(fraction, None)


def with_batch_hashes(examples: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds the two batch-draw hashes ``h1`` and ``h2`` of each row's key."""
    h1, h2 = key_hash_pair("batch", key, seed)
    return examples.withColumn("h1", h1).withColumn("h2", h2)


def gradient_sums(
    rows: DataFrame,
    features: Sequence[str],
    fractions: Sequence[float],
    iterations: int = DEFAULT_ITERATIONS,
    group_col: str | None = "fold",
    groups: Sequence[int] | None = None,
) -> GradientSums:
    """Aggregate the sums of every batch, step and group in at most two jobs.

    ``rows`` holds the training rows with ``label``, the feature columns,
    the group column (if any) and, when a fraction is below 1, ``h1`` and
    ``h2`` from :func:`with_batch_hashes`.  A group column of arrays puts a
    row into each group it lists, after the batches are drawn.
    """
    features = tuple(features)
    d = len(features)
    fracs = tuple(sorted({float(f) for f in fractions}))
    several = bool(group_col) and isinstance(rows.schema[group_col].dataType, T.ArrayType)
    group_expr = F.col(group_col) if several else F.col(group_col).cast("int") if group_col else F.lit(0)

    def by_group(drawn: DataFrame) -> DataFrame:
        return drawn.withColumn("g", F.explode("g")) if several else drawn

    sums = _sum_columns(features)
    names = [n for n, _ in sums]
    out: dict[tuple[int, int, int], np.ndarray] = {}

    full = [f for f in fracs if f >= 1.0]
    if full:
        agg = by_group(rows.select(group_expr.alias("g"), "label", *features)).groupBy("g").agg(
            *[e.alias(n) for n, e in sums])
        for r in agg.collect():
            out[(-1, 0, r["g"])] = np.array([r[n] if r[n] is not None else 0.0 for n in names], float)

    mini = [f for f in fracs if 0.0 < f < 1.0]
    if mini:
        thresholds = [batch_threshold(f) for f in mini]
        steps = rows.select(
            group_expr.alias("g"), "label", *features, "h1", "h2",
            F.explode(F.sequence(F.lit(1), F.lit(iterations))).alias("t"),
        ).withColumn("u", batch_draw("h1", "h2", "t"))
        band = None
        for j, th in enumerate(thresholds):
            band = F.when(F.col("u") < th, j) if band is None else band.when(F.col("u") < th, j)
        agg = (
            by_group(steps.where(F.col("u") < thresholds[-1]))
            .groupBy(band.alias("band"), "t", "g")
            .agg(*[e.alias(n) for n, e in sums])
        )
        for r in agg.collect():
            out[(r["band"], r["t"], r["g"])] = np.array(
                [r[n] if r[n] is not None else 0.0 for n in names], float
            )

    if groups is None:
        groups = sorted({g for (_, _, g) in out})
    groups = tuple(int(g) for g in groups)
    values = np.zeros((len(fracs), iterations + 1, len(groups), _n_sums(d)))
    gi = {g: i for i, g in enumerate(groups)}
    for (band, t, g), vec in out.items():
        if g not in gi:
            continue
        if band == -1:
            values[fracs.index(max(full)), :, gi[g]] += vec
        else:
            values[fracs.index(mini[band]), t, gi[g]] += vec
    # Nested batches: fraction j's batch is the union of bands 0..j.
    mini_idx = [fracs.index(f) for f in mini]
    for a, b in zip(mini_idx, mini_idx[1:]):
        values[b] += values[a]
    # Every full-batch fraction (>= 1) sees the same rows.
    for f in full:
        values[fracs.index(f)] = values[fracs.index(max(full))]
    values[[fracs.index(f) for f in full], 0] = 0.0
    return GradientSums(features, fracs, groups, iterations, values)


class Descent:
    """Models that take their descent steps side by side: M of them with d weights each.

    ``v`` has shape (M, d + 1), the intercept last; ``iterations`` is the step at which a model
    stopped, and ``done`` says which have met the stopping rule.
    """

    def __init__(self, steps: np.ndarray, reg_types: Sequence[str | None], reg_params: np.ndarray, d: int,
                 iterations: int = DEFAULT_ITERATIONS, tolerance: float = DEFAULT_TOLERANCE):
        models = len(steps)
        self.v = np.zeros((models, d + 1))
        self.v[:, -1] = 1.0
        self.iterations = np.full(models, iterations, dtype=int)
        self.done = np.zeros(models, dtype=bool)
        self._applied = np.zeros(models, dtype=int)
        self._steps, self._tolerance = steps, tolerance
        self._l1 = np.array([r == "l1" for r in reg_types])[:, None]
        self._l2 = np.array([r == "l2" for r in reg_types])[:, None]
        self._strength = np.where(self._l1 | self._l2, np.reshape(reg_params, (-1, 1)), 0.0)

    def take(self, t: int, G: np.ndarray, c: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Step ``t`` of every model from its batch's sums; tells which models moved."""
        active = (~self.done) & (n > 0)
        if not active.any():
            return active
        with np.errstate(all="ignore"):
            g = (np.einsum("mij,mj->mi", G, self.v) - c) / np.where(n > 0, n, 1.0)[:, None]
            eta = (self._steps / np.sqrt(t))[:, None]
            plain = self.v - eta * g
            shrunk = self.v * (1.0 - eta * self._strength) - eta * g
            soft = np.sign(plain) * np.maximum(0.0, np.abs(plain) - eta * self._strength)
            new = np.where(self._l2, shrunk, np.where(self._l1, soft, plain))
            new = new + 0.0  # clears the negative zero soft-thresholding can give
            self._applied += active
            moved = np.linalg.norm(new - self.v, axis=1)
            scale = np.maximum(np.linalg.norm(new, axis=1), 1.0)
            converged = active & (self._applied >= 2) & (moved < self._tolerance * scale)
        self.v = np.where(active[:, None], new, self.v)
        self.iterations = np.where(converged, t, self.iterations)
        self.done |= converged
        return active


def descend(
    train: np.ndarray,
    steps: np.ndarray,
    reg_types: Sequence[str | None],
    reg_params: np.ndarray,
    d: int,
    iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
    trace: bool = False,
):
    """Run the descent recursion for M models at once.

    ``train`` has shape (M, T + 1, K): each model's batch sums per step.
    Returns (v, iterations) with v of shape (M, d + 1), the intercept last;
    with ``trace`` also a list of (t, model mask, v) after each step, and
    which models met the stopping rule.
    """
    G, c, n, _ = _unpack(train, d)
    models = Descent(steps, reg_types, reg_params, d, iterations, tolerance)
    history = []
    for t in range(1, iterations + 1):
        active = models.take(t, G[:, t], c[:, t], n[:, t])
        if trace and active.any():
            history.append((t, active, models.v))
    if trace:
        return models.v, models.iterations, history, models.done
    return models.v, models.iterations


# Models that one slice of ``fit_configs`` runs side by side.
FIT_SLICE = 4096


def fit_configs(
    sums: GradientSums,
    configs: Sequence[Config],
    exclude_groups: Sequence[int | None],
    tolerance: float = DEFAULT_TOLERANCE,
    slice_width: int = FIT_SLICE,
) -> list[tuple[Config, int | None, Fit]]:
    """Fit every configuration on every training set given by an excluded group.

    ``None`` in ``exclude_groups`` means all groups (a refit on the whole
    training split).  Returns (config, excluded group, fit) triples.
    Models run side by side in slices of ``slice_width``, so memory does
    not grow with the grid.
    """
    pairs = [(cfg, g) for cfg in configs for g in exclude_groups]
    return [fit for first in range(0, len(pairs), slice_width)
            for fit in _fit_slice(sums, pairs[first:first + slice_width], tolerance)]


def _fit_slice(
    sums: GradientSums, pairs: Sequence[tuple[Config, int | None]], tolerance: float
) -> list[tuple[Config, int | None, Fit]]:
    d = len(sums.features)
    train = np.stack([sums.train_sums(cfg.batch_fraction if cfg.batch_fraction < 1 else 1.0, g)
                      if cfg.batch_fraction > 0 else np.zeros_like(sums.values[0].sum(axis=1))
                      for cfg, g in pairs])
    steps = np.array([cfg.step for cfg, _ in pairs], float)
    regs = [cfg.reg_type for cfg, _ in pairs]
    params = np.array([cfg.reg_param for cfg, _ in pairs], float)
    v, its = descend(train, steps, regs, params, d, sums.iterations, tolerance)
    return [
        (cfg, g, Fit([float(x) for x in v[m, :-1]], float(v[m, -1]), int(its[m])))
        for m, (cfg, g) in enumerate(pairs)
    ]


def fit_one(
    rows: DataFrame,
    features: Sequence[str],
    step: float,
    batch_fraction: float = 1.0,
    reg_type: str | None = None,
    reg_param: float = 0.0,
    iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
    seed: int = DEFAULT_SEED,
    trace: bool = False,
):
    """Fit one model on all of ``rows`` (label plus feature columns, keyed by row_id)."""
    if reg_type is not None and reg_type not in REG_TYPES:
        raise ValueError(f"unknown reg_type {reg_type!r}; use 'l1', 'l2' or None")
    fractions = [batch_fraction] if batch_fraction > 0 else []
    if 0 < batch_fraction < 1:
        rows = with_batch_hashes(rows, seed=seed)
    sums = gradient_sums(rows, features, fractions, iterations, group_col=None, groups=[0])
    d = len(features)
    if batch_fraction > 0:
        train = sums.train_sums(batch_fraction if batch_fraction < 1 else 1.0, None)[None]
    else:
        train = np.zeros((1, iterations + 1, _n_sums(d)))
    out = descend(train, np.array([step]), [reg_type], np.array([reg_param]), d,
                  iterations, tolerance, trace=trace)
    v, its = out[0], out[1]
    fit = Fit([float(x) for x in v[0, :-1]], float(v[0, -1]), int(its[0]))
    if not trace:
        return fit
    steps = [(t, [float(x) for x in vt[0, :-1]], float(vt[0, -1])) for t, act, vt in out[2] if act[0]]
    return fit, steps, train[0]


def quadratic_mse(sums_row: np.ndarray, weights: Sequence[float], intercept: float, d: int) -> float:
    """Mean of (w.x + b - y)^2 over the rows summarised by ``sums_row``."""
    G, c, n, yy = _unpack(sums_row, d)
    v = np.array(list(weights) + [intercept])
    with np.errstate(all="ignore"):
        return float((yy - 2.0 * v @ c + v @ G @ v) / n)


FIT_SCHEMA = T.StructType(
    [
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("iterations", T.IntegerType()),
    ]
)


def fit_frame(spark: SparkSession, fit: Fit) -> DataFrame:
    return spark.createDataFrame([(fit.weights, fit.intercept, fit.iterations)], FIT_SCHEMA)
