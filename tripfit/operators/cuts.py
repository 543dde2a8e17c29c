"""Tuning on many overlapping training sets from the gradient sums of one pass.

A training set that grows (by key, by month) is cut into ranges, and every range gets its own sums for
each fold.  The sums of a cut are those of its ranges added up, so all cuts share one pass over the
data.  The errors of a linear model on the rows of a fold follow from the same sums, so choosing a
configuration takes no further pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tripfit.operators import descent as D


@dataclass
class Winner:
    """The chosen configuration, its cross-validated rmse and its model on the whole training set."""

    config: D.Config
    cv_rmse: float
    fit: D.Fit


def fold_sums(sums: D.GradientSums, k: int, wanted: Callable[[int], bool]) -> D.GradientSums:
    """The sums of each fold over some ranges; group ``range * k + fold`` holds those of one range."""
    values = np.zeros((*sums.values.shape[:2], k, sums.values.shape[3]))
    for place, group in enumerate(sums.groups):
        if wanted(group // k):
            values[:, :, group % k] += sums.values[:, :, place]
    return D.GradientSums(sums.features, sums.fractions, tuple(range(k)), sums.iterations, values)


def row_counts(sums: D.GradientSums) -> list[int]:
    """Rows of each group."""
    full = sums.values[sums.fractions.index(1.0), 1]
    return [int(n) for n in D._unpack(full, len(sums.features))[2]]


def tuned(sums: D.GradientSums, configs: Sequence[D.Config]) -> Winner | None:
    """The configuration with the least cross-validated rmse, fitted on all folds.

    Ties go to the first in the grid.  None if a fold is empty or no configuration is finite on every
    fold.
    """
    if not configs or 0 in row_counts(sums):
        return None
    full, d = sums.values[sums.fractions.index(1.0), 1], len(sums.features)
    errors: dict[int, list[float]] = {}
    for config, group, fit in D.fit_configs(sums, configs, sums.groups):
        mse = D.quadratic_mse(full[sums.groups.index(group)], fit.weights, fit.intercept, d)
        errors.setdefault(config.config_no, []).append(math.sqrt(max(mse, 0.0)) if math.isfinite(mse) else math.inf)
    means = {no: sum(x) / len(x) for no, x in errors.items()}
    best = min(configs, key=lambda c: (means[c.config_no], c.config_no))
    if not math.isfinite(means[best.config_no]):
        return None
    (_, _, fit), = D.fit_configs(sums, [best], [None])
    return Winner(best, means[best.config_no], fit)


def fractions_of(configs: Sequence[D.Config]) -> list[float]:
    """The batch fractions that :func:`tuned` needs sums of."""
    return sorted({c.batch_fraction for c in configs if c.batch_fraction > 0} | {1.0})
