"""Vectorized Huber regression for a batch of short series. This runs inside Spark tasks."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_DELTA = 0.001
_RELATIVE_TOLERANCE = 1e-5
_ABSOLUTE_TOLERANCE = 1e-8
_MOST_STEPS = 20_000


def _pad_series(series: pd.Series, valid_mask: np.ndarray) -> np.ndarray:
    matrix = np.zeros(valid_mask.shape)
    matrix[valid_mask] = np.concatenate(series.to_numpy())
    return matrix


def _fit_weighted_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weighted least-squares slope, intercept and residuals for each row."""
    mean_x, mean_y = (np.average(values, axis=1, weights=weights) for values in (x, y))
    dx, dy = x - mean_x[:, None], y - mean_y[:, None]
    slope = (weights * dx * dy).sum(axis=1) / (weights * dx * dx).sum(axis=1)
    return (
        slope,
        mean_y - slope * mean_x,
        np.where(weights > 0, dy - slope[:, None] * dx, 0.0),
    )


def fit_huber_lines(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
    """Fit a line to each pair of arrays by iteratively reweighted least squares.

    ``delta`` is twice the median absolute residual of the OLS fit. After each iteration, the
    weighted residuals scaled to within ``delta`` are dual feasible and so give a lower bound on the
    optimal loss. A series converges when its duality gap is within tolerance. Raises
    ``ArithmeticError`` if any series fails to converge.
    """
    lengths = xs.map(len).to_numpy()
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    x = _pad_series(xs, valid_mask)
    y = _pad_series(ys, valid_mask)
    slope, intercept, residual = _fit_weighted_line(x, y, valid_mask.astype(float))
    median_abs_residual = np.nanmedian(
        np.where(valid_mask, np.abs(residual), np.nan), axis=1
    )
    delta = np.maximum(2 * median_abs_residual, _MIN_DELTA)
    loss = np.zeros(len(x))

    active = np.arange(len(x))
    for _ in range(_MOST_STEPS):
        threshold = delta[active, None]
        weights = (
            valid_mask[active] * threshold / np.maximum(np.abs(residual), threshold)
        )
        slope[active], intercept[active], residual = _fit_weighted_line(
            x[active], y[active], weights
        )
        clipped = np.clip(residual, -threshold, threshold)
        loss[active] = (clipped * (residual - clipped / 2)).sum(axis=1)
        dual = weights * residual
        dual *= threshold / np.maximum(
            np.abs(dual).max(axis=1, keepdims=True), threshold
        )
        lower_bound = (dual * (residual - dual / 2)).sum(axis=1)
        unconverged = (
            loss[active] - lower_bound
            > _RELATIVE_TOLERANCE * lower_bound + _ABSOLUTE_TOLERANCE
        )
        active = active[unconverged]
        residual = residual[unconverged]
        if not active.size:
            return pd.DataFrame(
                {"delta": delta, "slope": slope, "intercept": intercept, "loss": loss}
            )
    raise ArithmeticError(
        f"{active.size} robust lines have not converged after {_MOST_STEPS} steps"
    )
