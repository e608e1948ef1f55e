"""Least-squares fits of ceiling / (1 + exp(-rate * (time - midpoint))) to many short series.

For a given rate and midpoint the optimal ceiling has a closed form, so only those two parameters are searched.
A coarse grid search avoids local optima, then a local search with decreasing step sizes refines each series' best
point. The search is vectorized over each Arrow batch of series.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GRID_POINTS_PER_AXIS = 25
# Local search step sizes, as fractions of each parameter's allowed range.
_STEPS = np.geomspace(0.05, 1e-5, 80)


def fit_logistic(
    series: Column,
    times: Sequence[int],
    rate_bounds: tuple[float, float],
    midpoint_bounds: tuple[float, float],
) -> Column:
    """Fit a logistic curve to each array in `series` and return a struct of rate, midpoint, ceiling and r_squared.

    Each array holds one value per entry in `times`. `rate_bounds` and `midpoint_bounds` are (min, max) pairs.
    A null array produces null fields.
    """
    time_points = np.array(times, dtype=float)
    low, high = np.array([np.log(rate_bounds), midpoint_bounds]).T

    @pandas_udf("rate double, midpoint double, ceiling double, r_squared double")
    def fit(batch: pd.Series) -> pd.DataFrame:
        non_null = batch.dropna()
        observed = np.array(non_null.tolist(), dtype=float).reshape(
            -1, len(time_points)
        )
        best_params = _search_parameters(observed, time_points, low, high)
        return (
            _summarize_fit(observed, time_points, best_params)
            .set_index(non_null.index)
            .reindex(batch.index)
        )

    return fit(series)


def _search_parameters(
    observed: np.ndarray, times: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Find the (log rate, midpoint) whose curve has the highest cosine similarity to each series."""
    grid = (low + high) / 2 + _square_grid(_GRID_POINTS_PER_AXIS) * (high - low) / 2
    best_params = grid[
        (observed @ _l2_normalize(_logistic_curves(grid, times)).T).argmax(axis=1)
    ]
    for step_size in _STEPS:
        candidates = np.clip(
            best_params[:, None, :] + _square_grid(3) * (high - low) * step_size,
            low,
            high,
        )
        similarity = np.einsum(
            "st,snt->sn", observed, _l2_normalize(_logistic_curves(candidates, times))
        )
        best_params = candidates[np.arange(len(observed)), similarity.argmax(axis=1)]
    return best_params


def _summarize_fit(
    observed: np.ndarray, times: np.ndarray, params: np.ndarray
) -> pd.DataFrame:
    curves = _logistic_curves(params, times)
    ceiling = (observed * curves).sum(axis=1) / (curves**2).sum(axis=1)
    r_squared = 1 - ((observed - ceiling[:, None] * curves) ** 2).mean(
        axis=1
    ) / observed.var(axis=1)
    log_rate, midpoint = params.T
    return pd.DataFrame(
        {
            "rate": np.exp(log_rate),
            "midpoint": midpoint,
            "ceiling": ceiling,
            "r_squared": r_squared,
        }
    )


def _logistic_curves(params: np.ndarray, times: np.ndarray) -> np.ndarray:
    log_rate = params[..., :1]
    midpoint = params[..., 1:]
    return 1 / (1 + np.exp(-np.exp(log_rate) * (times - midpoint)))


def _l2_normalize(curves: np.ndarray) -> np.ndarray:
    return curves / np.linalg.norm(curves, axis=-1, keepdims=True)


def _square_grid(points_per_axis: int) -> np.ndarray:
    axis = np.linspace(-1, 1, points_per_axis)
    return np.stack(np.meshgrid(axis, axis), axis=-1).reshape(-1, 2)
