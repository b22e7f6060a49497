"""Local linear trend model: demand is a level plus observation noise, with a stochastic level and slope.

See Durbin and Koopman, Time Series Analysis by State Space Methods (2012). Initialization is diffuse, so the
first two weeks determine the initial level and slope, and the likelihood is computed from the third week onward.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cartoncast.errors import SettingsError
from cartoncast.forecasters.batches import map_histories
from cartoncast.forecasters.training import to_gaussian_forecasts, explode_horizon_steps
from cartoncast.settings import Settings

KALMAN = "kalman_llt"

_MODEL_SCHEMA = (
    "n_weeks bigint, is_straight boolean, is_fitted boolean, log_likelihood double, "
    "noise_variance double, level_variance double, slope_variance double, trend_level double, trend_slope double, "
    "level_uncertainty double, joint_uncertainty double, slope_uncertainty double"
)
# Log ratios of the level and slope variances to the noise variance. Fitting starts with a grid search
# because the likelihood is often multimodal; the grid endpoints approximate a variance of 0.
_LEVEL_GRID = (-16, -6, -4.5, -3.5, -2.5, -1.5, -0.5, 0.5, 2, 8)
_SLOPE_GRID = (-24, -13, -11, -9.5, -8, -6.5, -5, -3.5, -2, 0, 2, 5, 8)
_REFINEMENT_STEPS = (1, 0.5, 0.25, 0.125)
_LINEARITY_TOLERANCE = 1e-9


class _FilterState(NamedTuple):
    """Filtered state, state covariance and one-step prediction error for a single week."""

    level: np.ndarray
    slope: np.ndarray
    level_uncertainty: np.ndarray
    joint_uncertainty: np.ndarray
    slope_uncertainty: np.ndarray
    error: np.ndarray | float = 0.0
    error_variance: np.ndarray | float = 1.0


def fit_trends(histories: DataFrame, settings: Settings) -> DataFrame:
    """Estimate the maximum-likelihood variances and final state for each SKU with enough history."""
    return map_histories(
        _filter_by_min_history(histories, settings), _fit, _MODEL_SCHEMA
    )


def forecast_trends(models: DataFrame, settings: Settings) -> DataFrame:
    """Extrapolate fitted trends. The variance combines state uncertainty with future process and observation noise."""
    steps = explode_horizon_steps(models.filter("is_fitted"), settings).selectExpr(
        "*",
        "trend_level + step * trend_slope AS expected",
        """level_uncertainty + 2 * step * joint_uncertainty + step * step * slope_uncertainty
            + noise_variance + step * level_variance + slope_variance * (step - 1) * step * (2 * step - 1) / 6
            AS variance""",
    )
    return to_gaussian_forecasts(steps, KALMAN, settings)


def estimate_trend_states(
    histories: DataFrame, settings: Settings, variances: tuple[float, float, float]
) -> DataFrame:
    """Return the filtered level and slope per SKU and week, given the noise, level and slope variances."""
    if min(variances) < 0 or max(variances) == 0:
        raise SettingsError("variances must not be negative, and one must be positive")

    def compute_states(
        demand: np.ndarray, observed: np.ndarray
    ) -> dict[str, np.ndarray]:
        states = list(
            _run_kalman_filter(_align_series_starts(demand, observed), *variances)
        )
        return {
            "levels": np.hstack([state.level for state in states]),
            "slopes": np.hstack([state.slope for state in states]),
            "n_states": observed.sum(axis=0, dtype=np.int32) - 1,
        }

    state_arrays = map_histories(
        _filter_by_min_history(histories, settings),
        compute_states,
        "levels array<double>, slopes array<double>, n_states int",
    )
    return state_arrays.selectExpr(
        "*", "posexplode(slice(levels, 1, n_states)) AS (week, trend_level)"
    ).selectExpr(
        "sku",
        "train_end_week - 7 * (n_states - 1 - week) AS week_start",
        "trend_level",
        "slopes[week] AS trend_slope",
        "trend_level + slopes[week] AS next_week_value",
    )


def _filter_by_min_history(histories: DataFrame, settings: Settings) -> DataFrame:
    return histories.filter(f"size(history) >= {settings.kalman_min_train_weeks}")


def _align_series_starts(demand: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Align series on their first observation so that those with equal variances share the same Kalman gains."""
    return np.take_along_axis(
        demand, np.argsort(~observed, axis=0, kind="stable"), axis=0
    )


def _run_kalman_filter(
    demand: np.ndarray,
    noise_var: float,
    level_var: np.ndarray | float,
    slope_var: np.ndarray | float,
) -> Iterator[_FilterState]:
    """Yield the filtered state from the second week onward, as (SKU, candidate variances) matrices."""
    y = demand[:, :, None]
    state = _FilterState(
        y[1], y[1] - y[0], noise_var, noise_var, 2 * noise_var + level_var + slope_var
    )
    yield state
    for observation in y[2:]:
        predicted = state.level + state.slope
        predicted_cov = state.joint_uncertainty + state.slope_uncertainty
        predicted_var = (
            state.level_uncertainty
            + state.joint_uncertainty
            + predicted_cov
            + level_var
        )
        error = observation - predicted
        error_var = predicted_var + noise_var
        level_gain = predicted_var / error_var
        slope_gain = predicted_cov / error_var
        state = _FilterState(
            predicted + level_gain * error,
            state.slope + slope_gain * error,
            level_gain * noise_var,
            slope_gain * noise_var,
            state.slope_uncertainty + slope_var - slope_gain * predicted_cov,
            error,
            error_var,
        )
        yield state


def _deduplicate_prefix_series(
    demand: np.ndarray, n_weeks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop series that are a prefix of the previous one. Return the rest and a column index for each input series.

    In a sweep, a SKU's histories are prefixes of its longest one, so a single filter pass covers them all.
    """
    is_padding = np.arange(len(demand))[:, None] >= n_weeks[1:]
    is_prefix = (n_weeks[1:] <= n_weeks[:-1]) & (
        is_padding | (demand[:, 1:] == demand[:, :-1])
    ).all(axis=0)
    is_distinct = np.append(True, ~is_prefix)
    return demand.compress(is_distinct, axis=1), is_distinct.cumsum() - 1


def _profile_likelihood(
    demand: np.ndarray, columns: np.ndarray, n_weeks: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the profile log-likelihood and maximum-likelihood noise variance at each search point.

    Series ``i`` is the first ``n_weeks[i]`` values of column ``columns[i]``. This is the hot path of the search,
    so it inlines ``_run_kalman_filter`` with in-place operations on (candidate, column) matrices.
    """
    level_var, slope_var = (
        np.atleast_2d(np.exp(points[..., axis])).T.copy() for axis in (0, 1)
    )
    level, slope, error, update, sse = np.zeros((5, len(level_var), demand.shape[1]))
    final_sse, final_log_det = np.zeros((2, len(level_var), len(n_weeks)))
    level += demand[1]
    slope += demand[1] - demand[0]
    # With unit noise variance, the gains equal the filtered level variance and the level-slope covariance.
    level_gain = 1.0
    slope_gain = 1.0
    slope_uncertainty = 2.0 + level_var + slope_var
    log_det = 0.0
    for n_obs, observation in enumerate(demand[2:], start=3):
        predicted_cov = slope_gain + slope_uncertainty
        predicted_var = level_gain + slope_gain + predicted_cov + level_var
        error_var = predicted_var + 1.0
        level_gain = predicted_var / error_var
        slope_gain = predicted_cov / error_var
        slope_uncertainty = slope_uncertainty + slope_var - slope_gain * predicted_cov
        log_det = log_det + np.log(error_var)
        level += slope
        np.subtract(observation, level, out=error)
        level += np.multiply(level_gain, error, out=update)
        slope += np.multiply(slope_gain, error, out=update)
        sse += np.divide(np.square(error, out=error), error_var, out=error)
        if (finished_idx := np.flatnonzero(n_weeks == n_obs)).size:
            final_sse[:, finished_idx] = sse[:, columns[finished_idx]]
            final_log_det[:, finished_idx] = np.broadcast_to(log_det, sse.shape)[
                :, columns[finished_idx]
            ]
    n_errors = n_weeks - 2
    noise_var = final_sse / n_errors
    return (
        -0.5 * (n_errors * (np.log(2 * np.pi * noise_var) + 1) + final_log_det).T,
        noise_var.T,
    )


def _fit(demand: np.ndarray, observed: np.ndarray) -> dict[str, np.ndarray]:
    n_weeks = observed.sum(axis=0)
    sku_idx = np.arange(demand.shape[1])
    is_linear = (
        np.abs(np.diff(demand, 2, axis=0)) * observed[:-2] <= _LINEARITY_TOLERANCE
    ).all(axis=0)
    demand = _align_series_starts(demand, observed)

    grid = np.array(list(product(_LEVEL_GRID, _SLOPE_GRID)))
    best_params = grid[
        _profile_likelihood(
            *_deduplicate_prefix_series(demand, n_weeks), n_weeks, grid
        )[0].argmax(axis=1)
    ]
    for step in _REFINEMENT_STEPS:
        candidates = best_params[:, None] + np.array(
            list(product((0, -step, step), repeat=2))
        )
        log_likelihoods, noise_vars = _profile_likelihood(
            demand, sku_idx, n_weeks, candidates
        )
        best_idx = sku_idx, log_likelihoods.argmax(axis=1)
        best_params = candidates[best_idx]

    noise_var = np.where(is_linear, 0.0, noise_vars[best_idx])
    var_ratios = np.exp(best_params)
    states = np.array(
        [
            np.broadcast_arrays(*state)
            for state in _run_kalman_filter(
                demand, 1.0, var_ratios[:, :1], var_ratios[:, 1:]
            )
        ]
    )
    final_state = _FilterState(*states[n_weeks - 2, :, sku_idx, 0].T)
    model = {
        "noise_variance": noise_var,
        "level_variance": noise_var * var_ratios[:, 0],
        "slope_variance": noise_var * var_ratios[:, 1],
        "trend_level": final_state.level,
        "trend_slope": final_state.slope,
        "level_uncertainty": noise_var * final_state.level_uncertainty,
        "joint_uncertainty": noise_var * final_state.joint_uncertainty,
        "slope_uncertainty": noise_var * final_state.slope_uncertainty,
    }
    return {
        "n_weeks": n_weeks,
        "is_straight": is_linear,
        "is_fitted": np.isfinite(list(model.values())).all(axis=0),
        "log_likelihood": np.ma.masked_array(log_likelihoods[best_idx], is_linear),
        **model,
    }
