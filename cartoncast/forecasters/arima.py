"""Non-seasonal ARIMA with automatic order selection.

Follows Hyndman and Khandakar, Automatic Time Series Forecasting (2008): KPSS tests determine the differencing
order, each candidate order is fitted by conditional least squares, and the one with the lowest AICc is selected.
First-differenced series are fitted with and without drift, which is stored in ``mean``.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from cartoncast.forecasters.batches import map_histories
from cartoncast.forecasters.training import to_gaussian_forecasts, explode_horizon_steps
from cartoncast.settings import Settings

ARIMA = "arima_plus"
MIN_TRAIN_WEEKS = 3
MAX_TERMS = 3
MAX_DIFFERENCES = 2

_MODEL_SCHEMA = (
    "n_weeks bigint, is_fitted boolean, d bigint, last_values array<double>, p bigint, q bigint, mean double, "
    "ar array<double>, ma array<double>, noise_variance double, aicc double, last_shocks array<double>"
)
_N_LAGS = MAX_TERMS + MAX_DIFFERENCES
# The 5% critical value of the KPSS test for level stationarity.
_KPSS_CRITICAL = 0.463
_GAUSS_NEWTON_STEPS = 8
# Keeps roots off the unit circle, where forecasts diverge and the MA filter is not invertible.
_MAX_REFLECTION = 0.99


def fit_arima(histories: DataFrame, settings: Settings) -> DataFrame:
    """Fit ARIMA per SKU, returning the order, coefficients, and latest values and residuals needed to forecast."""
    return map_histories(
        histories.filter(f"size(history) >= {MIN_TRAIN_WEEKS}"), _fit, _MODEL_SCHEMA
    )


def forecast_arima(models: DataFrame, settings: Settings) -> DataFrame:
    """Forecast from fitted models. The forecast variance is based on the sum of squared impulse responses."""
    steps = explode_horizon_steps(
        _with_forecast_paths(models, settings.horizon_weeks), settings
    ).selectExpr(
        "*",
        "path[step - 1] AS expected",
        "noise_variance * aggregate(slice(responses, 1, step - 1), 1D, (total, r) -> total + r * r) AS variance",
    )
    return to_gaussian_forecasts(steps, ARIMA, settings)


def describe_models(models: DataFrame) -> DataFrame:
    """Return each fitted model's order, drift, coefficients and unclipped week-10 forecast as scalar columns."""
    return _with_forecast_paths(models, 10).selectExpr(
        "sku",
        "n_weeks",
        "p",
        "d",
        "q",
        "d = 1 AND mean != 0 AS has_drift",
        "mean AS series_mean",
        *(
            f"{column}[{lag}] AS {column}_{lag + 1}"
            for column in ("ar", "ma")
            for lag in range(MAX_TERMS)
        ),
        "noise_variance",
        "path[9] AS week_10_value",
    )


def _with_forecast_paths(models: DataFrame, n_steps: int) -> DataFrame:
    """Add point forecasts (``path``) and impulse responses (``responses``) for the next ``n_steps`` weeks."""
    unit_impulse = f"array(1D{', 0D' * (_N_LAGS - 1)})"
    intercept = f"mean * (1 - {' - '.join(f'ar[{lag}]' for lag in range(MAX_TERMS))})"
    return (
        models.filter("is_fitted")
        .selectExpr(
            "*",
            f"array({', '.join(_lag_coefficient(lag) for lag in range(1, _N_LAGS + 1))}) AS lag_weights",
        )
        .selectExpr(
            "*",
            f"{_forecast_recursively('last_values', 'last_shocks', intercept, n_steps)} AS path",
            f"{_forecast_recursively(unit_impulse, unit_impulse, '0D', n_steps)} AS responses",
        )
    )


def _lag_coefficient(lag: int) -> str:
    """Build SQL for the coefficient at ``lag`` after multiplying the AR and differencing polynomials."""

    def ar_coef(k: int) -> str:
        return "-1D" if k == 0 else f"coalesce(get(ar, {k - 1}), 0D)"

    return f"{ar_coef(lag)} - d * {ar_coef(lag - 1)} + int(d = 2) * {ar_coef(lag - 2)}"


def _forecast_recursively(
    values: str, residuals: str, intercept: str, n_steps: int
) -> str:
    """Build SQL for forecasts in step order from newest-first values and residuals, assuming zero future errors."""
    terms = [
        intercept,
        *(f"lag_weights[{lag}] * past[{lag}]" for lag in range(_N_LAGS)),
    ]
    terms += [
        f"coalesce(get(ma, step - 1 + {lag}), 0D) * {residuals}[{lag}]"
        for lag in range(MAX_TERMS)
    ]
    return (
        f"aggregate(sequence(1, {n_steps}), {values}, (past, step) -> concat(array({' + '.join(terms)}), past), "
        f"past -> reverse(slice(past, 1, {n_steps})))"
    )


def _fit(demand: np.ndarray, observed: np.ndarray) -> dict[str, np.ndarray]:
    padding = ((_N_LAGS, 0), (0, 0))
    demand = np.pad(demand, padding)
    observed = np.pad(observed, padding)
    n_weeks = observed.sum(axis=0)

    series, d = demand, np.zeros_like(n_weeks)
    for _ in range(MAX_DIFFERENCES):
        is_nonstationary = _kpss_statistic(series, observed) > _KPSS_CRITICAL
        observed = np.where(is_nonstationary, _lag_series(observed, 1), observed)
        series = (
            np.where(is_nonstationary, series - _lag_series(series, 1), series)
            * observed
        )
        d += is_nonstationary

    # Append a copy of each first-differenced series so it is also fitted with drift.
    best_idx = np.arange(len(d))
    d1_idx = np.flatnonzero(d == 1)
    fit_idx = np.append(best_idx, d1_idx)
    fits = _fit_best_order(
        series.take(fit_idx, 1),
        observed.take(fit_idx, 1),
        np.append(d == 0, d[d1_idx] == 1),
    )
    drift_idx = np.flatnonzero(fits["aicc"][len(d) :] < fits["aicc"][d1_idx])
    best_idx[d1_idx[drift_idx]] = len(d) + drift_idx
    models = {name: values[best_idx] for name, values in fits.items()}
    is_fitted = np.isfinite(models["noise_variance"])
    return {
        "n_weeks": n_weeks,
        "is_fitted": is_fitted,
        "d": d,
        "last_values": demand[::-1][:_N_LAGS].T,
        **models,
    }


def _fit_best_order(
    series: np.ndarray, observed: np.ndarray, has_mean: np.ndarray
) -> dict[str, np.ndarray]:
    """Fit all candidate orders to the differenced series, demeaned where ``has_mean``, and select by lowest AICc."""
    n = observed.sum(axis=0)
    sku_idx = np.arange(series.shape[1])
    mean = np.where(has_mean, series.sum(axis=0) / n, 0.0)
    series = (series - mean) * observed

    orders = np.array(
        [
            (p, n_terms - p)
            for n_terms in range(MAX_TERMS + 1)
            for p in range(n_terms + 1)
        ]
    )
    ar, ma, residuals = map(
        np.array, zip(*(_fit_order(series, p, q) for p, q in orders))
    )
    sse = (residuals**2).sum(axis=1)
    n_coefficients = orders.sum(axis=1)[:, None] + has_mean
    penalty = 2 * (n_coefficients + 1) * n / np.maximum(n - n_coefficients - 2, 0)
    aicc = n * (np.log(2 * np.pi * np.maximum(sse / n, 1e-18)) + 1) + penalty
    best_idx = aicc.argmin(axis=0)
    return {
        "p": orders[best_idx, 0],
        "q": orders[best_idx, 1],
        "mean": mean,
        "ar": ar[best_idx, :, sku_idx],
        "ma": ma[best_idx, :, sku_idx],
        "noise_variance": sse[best_idx, sku_idx]
        / (n - n_coefficients[best_idx, sku_idx]),
        "aicc": aicc[best_idx, sku_idx],
        "last_shocks": residuals[best_idx, ::-1, sku_idx][:, :MAX_TERMS],
    }


def _lag_series(series: np.ndarray, lag: int) -> np.ndarray:
    return np.concatenate([np.zeros_like(series[:lag]), series[:-lag]])


def _kpss_statistic(series: np.ndarray, observed: np.ndarray) -> np.ndarray:
    n = observed.sum(axis=0)
    deviations = (series - series.sum(axis=0) / n) * observed
    n_lags = np.floor(3 * np.sqrt(n) / 13)
    long_run_sum = (deviations**2).sum(axis=0)
    for lag in range(1, int(n_lags.max()) + 1):
        weight = np.maximum(1 - lag / (n_lags + 1), 0)
        long_run_sum += (
            2 * weight * (deviations * _lag_series(deviations, lag)).sum(axis=0)
        )
    return (deviations.cumsum(axis=0) ** 2).sum(axis=0) / (
        n * np.maximum(long_run_sum, 1e-12)
    )


def _fit_order(
    series: np.ndarray, p: int, q: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate AR and MA coefficients and residuals by damped Gauss-Newton, accepting only improving steps per SKU."""
    coefs, residuals = np.zeros((p + q, series.shape[1])), series
    damping = np.full(series.shape[1], 1e-3)
    sse = (residuals**2).sum(axis=0)
    for _ in range(_GAUSS_NEWTON_STEPS if p + q else 0):
        filtered = [
            (_invert_ma_filter(values, coefs[p:]), n_lags)
            for values, n_lags in ((series, p), (residuals, q))
            if n_lags
        ]
        jacobian_terms = [
            (values, lag + 1) for values, n_lags in filtered for lag in range(n_lags)
        ]
        hessian = np.empty((series.shape[1], p + q, p + q))
        for i, j in combinations_with_replacement(range(p + q), 2):
            hessian[:, i, j] = hessian[:, j, i] = _lagged_dot_product(
                *jacobian_terms[i], *jacobian_terms[j]
            )
        hessian += np.eye(p + q) * (hessian * damping[:, None, None] + 1e-12)
        gradient = np.column_stack(
            [_lagged_dot_product(*term, residuals, 0) for term in jacobian_terms]
        )
        trial_coefs = coefs + np.linalg.solve(hessian, gradient[..., None])[..., 0].T
        ar_component = np.zeros_like(series)
        for lag, coef in enumerate(trial_coefs[:p], start=1):
            ar_component[lag:] += coef * series[:-lag]
        trial_residuals = _invert_ma_filter(
            np.subtract(series, ar_component, out=ar_component), trial_coefs[p:]
        )
        trial_sse = (trial_residuals**2).sum(axis=0)
        accept_step = (
            (trial_sse < sse)
            & _is_stable(trial_coefs[:p])
            & _is_stable(-trial_coefs[p:])
        )
        sse = np.where(accept_step, trial_sse, sse)
        coefs, residuals = np.where(accept_step, trial_coefs, coefs), np.where(
            accept_step, trial_residuals, residuals
        )
        damping = np.where(accept_step, damping / 4, np.maximum(damping * 4, 0.25))
    return (
        np.pad(coefs[:p], ((0, MAX_TERMS - p), (0, 0))),
        np.pad(coefs[p:], ((0, MAX_TERMS - q), (0, 0))),
        residuals,
    )


def _lagged_dot_product(
    left: np.ndarray, left_lag: int, right: np.ndarray, right_lag: int
) -> np.ndarray:
    """Compute the dot product of two lagged series for each SKU without copying either."""
    start, end = max(left_lag, right_lag), len(left)
    return np.einsum(
        "ws,ws->s",
        left[start - left_lag : end - left_lag],
        right[start - right_lag : end - right_lag],
    )


def _invert_ma_filter(series: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Recover the residuals by applying the inverse moving-average filter to the series."""
    if not len(ma):
        return series
    residuals = series.copy()
    rows = list(residuals)
    lag_coefs = list(enumerate(ma, start=1))
    for week in range(len(ma), len(rows)):
        for lag, coef in lag_coefs:
            rows[week] -= coef * rows[week - lag]
    return residuals


def _is_stable(coefs: np.ndarray) -> np.ndarray:
    """Check the stability of a lag polynomial using its reflection coefficients."""
    stable = np.ones(coefs.shape[1], dtype=bool)
    while len(coefs):
        remaining, reflection = coefs[:-1], coefs[-1]
        stable &= np.abs(reflection) < _MAX_REFLECTION
        coefs = (remaining + reflection * remaining[::-1]) / (1 - reflection**2)
    return stable
