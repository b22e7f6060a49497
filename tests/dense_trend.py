"""Dense-matrix reference implementation of the local linear trend model, used to validate the Kalman filter."""

import numpy as np


def trend_covariance(n_weeks, noise_var, level_var, slope_var):
    """Return the covariance matrix of weekly observations, given the initial level and slope."""
    lag = np.subtract.outer(np.arange(n_weeks), np.arange(n_weeks))
    level_loadings = (lag > 0) * 1.0
    slope_loadings = np.maximum(lag - 1, 0)
    return (
        noise_var * np.eye(n_weeks)
        + level_var * level_loadings @ level_loadings.T
        + slope_var * slope_loadings @ slope_loadings.T
    )


def dense_likelihood(values, variances):
    """Return the log-likelihood of the second differences, which do not depend on the initial state."""
    diff_matrix = np.diff(np.eye(len(values)), 2, axis=0)
    covariance = diff_matrix @ trend_covariance(len(values), *variances) @ diff_matrix.T
    diffs = diff_matrix @ values
    return -0.5 * (
        np.linalg.slogdet(2 * np.pi * covariance)[1]
        + diffs @ np.linalg.solve(covariance, diffs)
    )


def dense_prediction(values, variances, horizon):
    """Return the forecast mean and variance for the next ``horizon`` weeks using generalised least squares."""
    n = len(values)
    covariance = trend_covariance(n + horizon, *variances)
    design_matrix = np.vander(np.arange(n + horizon), 2)
    system = np.block(
        [
            [covariance[:n, :n], design_matrix[:n]],
            [design_matrix[:n].T, np.zeros((2, 2))],
        ]
    )
    rhs = np.vstack([covariance[:n, n:], design_matrix[n:].T])
    weights = np.linalg.solve(system, rhs)
    return values @ weights[:n], np.diag(covariance[n:, n:] - weights.T @ rhs)
