"""Trailing-window statistics over a non-empty array of weekly demand in chronological order."""

from __future__ import annotations


def last_weeks(history: str, n_weeks: int | str) -> str:
    """Return the last ``n_weeks`` values, or the full history if it is shorter."""
    return f"slice({history}, -least(size({history}), {n_weeks}), {n_weeks})"


def trailing_mean(history: str, n_weeks: int | str) -> str:
    """Return the mean of the last ``n_weeks`` values."""
    total = (
        f"aggregate({last_weeks(history, n_weeks)}, 0D, (total, qty) -> total + qty)"
    )
    return f"({total} / least(size({history}), {n_weeks}))"


def trailing_stddev(history: str, n_weeks: int | str, mean: str) -> str:
    """Return the sample standard deviation of the last ``n_weeks`` values given their mean, or 0 for one value."""
    deviation = f"(qty - {mean})"
    sum_squares = f"aggregate({last_weeks(history, n_weeks)}, 0D, (total, qty) -> total + {deviation} * {deviation})"
    return f"sqrt({sum_squares} / greatest(least(size({history}), {n_weeks}) - 1, 1))"
