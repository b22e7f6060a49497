"""Date expressions for Monday-to-Sunday weeks and trailing calendar windows."""

from __future__ import annotations


def week_start(day: str) -> str:
    """Return the Monday on or before ``day``."""
    return f"trunc({day}, 'week')"


def month_start(day: str) -> str:
    """Truncate ``day`` to the first day of its month."""
    return f"trunc({day}, 'month')"


def is_monday(day: str) -> str:
    """Check whether ``day`` is a Monday."""
    return f"weekday({day}) = 0"


def trailing_sum(amount: str, day: str, n_days: int) -> str:
    """Sum an integer ``amount`` per SKU over the ``n_days`` calendar days before ``day``.

    Date gaps are allowed. Subtracting two cumulative sums keeps the cost independent of the window
    length, whereas a sliding window frame is re-aggregated for every row.
    """

    def cumulative_sum(offset_days: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset_days} PRECEDING"
        return (
            f"coalesce(sum({amount}) OVER (PARTITION BY sku ORDER BY {day} {frame}), 0)"
        )

    return f"({cumulative_sum(1)} - {cumulative_sum(n_days + 1)})"
