"""Flat trailing-mean forecasts used as baselines for the fitted models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cartoncast.forecasters.training import to_forecasts, explode_horizon_steps
from cartoncast.functions.literals import literal
from cartoncast.functions.series import trailing_mean, trailing_stddev
from cartoncast.settings import Settings

NAIVE = "naive_4wk_avg"
# Trailing window size, in weeks, for each baseline model.
BASELINES = {NAIVE: 4, "mean_13wk": 13, "last_week": 1}


def trailing_mean_forecasts(
    histories: DataFrame, settings: Settings, models: Mapping[str, int]
) -> DataFrame:
    """Forecast each model's trailing mean, with an approximate interval from the window's standard deviation."""
    map_entries = ", ".join(
        f"{literal(name)}, {n_weeks}" for name, n_weeks in models.items()
    )
    window_stats = (
        histories.selectExpr(
            "*", f"explode(map({map_entries})) AS (model_name, n_averaged)"
        )
        .selectExpr("*", f"{trailing_mean('history', 'n_averaged')} AS level")
        .selectExpr(
            "*", f"{trailing_stddev('history', 'n_averaged', 'level')} AS spread"
        )
    )
    # The prediction interval is a heuristic and uses the rounded z-table value, e.g. 1.645 for 90%.
    margin = f"{literal(round(settings.z_score, 3))} * spread"
    return to_forecasts(
        explode_horizon_steps(window_stats, settings),
        settings,
        model="model_name",
        value="level",
        lower=f"greatest(level - {margin}, 0D)",
        upper=f"level + {margin}",
    )


def naive_forecast(histories: DataFrame, settings: Settings) -> DataFrame:
    """Return the benchmark forecast, the mean of the last four training weeks."""
    return trailing_mean_forecasts(histories, settings, {NAIVE: BASELINES[NAIVE]})
