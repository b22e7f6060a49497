"""Registry of the forecasting models available to a run, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cartoncast.errors import SettingsError
from cartoncast.forecasters.arima import ARIMA, fit_arima, forecast_arima
from cartoncast.forecasters.baselines import BASELINES, trailing_mean_forecasts
from cartoncast.forecasters.kalman import KALMAN, fit_trends, forecast_trends
from cartoncast.forecasters.pooled import POOLED, pooled_forecast
from cartoncast.forecasters.pretrained import PRETRAINED, pretrained_forecast
from cartoncast.settings import Settings

Step = Callable[[DataFrame, Settings], DataFrame]


@dataclass(frozen=True)
class Forecaster:
    """A candidate model, defined by a forecast step and an optional fit step."""

    # Generates forecasts from the output of ``fit`` if set, otherwise from the training histories.
    forecast: Step
    # Fits one model per SKU and holdout, with an ``is_fitted`` flag. The jobs persist these models.
    fit: Step | None = None
    # Whether to fail the run if no SKU is fitted successfully.
    must_fit: bool = False

    def __call__(self, histories: DataFrame, settings: Settings) -> DataFrame:
        return self.forecast(
            self.fit(histories, settings) if self.fit else histories, settings
        )


_FORECASTERS = {
    **{
        name: Forecaster(partial(trailing_mean_forecasts, models={name: n}))
        for name, n in BASELINES.items()
    },
    KALMAN: Forecaster(forecast_trends, fit_trends, must_fit=True),
    ARIMA: Forecaster(forecast_arima, fit_arima),
    POOLED: Forecaster(pooled_forecast),
    PRETRAINED: Forecaster(pretrained_forecast),
}


def register_forecaster(name: str, forecaster: Forecaster) -> None:
    """Register a forecaster for use in ``Settings.models``. Its output must set ``model_name`` to ``name``."""
    if name in _FORECASTERS:
        raise SettingsError(f"there is a forecaster named {name} already")
    _FORECASTERS[name] = forecaster


def get_forecaster(name: str) -> Forecaster:
    """Return the forecaster registered under ``name``."""
    if name not in _FORECASTERS:
        raise SettingsError(f"unknown model {name}; there are {sorted(_FORECASTERS)}")
    return _FORECASTERS[name]
