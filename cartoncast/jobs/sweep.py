"""Holdout sweep that tests how sensitive per-SKU model selection is to the holdout length."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from cartoncast.errors import SettingsError
from cartoncast.forecasters.arima import ARIMA
from cartoncast.forecasters.baselines import NAIVE
from cartoncast.forecasters.kalman import KALMAN
from cartoncast.forecasters.pooled import POOLED
from cartoncast.forecasters.registry import get_forecaster
from cartoncast.forecasters.training import training_histories
from cartoncast.functions.literals import literal
from cartoncast.jobs.demand import build_demand_tables
from cartoncast.operators.evaluation import (
    filter_holdout_weeks,
    model_metrics,
    score_weeks,
)
from cartoncast.operators.winners import select_winners, summarize_sweep
from cartoncast.session import run_concurrently
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.scratch import materialize
from cartoncast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLDOUTS = tuple(range(8, 16))
# External services cannot be rerun for each holdout, so the pooled model is evaluated instead.
SWEEP_MODELS = (NAIVE, KALMAN, ARIMA, POOLED)
BY_HOLDOUT = ("holdout_weeks",)


def run_sweep(
    inputs: Inputs, warehouse: Warehouse, settings: Settings, holdouts: Sequence[int]
) -> DataFrame:
    """Evaluate the configured models at each holdout, overwrite the sweep tables, and return the winners.

    The holdout is an additional key column, so all evaluations share the same few Spark stages. The vintage
    table and the production winners are not modified.
    """
    if not holdouts or min(holdouts) < 1:
        raise SettingsError("a sweep needs holdouts of at least one week")

    def add_sweep_run_date(df: DataFrame) -> DataFrame:
        run_date_expr = f"{literal(settings.run_date)} AS sweep_run_date"
        return df.selectExpr("holdout_weeks", run_date_expr, "* EXCEPT (holdout_weeks)")

    weekly = build_demand_tables(inputs, warehouse, settings).weekly
    histories = materialize(training_histories(weekly, holdouts), "histories")

    def run_forecaster(name: str) -> DataFrame:
        return materialize(get_forecaster(name)(histories, settings), "forecasts")

    forecasts = run_concurrently(
        inputs.spark, *(partial(run_forecaster, name) for name in settings.models)
    )
    actuals = filter_holdout_weeks(weekly, max(holdouts))
    scored = score_weeks(
        reduce(DataFrame.unionByName, forecasts), actuals, settings, BY_HOLDOUT
    )
    metrics = warehouse["sweep_metrics"].replace(
        add_sweep_run_date(model_metrics(scored, BY_HOLDOUT))
    )
    winners = warehouse["sweep_winners"].replace(
        add_sweep_run_date(select_winners(metrics, settings, BY_HOLDOUT))
    )
    for holdout, model, n_skus, _, pct_volume in sorted(
        summarize_sweep(winners).collect()
    ):
        log.info(
            "holdout %d: %s wins %d SKUs with %.1f%% of the volume",
            holdout,
            model,
            n_skus,
            pct_volume,
        )
    return winners
