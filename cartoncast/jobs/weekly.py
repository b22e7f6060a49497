"""Weekly pipeline from raw tables to published base demand, with three run modes.

Every step atomically overwrites its table, or its own vintage or date. The job is therefore idempotent:
rerunning the same command after a failure produces the same tables as an uninterrupted run.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame

from cartoncast.errors import SettingsError
from cartoncast.forecasters.registry import get_forecaster
from cartoncast.functions.literals import literal, literal_list
from cartoncast.jobs.dashboard import publish_catalog
from cartoncast.jobs.demand import DemandTables, PreviousRunSales, build_demand_tables
from cartoncast.jobs.forecasts import (
    ForecastIngestion,
    current_vintages,
    collect_training_histories,
    store_vintages,
    train_models,
)
from cartoncast.jobs.labels import refresh_labels
from cartoncast.jobs.validation import make_audit, publish_checked
from cartoncast.operators.checks import BASE_DEMAND_CHECKS, WINNER_CHECKS
from cartoncast.operators.display import forecast_display
from cartoncast.operators.evaluation import (
    get_first_forecast_week,
    model_metrics,
    score_weeks,
    filter_weeks_from,
)
from cartoncast.operators.totals import (
    choose_models,
    dropped_skus,
    merge_listings,
    compute_model_totals,
    build_sku_demand_totals,
)
from cartoncast.operators.vintages import cap_forecasts
from cartoncast.operators.winners import (
    with_sku_description,
    select_winners,
    get_current_winners,
)
from cartoncast.session import run_concurrently
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.scratch import materialize
from cartoncast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunMode(StrEnum):
    """Run modes of the weekly job."""

    # Forecast from all complete weeks and publish, using the stored winners.
    PRODUCTION = "production"
    # Score every model on the holdout weeks and select new winners.
    EVALUATION = "evaluation"
    # Refresh the SKU labels only.
    SKU_REFRESH = "sku_refresh"


def run(
    mode: RunMode | str,
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Run the job and return the mode's main output: base demand, model winners or SKU labels.

    An evaluation publishes base demand from forecasts that end in the past, so follow it with a production run.
    """
    mode = RunMode(mode)
    if mode is RunMode.SKU_REFRESH:
        return refresh_labels(inputs, warehouse, full_refresh=full_refresh)
    _validate_settings(mode, settings)
    demand = build_and_forecast(inputs, warehouse, settings, full_refresh=full_refresh)
    if mode is RunMode.PRODUCTION:
        return publish(
            demand, read_latest_winners(inputs, warehouse), warehouse, settings
        )
    winners = evaluate(demand, inputs, warehouse, settings)
    publish(demand, winners, warehouse, settings)
    return winners


def evaluate_then_publish(
    inputs: Inputs, warehouse: Warehouse, eval_settings: Settings, publish_date: date
) -> DataFrame:
    """Select new winners, then publish and return base demand. Run this after a scope change."""
    _validate_settings(RunMode.EVALUATION, eval_settings)
    prod_settings = replace(eval_settings, run_date=publish_date, holdout_weeks=0)
    demand = build_and_forecast(
        inputs, warehouse, eval_settings, next_run=prod_settings
    )
    winners = evaluate(demand, inputs, warehouse, eval_settings)
    store_vintages(
        train_models(demand.weekly, warehouse, prod_settings, demand.training),
        warehouse,
    )
    return publish(demand, winners, warehouse, prod_settings)


def build_and_forecast(
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
    *,
    full_refresh: bool = False,
    labels: DataFrame | None = None,
    earlier: PreviousRunSales | None = None,
    next_run: Settings | None = None,
) -> DemandTables:
    """Build the demand tables while validating external forecasts. Store forecasts only if the tables are valid.

    If ``next_run`` is given, its external forecasts and training histories are loaded in the same pass over the
    inputs. A run only reads vintages up to its own run date, so later forecasts do not leak into the earlier run.
    """
    latest_settings = (
        next_run if next_run and next_run.run_date > settings.run_date else settings
    )
    demand, ingestion = run_concurrently(
        inputs.spark,
        lambda: build_demand_tables(
            inputs,
            warehouse,
            settings,
            full_refresh=full_refresh,
            labels=labels,
            earlier=earlier,
        ),
        lambda: _create_ingestion(inputs, warehouse, latest_settings),
    )
    if next_run:
        demand = replace(
            demand,
            training=collect_training_histories(demand.weekly, settings, next_run),
        )
    forecast(demand, ingestion, warehouse, settings)
    return demand


def forecast(
    demand: DemandTables,
    ingestion: ForecastIngestion,
    warehouse: Warehouse,
    settings: Settings,
) -> None:
    """Train the models and store their forecast vintages along with any external ones."""
    trained_vintages, _ = run_concurrently(
        warehouse.spark,
        lambda: train_models(demand.weekly, warehouse, settings, demand.training),
        ingestion.store,
    )
    store_vintages(trained_vintages, warehouse)


def evaluate(
    demand: DemandTables, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Overwrite the scored weeks, metrics and winners tables, then snapshot and return the winners."""
    forecasts = current_vintages(warehouse, settings)
    first_week = get_first_forecast_week(forecasts)
    actuals = filter_weeks_from(
        warehouse["weekly_demand"].read_months(first_week), first_week
    )
    scored = warehouse["scored_weeks"].replace(
        score_weeks(forecasts, actuals, settings)
    )
    metrics = warehouse["model_metrics"].replace(model_metrics(scored))
    new_winners = with_sku_description(select_winners(metrics, settings), demand.labels)
    audit = make_audit(warehouse, WINNER_CHECKS)
    winners = warehouse["model_winners"].replace(
        new_winners, audit=audit, progress=str(settings.run_date)
    )
    snapshot_winners(winners, inputs, warehouse, settings)
    return winners


def snapshot_winners(
    winners: DataFrame, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    """Overwrite the run date's winner history partition and backfill missing dates from the input history."""
    history = warehouse["winner_history"]
    run_date = str(settings.run_date)
    known_dates = literal_list(
        [run_date, *(partition_date for (partition_date,) in history.partitions())]
    )
    missing = inputs.or_empty("winner_history").filter(
        f"nvl(string(evaluation_run_date), '') NOT IN ({known_dates})"
    )
    snapshot = winners.selectExpr(
        f"{literal(settings.run_date)} AS evaluation_run_date",
        f"bigint({settings.holdout_weeks}) AS holdout_weeks",
        "*",
    )
    history.replace_partitions(
        missing.unionByName(snapshot, allowMissingColumns=True), clear=[(run_date,)]
    )


def read_latest_winners(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Return the winners of the last stored evaluation, unless the input history has a more recent one."""
    table = warehouse["model_winners"]
    input_history = inputs.or_empty("winner_history")
    evaluated_on = table.last_commit().progress or date.max
    if (
        table.exists()
        and input_history.filter(
            f"evaluation_run_date > {literal(evaluated_on)}"
        ).isEmpty()
    ):
        return table.read()
    return get_current_winners(input_history)


def publish(
    demand: DemandTables, winners: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Write base demand, publish it with the run's other tables and views, and return base demand."""
    forecasts = cap_forecasts(
        current_vintages(warehouse, settings), demand.weekly, settings
    )
    choices = materialize(
        choose_models(compute_model_totals(forecasts, settings), winners, settings),
        "choices",
    )
    totals = build_sku_demand_totals(
        choices, demand.sku_histories, demand.labels, settings
    )
    base_demand, _ = run_concurrently(
        warehouse.spark,
        lambda: publish_checked(warehouse, BASE_DEMAND_CHECKS, merge_listings(totals)),
        lambda: _report_dropped_skus(choices, warehouse),
    )
    if settings.store_display:
        warehouse["forecast_display"].replace(
            load_forecast_display(warehouse, settings)
        )
    publish_catalog(warehouse, settings)
    return base_demand


def load_forecast_display(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Build the dashboard rows from the stored tables with the given settings, e.g. a different cap multiple."""
    weekly, labels, base_demand = (
        warehouse[name].read()
        for name in ("weekly_demand", "sku_labels", "base_demand")
    )
    forecasts = cap_forecasts(current_vintages(warehouse, settings), weekly, settings)
    return forecast_display(forecasts, weekly, labels, base_demand)


def _create_ingestion(
    inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> ForecastIngestion:
    return ForecastIngestion(
        inputs.or_empty("forecast_vintages"), warehouse, settings.run_date
    )


def _report_dropped_skus(choices: DataFrame, warehouse: Warehouse) -> None:
    table = warehouse["dropped_skus"]
    n_dropped = table.replace(dropped_skus(choices)).count()
    if n_dropped:
        log.warning(
            "%d SKUs get no figure because their model has no forecast; see %s",
            n_dropped,
            table.path,
        )


def _validate_settings(mode: RunMode, settings: Settings) -> None:
    """Refuse an unknown model or an unsuitable holdout before any table is touched."""
    for name in settings.models:
        get_forecaster(name)
    # An evaluation without a holdout would clear the winners; production must not exclude recent weeks.
    if (settings.holdout_weeks > 0) != (mode is RunMode.EVALUATION):
        raise SettingsError(
            f"a holdout of {settings.holdout_weeks} weeks does not suit the {mode} mode"
        )
