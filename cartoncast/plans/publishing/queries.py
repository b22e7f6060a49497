"""Queries for buyers and dashboards: base demand, its intermediate results, and derived reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartoncast.forecasters.baselines import NAIVE
from cartoncast.jobs import weekly as weekly_job
from cartoncast.jobs.dashboard import describe_dashboard
from cartoncast.jobs.replay import replay_schedule
from cartoncast.jobs.stock import build_fetched_snapshot
from cartoncast.jobs.validation import publish_checked
from cartoncast.operators import display, totals
from cartoncast.operators.checks import BASE_DEMAND_CHECKS
from cartoncast.operators.winners import best_models
from cartoncast.plans.flow import (
    EVALUATION,
    FETCHED_AT,
    PRODUCTION,
    EvaluationPipeline,
    PublishingPipeline,
)
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.warehouse import Warehouse

# Product ranges about to be added to the forecast scope.
NEW_RANGES = ("MOSSVANE_E-LIQUID", "ZEMBRY 7K_DISPOSABLES", "VYRNO_DEVICES")
# Run dates (Mondays) to replay before the production run.
EARLIER_RUN_DATES = (date(2026, 1, 26), date(2026, 2, 23))

_MAIN_COLUMNS = (
    "sku",
    "sku_raw",
    "n_merged_skus",
    "selected_model",
    "is_fallback_model",
    "forecast_total_qty",
    "forecast_total_unit",
    "first_sale_date",
    "n_oos_days_total",
    "model_divergence",
)


def weekly_production_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = PRODUCTION,
) -> DataFrame:
    """Run the full weekly job, including fitted models, and return the main columns of base demand."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return weekly_job.run(
        weekly_job.RunMode.PRODUCTION, inputs, warehouse, settings
    ).select(*_MAIN_COLUMNS)


def scheduled_operations_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = PRODUCTION,
    earlier_dates: Sequence[date] = EARLIER_RUN_DATES,
    release_superseded: bool = False,
) -> DataFrame:
    """Replay several weeks of stock feeds and weekly runs in one warehouse, and return each run's published output."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    published = replay_schedule(
        inputs,
        warehouse,
        settings,
        earlier_dates,
        FETCHED_AT,
        release_superseded=release_superseded,
    )
    return published.select("run_date", *_MAIN_COLUMNS)


def dashboard_publish_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = PRODUCTION,
) -> DataFrame:
    """Publish from the delivered models and the naive baseline, and list the columns exposed to dashboards."""
    warehouse = Warehouse(spark, output_dir)
    weekly_job.run(
        weekly_job.RunMode.PRODUCTION,
        Inputs(spark, data_dir),
        warehouse,
        replace(settings, models=(NAIVE,)),
    )
    return describe_dashboard(warehouse)


def scope_change_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra_scope: Sequence[str] = NEW_RANGES,
) -> DataFrame:
    """Extend the scope, select winners from the delivered models and the naive baseline, and publish base demand."""
    eval_settings = replace(EVALUATION, extra_scope=tuple(extra_scope), models=(NAIVE,))
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return weekly_job.evaluate_then_publish(
        inputs, warehouse, eval_settings, PRODUCTION.run_date
    ).select(
        "sku",
        "sku_raw",
        "brand_category_key",
        "selected_model",
        "is_fallback_model",
        "forecast_run_date",
        "forecast_total_qty",
        "forecast_total_unit",
    )


def model_choice(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return each SKU's chosen model: its stored winner, or otherwise the fallback model."""
    return EvaluationPipeline(spark, data_dir, settings).choices.select(
        "sku", "chosen_model", "is_fallback_model"
    )


def chosen_model_totals(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return each SKU's chosen forecast, summed over the forecast horizon."""
    return totals.get_chosen_model_totals(
        EvaluationPipeline(spark, data_dir, settings).choices
    )


def dropped_skus(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return SKUs missing from base demand because their chosen model has no forecast for them."""
    return totals.dropped_skus(EvaluationPipeline(spark, data_dir, settings).choices)


def model_divergence(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Measure the divergence between the models' forecast totals for each SKU."""
    forecasts = EvaluationPipeline(spark, data_dir, settings).current
    return totals.model_divergence(
        totals.compute_model_totals(forecasts, settings), settings
    )


def bootstrap_totals(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Compute run-rate totals for SKUs that have sales but no model forecast yet."""
    pipeline = PublishingPipeline(spark, data_dir, settings)
    forecasts = pipeline.latest(settings)
    return totals.compute_bootstrap_totals(pipeline.sku_histories, forecasts, settings)


def sku_demand_totals(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return each listed SKU's demand in cartons and units, with its label, age and model divergence."""
    return PublishingPipeline(spark, data_dir, settings).sku_totals


def base_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = PRODUCTION,
) -> DataFrame:
    """Overwrite the base demand table from the delivered models and the naive baseline, merging duplicate listings."""
    merged_totals = totals.merge_listings(sku_demand_totals(spark, data_dir, settings))
    return publish_checked(
        Warehouse(spark, output_dir), BASE_DEMAND_CHECKS, merged_totals
    )


def forecast_display(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return every model's forecasts and prediction intervals with the weekly actuals, in individual units."""
    pipeline = PublishingPipeline(spark, data_dir, settings)
    merged_totals = totals.merge_listings(pipeline.sku_totals)
    return display.forecast_display(
        pipeline.current, pipeline.weekly, pipeline.labels, merged_totals
    )


def buyer_review_list(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PRODUCTION,
    eval_settings: Settings = EVALUATION,
) -> DataFrame:
    """List SKUs to review before ordering: the models diverge, or the best one has a high extreme error rate."""
    pipeline = PublishingPipeline(spark, data_dir, settings)
    return totals.build_buyer_review_list(
        pipeline.sku_totals,
        best_models(pipeline.metrics(eval_settings), eval_settings),
        settings,
    )


def demand_against_stock(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Compare each business SKU's base demand with the stock snapshot fetched on the run date."""
    merged_totals = totals.merge_listings(sku_demand_totals(spark, data_dir, settings))
    return totals.compare_demand_to_stock(
        merged_totals,
        build_fetched_snapshot(Inputs(spark, data_dir), settings.run_date),
        settings,
    )
