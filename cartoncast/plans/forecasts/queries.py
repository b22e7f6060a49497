"""Queries that run a single forecaster or analyze forecast vintages across models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cartoncast.forecasters import kalman
from cartoncast.forecasters.arima import ARIMA, describe_models
from cartoncast.forecasters.baselines import NAIVE
from cartoncast.forecasters.pooled import POOLED
from cartoncast.forecasters.pretrained import PRETRAINED
from cartoncast.forecasters.training import training_histories
from cartoncast.jobs.forecasts import run_models, validate_deliveries, store_vintages
from cartoncast.operators import vintages
from cartoncast.plans.flow import (
    EVALUATION,
    PRODUCTION,
    EvaluationPipeline,
    DemandPipeline,
)
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.warehouse import Warehouse


def naive_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EVALUATION,
) -> DataFrame:
    """Store and return the naive baseline vintage: the mean of each SKU's last four training weeks."""
    return _run_model(NAIVE, spark, data_dir, output_dir, settings)


def kalman_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EVALUATION,
) -> DataFrame:
    """Fit a local linear trend to every SKU, then store and return the vintage.

    Holdout, horizon, confidence and minimum training weeks come from the settings.
    """
    return _run_model(kalman.KALMAN, spark, data_dir, output_dir, settings)


def arima_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EVALUATION,
) -> DataFrame:
    """Select and fit an ARIMA model for every SKU, then store the models and return the stored vintage."""
    return _run_model(ARIMA, spark, data_dir, output_dir, settings)


def arima_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EVALUATION,
) -> DataFrame:
    """Run the ARIMA job and describe each SKU's stored model, including its drift term."""
    warehouse = Warehouse(spark, output_dir)
    _run_model(ARIMA, spark, data_dir, warehouse.root, settings)
    return describe_models(warehouse.models(ARIMA).read())


def pooled_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EVALUATION,
) -> DataFrame:
    """Train one pooled model across all SKUs, then store and return its vintage."""
    return _run_model(POOLED, spark, data_dir, output_dir, settings)


def pretrained_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EVALUATION,
) -> DataFrame:
    """Run zero-shot inference for every SKU with a small pretrained model, then store and return the vintage."""
    return _run_model(PRETRAINED, spark, data_dir, output_dir, settings)


def kalman_trend_states(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PRODUCTION,
    variances: tuple[float, float, float] = (1.0, 0.1, 0.001),
) -> DataFrame:
    """Estimate each SKU's weekly level and trend, given the noise, level and slope variances."""
    return kalman.estimate_trend_states(
        _build_training_histories(spark, data_dir, settings), settings, variances
    )


def kalman_variance_fit(
    spark: SparkSession, data_dir: str, settings: Settings = EVALUATION
) -> DataFrame:
    """Estimate each SKU's observation noise, level and slope variances."""
    return kalman.fit_trends(
        _build_training_histories(spark, data_dir, settings), settings
    ).select(
        "sku",
        "n_weeks",
        "is_straight",
        "noise_variance",
        "level_variance",
        "slope_variance",
        "log_likelihood",
    )


def vintage_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation result for each distinct delivered forecast, and quarantine the rejected rows."""
    accepted, rejected = validate_deliveries(
        Inputs(spark, data_dir)["forecast_vintages"]
    )
    rejected = Warehouse(spark, output_dir)["rejected_forecasts"].replace_partitions(
        rejected
    )
    return accepted.unionByName(rejected).select(
        *vintages.FORECAST_KEY, "n_copies", "verdict"
    )


def capped_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return all vintages as of the run date, capped at a multiple of each SKU's reference demand quantile."""
    pipeline = EvaluationPipeline(spark, data_dir, settings)
    return vintages.cap_forecasts(
        pipeline.vintages(settings), pipeline.weekly, settings
    )


def current_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return each model's latest capped vintage as of the run date."""
    return EvaluationPipeline(spark, data_dir, settings).current


def vintage_same_day_rerun(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    eval_settings: Settings = EVALUATION,
    prod_settings: Settings = PRODUCTION,
) -> DataFrame:
    """Summarize the vintage store after an evaluation, a rerun on the production date, and a production run.

    The last two share a run date, so the production run overwrites only the rerun's vintage.
    """
    pipeline = EvaluationPipeline(spark, data_dir, prod_settings)
    warehouse = Warehouse(spark, output_dir)
    store_vintages(
        vintages.get_accepted_forecasts(pipeline.inputs["forecast_vintages"]), warehouse
    )
    for settings in (
        eval_settings,
        replace(eval_settings, run_date=prod_settings.run_date),
        prod_settings,
    ):
        store_vintages(pipeline.naive(settings), warehouse)
    return vintages.summarize_vintages(warehouse["forecast_vintages"].read())


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each delivered vintage revised earlier forecasts for the same SKU and weeks."""
    return vintages.compute_forecast_revisions(
        vintages.get_accepted_forecasts(Inputs(spark, data_dir)["forecast_vintages"])
    )


def approx_interval_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of relative prediction interval width for each delivered vintage."""
    return vintages.estimate_interval_widths(
        vintages.get_accepted_forecasts(Inputs(spark, data_dir)["forecast_vintages"])
    )


def _build_training_histories(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return training_histories(
        DemandPipeline(spark, data_dir, settings).weekly, [settings.holdout_weeks]
    )


def _run_model(
    name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings,
) -> DataFrame:
    weekly = DemandPipeline(spark, data_dir, settings).weekly
    return run_models(
        weekly, Warehouse(spark, output_dir), replace(settings, models=(name,))
    )
