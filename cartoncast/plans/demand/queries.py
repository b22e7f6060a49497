"""Queries for each stage of the pipeline from order lines to weekly training series."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cartoncast.forecasters import training
from cartoncast.jobs.demand import get_scoped_sales
from cartoncast.operators import daily, weekly
from cartoncast.plans.flow import EVALUATION, PRODUCTION, DemandPipeline
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.warehouse import Warehouse


def scoped_daily_sales(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return cartons ordered per in-scope SKU and day, after all exclusions."""
    return get_scoped_sales(Inputs(spark, data_dir), settings)


def daily_sales_spine(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return sales for every day since each SKU's first sale, with stock-out and launch period flags."""
    return DemandPipeline(spark, data_dir, settings).daily.drop("net_qty_unconstrained")


def daily_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = PRODUCTION,
) -> DataFrame:
    """Overwrite the daily demand table, imputing demand on stock-out days."""
    return Warehouse(spark, output_dir)["daily_demand"].replace(
        DemandPipeline(spark, data_dir, settings).daily
    )


def stockout_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return each period of consecutive stock-out days with its lost demand."""
    pipeline = DemandPipeline(spark, data_dir, settings)
    return daily.stockout_episodes(pipeline.daily, pipeline.labels)


def complete_weeks(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return uncapped demand per SKU and complete Monday-to-Sunday week."""
    return DemandPipeline(spark, data_dir, settings).complete_weeks


def spike_ceilings(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Compute each SKU's reference demand quantile and the ceiling used to cap its spikes."""
    return weekly.compute_spike_ceilings(
        complete_weeks(spark, data_dir, settings), settings
    )


def approx_spike_ceilings(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Estimate spike ceilings with a quantile sketch, which bounds memory use on very long histories."""
    return spike_ceilings(spark, data_dir, replace(settings, exact_ceilings=False))


def weekly_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = PRODUCTION,
) -> DataFrame:
    """Overwrite the weekly demand table, with spikes capped at the ceiling and forecast eligibility flags."""
    return Warehouse(spark, output_dir)["weekly_demand"].replace(
        DemandPipeline(spark, data_dir, settings).weekly
    )


def training_series(
    spark: SparkSession, data_dir: str, settings: Settings = EVALUATION
) -> DataFrame:
    """Return the weekly training series, excluding the holdout weeks."""
    return training.training_series(
        DemandPipeline(spark, data_dir, settings).weekly, settings.holdout_weeks
    )


def sku_lifecycle(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return each SKU's age, stock-outs and lifecycle stage as indicators of forecast reliability."""
    return DemandPipeline(spark, data_dir, settings).sku_histories.drop(
        "weekly_run_rate"
    )
