"""Queries that measure the impact of choices in the forecasting methodology."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cartoncast.forecasters.registry import get_forecaster
from cartoncast.forecasters.training import training_histories
from cartoncast.functions.literals import literal_list
from cartoncast.jobs.demand import get_scoped_sales
from cartoncast.jobs.stock import read_sheet_rows
from cartoncast.operators import backfill, daily, stock, studies, weekly
from cartoncast.plans.flow import (
    EVALUATION,
    PRODUCTION,
    EvaluationPipeline,
    DemandPipeline,
)
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.scratch import materialize

# A broader stock-out definition that also includes days with at most one day of cover.
_IS_NEARLY_SOLD_OUT = f"{stock.IS_SOLD_OUT} OR stock_in_days <= 1"


def ceiling_reference_study(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Compare the demand removed by ceilings based on the median, 75th percentile and maximum, by SKU volume."""
    return studies.compare_ceiling_quantiles(
        DemandPipeline(spark, data_dir, settings).complete_weeks, settings
    )


def imputation_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Compare all-days and same-weekday stock-out imputation on days with known demand."""
    return studies.imputation_backtest(DemandPipeline(spark, data_dir, settings).daily)


def rolling_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Backtest the baseline from every past week to show how noisy a single evaluation is."""
    return studies.run_rolling_backtest(
        DemandPipeline(spark, data_dir, settings).weekly, settings
    )


def output_cap_study(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PRODUCTION,
    multiples: Sequence[int] = (1, 2, 3, 4),
) -> DataFrame:
    """Measure how much each output cap multiple would reduce the current forecasts."""
    pipeline = EvaluationPipeline(spark, data_dir, settings)
    return studies.compare_output_caps(
        pipeline.latest(settings), pipeline.weekly, multiples
    )


def low_stock_rule_study(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Measure the demand that would be added if one day of cover or less also counted as a stock-out."""
    inputs = Inputs(spark, data_dir)
    history = inputs["stock_history"]
    stockout_dfs = stock.filter_stockout_readings(
        history
    ), stock.filter_stockout_readings(history, _IS_NEARLY_SOLD_OUT)
    return studies.compare_low_stock_rules(
        *_build_daily_demand_variants(inputs, stockout_dfs, settings)
    )


def backfill_reimputation(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Compare each SKU's weekly demand and ceiling before and after backfilling the stock history."""
    inputs = Inputs(spark, data_dir)
    history = inputs["stock_history"]
    backfilled = history.unionByName(
        backfill.get_readings_for_missing_dates(read_sheet_rows(inputs), history)
    )
    daily_dfs = _build_daily_demand_variants(
        inputs,
        (
            stock.filter_stockout_readings(history),
            stock.filter_stockout_readings(backfilled),
        ),
        settings,
    )
    return studies.compare_weekly_builds(
        *(
            weekly.weekly_demand(
                weekly.complete_weeks(weekly.calendar_weeks(df)), settings
            )
            for df in daily_dfs
        )
    )


def holdout_leakage_study(
    spark: SparkSession, data_dir: str, settings: Settings = EVALUATION
) -> DataFrame:
    """Compare each SKU's ceiling and demand with and without the holdout weeks in the ceiling calculation."""
    complete_weeks = materialize(
        DemandPipeline(spark, data_dir, settings).complete_weeks, "weeks"
    )
    no_leak_settings = replace(settings, ceiling_blind_weeks=settings.holdout_weeks)
    weekly_dfs = weekly.weekly_demand(complete_weeks, settings), weekly.weekly_demand(
        complete_weeks, no_leak_settings
    )
    return studies.compare_weekly_builds(*weekly_dfs).drop(
        "low_days_before", "low_days_after"
    )


def calibration_gate_study(
    spark: SparkSession, data_dir: str, settings: Settings = EVALUATION
) -> DataFrame:
    """Show how the winners change if calibrated intervals are required, as needed to order by the upper bound."""
    return studies.evaluate_calibration_gate(
        EvaluationPipeline(spark, data_dir, settings).metrics(settings), settings
    )


def winner_payoff(
    spark: SparkSession, data_dir: str, settings: Settings = EVALUATION
) -> DataFrame:
    """Compare the per-SKU winners as of each holdout week with using a single model for all SKUs."""
    pipeline = EvaluationPipeline(spark, data_dir, settings)
    histories = materialize(
        training_histories(pipeline.weekly, [settings.holdout_weeks]), "histories"
    )
    internal_dfs = (
        get_forecaster(name)(histories, settings).drop("holdout_weeks")
        for name in settings.models
    )
    external_df = pipeline.latest(settings).filter(
        f"model_name NOT IN ({literal_list(settings.models)})"
    )
    forecasts = materialize(
        reduce(DataFrame.unionByName, internal_dfs, external_df), "forecasts"
    )
    return studies.compare_winners_to_baselines(
        pipeline.score(forecasts, settings), pipeline.inputs["winner_history"], settings
    )


def demand_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Classify SKUs by demand frequency and variability to show where extreme errors are unavoidable."""
    return studies.classify_demand_patterns(
        DemandPipeline(spark, data_dir, settings).weekly
    )


def _build_daily_demand_variants(
    inputs: Inputs, stockout_dfs: Sequence[DataFrame], settings: Settings
) -> list[DataFrame]:
    """Build daily demand for each set of stock-out readings, scanning the order lines only once."""
    sales = materialize(get_scoped_sales(inputs, settings), "sales")
    return [
        daily.daily_demand(daily.eventful_days(sales, readings), settings)
        for readings in stockout_dfs
    ]
