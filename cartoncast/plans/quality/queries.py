"""Data quality queries for the raw feeds and the tables derived from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cartoncast.operators import audits, checks, scope, stock
from cartoncast.plans.flow import PRODUCTION, DemandPipeline
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs


def demand_table_checks(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Summarize all checks on the model input tables. Use ``check_violations`` to inspect failures."""
    summaries = (
        suite.summary(df)
        for suite, df in _get_tables_to_check(
            DemandPipeline(spark, data_dir, settings)
        ).values()
    )
    return reduce(DataFrame.unionByName, summaries)


def check_violations(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    check_name: str,
    settings: Settings = PRODUCTION,
) -> DataFrame:
    """Return the rows, keys or series that fail one of the checks in ``demand_table_checks``."""
    suite, df = _get_tables_to_check(DemandPipeline(spark, data_dir, settings))[
        table_name
    ]
    return suite.violations(df, check_name)


def negative_demand_rows(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Find the days and weeks in which returns make demand negative."""
    pipeline = DemandPipeline(spark, data_dir, settings)
    return audits.negative_demand_rows(pipeline.daily, pipeline.weekly)


def source_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with missing, duplicate or unexpected values in the raw tables' critical columns."""
    inputs = Inputs(spark, data_dir)
    results = (
        checks.check_column(inputs[table], table, *rule)
        for table, *rule in checks.SOURCE_CHECKS
    )
    return reduce(DataFrame.unionByName, results)


def stock_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with days missing from the stock feed. A missing day can hide a stock-out."""
    return audits.find_stock_history_gaps(Inputs(spark, data_dir)["stock_history"])


def repeated_stock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (SKU, date) keys with multiple stock readings, which would fan out a join unless deduplicated."""
    return audits.find_duplicate_stock_days(Inputs(spark, data_dir)["stock_history"])


def vintage_series_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check delivered forecast series for missing, duplicate or misaligned weeks."""
    return audits.check_vintage_series(Inputs(spark, data_dir)["forecast_vintages"])


def demand_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Reconcile order line counts and carton totals between the raw and weekly tables."""
    inputs = Inputs(spark, data_dir)
    categories = scope.stage_product_categories(inputs["product_categories"])
    scope_keys = scope.build_scope_keys(inputs["forecast_scope"], settings)
    return audits.reconcile_demand(inputs["order_lines"], categories, scope_keys)


def late_order_profile(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Measure how much of each week's demand was finalized after the next Monday's run had started."""
    return audits.profile_late_orders(Inputs(spark, data_dir)["order_lines"], settings)


def repeated_line_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and edited order lines, which are not deduplicated, inflate each SKU's demand."""
    return audits.find_duplicate_line_demand(Inputs(spark, data_dir)["order_lines"])


def _get_tables_to_check(
    pipeline: DemandPipeline,
) -> dict[str, tuple[checks.CheckSuite, DataFrame]]:
    tables = (
        (checks.LABEL_CHECKS, pipeline.labels),
        (
            checks.LOW_STOCK_CHECKS,
            stock.low_stock_days(pipeline.inputs["stock_history"]),
        ),
        (checks.DAILY_CHECKS, pipeline.daily),
        (checks.WEEKLY_CHECKS, pipeline.weekly),
    )
    return {suite.table_name: (suite, df) for suite, df in tables}
