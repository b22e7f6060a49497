"""Queries for the current stock snapshot, the stock history and its backfill from legacy sheets."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartoncast.jobs import stock as stock_jobs
from cartoncast.operators import stock
from cartoncast.plans.flow import FETCHED_AT, PRODUCTION
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.scratch import materialize
from cartoncast.sources.warehouse import Warehouse


def daily_stock_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_instant: datetime = FETCHED_AT,
    settings: Settings = PRODUCTION,
) -> DataFrame:
    """Write the fetched stock, sales rate and days of cover to the history, and return that day's rows."""
    return stock_jobs.run_daily_stock(
        Inputs(spark, data_dir), Warehouse(spark, output_dir), run_instant, settings
    )


def stock_backfill_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Backfill missing dates in the stock history from the legacy sheets, and return the added rows."""
    return stock_jobs.run_backfill(
        Inputs(spark, data_dir), Warehouse(spark, output_dir), csv_paths
    )


def product_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per variant of the fetched products. Malformed payloads are stored and reported."""
    inputs = Inputs(spark, data_dir)
    stock_jobs.report_malformed_payloads(
        inputs, Warehouse(spark, output_dir), "product_payloads"
    )
    return stock.explode_product_variants(stock_jobs.parsed(inputs, "product_payloads"))


def inventory_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Aggregate the fetched stock per SKU across all variants and locations."""
    return stock_jobs.build_fetched_snapshot(Inputs(spark, data_dir), settings.run_date)


def stock_level_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which SKUs fall back to the unreliable legacy count. Warn if no inventory levels were fetched."""
    items = materialize(stock_jobs.read_fetched_items(Inputs(spark, data_dir)), "items")
    stock_jobs.count_items_and_check_levels(items)
    return stock.compute_level_coverage(items)


def legacy_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three legacy sheets into a common schema and flag the usable rows."""
    return stock_jobs.read_sheet_rows(Inputs(spark, data_dir))


def low_stock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's stock-out days, mapped to current SKU codes."""
    return stock.low_stock_days(Inputs(spark, data_dir)["stock_history"])


def stock_cover_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Recompute sales rate and days of cover for the full history, including late orders and backfilled days."""
    inputs = Inputs(spark, data_dir)
    return stock.restate_stock_cover(
        inputs["stock_history"], inputs["order_lines"], settings
    )
