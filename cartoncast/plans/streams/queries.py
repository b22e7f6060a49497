"""Queries that incrementally update each streaming table from the available input files.

When rerun with the same ``output_dir``, a query resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartoncast.plans.flow import PRODUCTION
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.tables import Table
from cartoncast.sources.warehouse import Warehouse
from cartoncast.streaming.buffer import BufferedTable
from cartoncast.streaming.catalog import live_table
from cartoncast.streaming.vintages import read_latest_accepted_vintages


def stream_sku_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return SKU labels from the order stream. A late-arriving order never overwrites a newer label."""
    return _catch_up_live_table("live_sku_labels", spark, data_dir, output_dir).read()


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = PRODUCTION,
) -> DataFrame:
    """Return in-scope daily sales from the order stream, updating past days with late-arriving lines."""
    return _catch_up_live_table(
        "live_daily_sales", spark, data_dir, output_dir, settings
    ).read()


def stream_stock_cover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = PRODUCTION,
) -> DataFrame:
    """Return days of cover for the run date, updated as order lines arrive."""
    return _catch_up_live_table(
        "live_stock_cover", spark, data_dir, output_dir, settings
    ).read()


def stream_forecast_tracking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare weekly sales with the delivered forecasts and flag weeks that exceed the upper bound."""
    return _catch_up_live_table(
        "live_forecast_tracking", spark, data_dir, output_dir
    ).read()


def stream_stockout_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each SKU's current stock-out status and its start date, from the stream of stock readings."""
    return _catch_up_live_table(
        "live_stockout_state", spark, data_dir, output_dir
    ).read()


def stream_latest_vintages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each external model's latest valid vintage from the stream of forecast deliveries."""
    return read_latest_accepted_vintages(
        _catch_up_live_table("live_deliveries", spark, data_dir, output_dir)
    )


def _catch_up_live_table(
    table_name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: Settings = PRODUCTION,
) -> Table | BufferedTable:
    return live_table(
        table_name, Inputs(spark, data_dir), Warehouse(spark, output_dir), settings
    ).catch_up()
