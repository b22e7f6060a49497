"""Registry that maps each streaming table to its raw source table and builder function."""

from __future__ import annotations

from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.warehouse import Warehouse
from cartoncast.streaming import orders, stock, vintages
from cartoncast.streaming.live import LiveTable, StreamContext, read_file_stream

LIVE_TABLES = {
    "live_sku_labels": ("order_lines", orders.live_sku_labels),
    "live_daily_sales": ("order_lines", orders.live_daily_sales),
    "live_stock_cover": ("order_lines", orders.live_stock_cover),
    "live_forecast_tracking": ("order_lines", orders.live_forecast_tracking),
    "live_stockout_state": ("stock_history", stock.live_stockout_state),
    "live_deliveries": ("forecast_vintages", vintages.live_deliveries),
}


def live_table(
    name: str,
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
    files_per_batch: int | None = None,
) -> LiveTable:
    """Build the named streaming table on its source table's file stream, without starting it."""
    source, build_table = LIVE_TABLES[name]
    stream_df = read_file_stream(
        inputs.spark, inputs.path(source), source, files_per_batch
    )
    return build_table(stream_df, StreamContext(inputs, warehouse, settings))
