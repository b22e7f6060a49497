"""Schema definitions for the raw tables. All quantities are in cartons."""

from __future__ import annotations

# The common forecast schema for all models, internal and external.
VINTAGE_COLUMNS = {
    "model_name": "string",
    "sku": "string",
    "forecast_week_start": "date",
    "forecast_value": "double",
    "lower_bound": "double",
    "upper_bound": "double",
    "confidence_level": "double",
    "forecast_run_date": "date",
    "train_end_week": "date",
}

RAW_TABLE_SCHEMAS = {
    "order_lines": (
        "line_id bigint, order_date date, sku string, product_title string, sku_variant_title string, "
        "customer_name string, net_qty bigint, unit_price decimal(38,9), cancel_at date, "
        "last_updated_at timestamp_ntz"
    ),
    "product_categories": "sku string, brand string, category_formatted string",
    "forecast_scope": "brand_category_key string",
    "stock_history": (
        "snapshot_date date, sku string, sku_status string, inventory_qty bigint, "
        "avg_daily_sales_14d double, stock_in_days double"
    ),
    "product_payloads": "payload_id bigint, body string",
    "level_payloads": "payload_id bigint, body string",
    "juice_log": "line_no bigint, recording_date string, sku string, brand string, flavor string, qty_merged string",
    "disposable_log": (
        "line_no bigint, recording_date string, sku string, product_name string, published string, "
        "stock_merged string, stock_in_days string"
    ),
    "house_log": (
        "line_no bigint, recording_date string, house_sku string, product_title string, "
        "qty_merged string, stock_in_days string"
    ),
    "forecast_vintages": ", ".join(
        f"{name} {dtype}" for name, dtype in VINTAGE_COLUMNS.items()
    ),
    "winner_history": "sku string, evaluation_run_date date, holdout_weeks bigint, selected_model string",
}

# Schemas of the JSON bodies in the payload tables; other fields are ignored.
PAYLOAD_SCHEMAS = {
    "product_payloads": (
        "struct<title: string, status: string, "
        "variants: array<struct<sku: string, id: bigint, inventory_item_id: bigint, inventory_quantity: bigint>>>"
    ),
    "level_payloads": "struct<inventory_item_id: bigint, available: bigint>",
}
