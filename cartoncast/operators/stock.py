"""Inventory snapshots from shop payloads, days of cover, and stock-out detection."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.functions.dates import trailing_sum
from cartoncast.functions.literals import literal
from cartoncast.functions.products import current_sku
from cartoncast.operators.orders import MISSING_SKU, filter_demand_lines
from cartoncast.settings import Settings

IS_SOLD_OUT = "inventory_qty <= 0"
HISTORY_COLUMNS = (
    "snapshot_date",
    "sku",
    "sku_status",
    "inventory_qty",
    "avg_daily_sales_14d",
    "stock_in_days",
)


def filter_stockout_readings(
    history: DataFrame, predicate: str = IS_SOLD_OUT
) -> DataFrame:
    """Return readings matching ``predicate``, mapped to current SKU codes. A SKU may have several per day."""
    return history.filter(predicate).selectExpr(
        f"{current_sku('sku')} AS sku",
        "snapshot_date AS inventory_date",
        "inventory_qty",
        "stock_in_days",
    )


def low_stock_days(history: DataFrame) -> DataFrame:
    """Return the minimum inventory and days of cover for each SKU and stock-out day."""
    return (
        filter_stockout_readings(history)
        .groupBy("sku", "inventory_date")
        .agg(
            expr("min(inventory_qty) AS inv_in_day"),
            expr("min(stock_in_days) AS stock_in_days"),
        )
    )


def explode_product_variants(products: DataFrame) -> DataFrame:
    """Explode the parsed product payloads into one row per variant."""
    return products.selectExpr(
        "payload_id",
        "content.title",
        "content.status",
        "posexplode(content.variants) AS (variant_index, variant)",
    ).selectExpr(
        "payload_id",
        "bigint(variant_index) AS variant_index",
        "title AS product_title",
        "status AS sku_status",
        "variant.sku AS variant_sku",
        "variant.id AS variant_id",
        "variant.inventory_item_id",
        "variant.inventory_quantity AS legacy_inventory_quantity",
    )


def aggregate_item_inventory(
    variants: DataFrame, inventory_levels: DataFrame
) -> DataFrame:
    """Return one row per item with ``available`` summed across locations, or null if it has no inventory levels.

    Items fetched more than once are deduplicated, keeping the SKU from the first fetch.
    """
    item_struct = "struct(fetch_order, variant_sku AS sku, product_title, sku_status, legacy_inventory_quantity)"
    items = (
        variants.filter(f"variant_sku != {literal(MISSING_SKU)}")
        .selectExpr("struct(payload_id, variant_index) AS fetch_order", "*")
        .groupBy("inventory_item_id")
        .agg(expr(f"min({item_struct}) AS item"))
        .select("inventory_item_id", "item.*")
    )
    available_by_item = (
        inventory_levels.selectExpr("inline(array(content))")
        .groupBy("inventory_item_id")
        .agg(expr("sum(coalesce(available, 0)) AS available"))
    )
    return items.join(available_by_item, "inventory_item_id", "left")


def inventory_snapshot(items: DataFrame, snapshot_date: date) -> DataFrame:
    """Sum ``aggregate_item_inventory`` output by SKU. Items without levels use the payload's legacy quantity."""
    return (
        items.groupBy("sku")
        .agg(
            expr(
                "min_by(product_title, fetch_order) FILTER (WHERE product_title IS NOT NULL) AS product_title"
            ),
            expr(
                "min_by(sku_status, fetch_order) FILTER (WHERE sku_status IS NOT NULL) AS sku_status"
            ),
            expr(
                "sum(coalesce(available, legacy_inventory_quantity, 0)) AS inventory_qty"
            ),
        )
        .selectExpr(f"{literal(snapshot_date)} AS snapshot_date", "*")
    )


def compute_level_coverage(items: DataFrame) -> DataFrame:
    """Split each SKU's stock by source (levels or legacy quantity), with the legacy error where both exist."""
    source_expr = "CASE count(available) WHEN count(*) THEN 'levels' WHEN 0 THEN 'old_count' ELSE 'mixed' END"
    return items.groupBy("sku").agg(
        expr("count(*) AS n_variants"),
        expr("count(available) AS n_covered"),
        expr("coalesce(sum(available), 0) AS level_qty"),
        expr(
            "coalesce(sum(legacy_inventory_quantity) FILTER (WHERE available IS NULL), 0) AS old_count_qty"
        ),
        expr(f"{source_expr} AS stock_source"),
        expr("sum(abs(available - legacy_inventory_quantity)) AS old_count_error"),
    )


def aggregate_recent_sales(
    order_lines: DataFrame, snapshot_date: date, settings: Settings
) -> DataFrame:
    """Compute ``sold_qty`` per shop SKU code over the sales window before the snapshot date.

    The filter compares the raw column to date literals, so predicate pushdown skips the rest of the order history.
    """
    start_date = snapshot_date - timedelta(days=settings.sales_window_days)
    recent_lines = order_lines.filter(
        f"order_date >= {literal(start_date)} AND order_date < {literal(snapshot_date)}"
    )
    return (
        filter_demand_lines(recent_lines, keep_unnamed=True)
        .groupBy("sku")
        .agg(expr("sum(net_qty) AS sold_qty"))
    )


def with_stock_cover(stock: DataFrame, settings: Settings) -> DataFrame:
    """Replace ``sold_qty`` with average daily sales and the days of cover that ``inventory_qty`` provides."""
    rate = f"coalesce(sold_qty, 0) / {settings.sales_window_days}"
    return stock.selectExpr(
        "* EXCEPT (sold_qty)",
        f"{rate} AS avg_daily_sales_14d",
        f"try_divide(inventory_qty, {rate}) AS stock_in_days",
    )


def compute_stock_cover(
    snapshot: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Build stock history rows from a snapshot and the output of ``aggregate_recent_sales``."""
    return with_stock_cover(snapshot.join(sales, "sku", "left"), settings).select(
        *HISTORY_COLUMNS
    )


def restate_stock_cover(
    history: DataFrame, order_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Recompute the sales rate and days of cover for every day of the history from current order data.

    Readings and sales are unioned into one time series per SKU, avoiding a range join to two weeks of sales.
    """
    sales = filter_demand_lines(order_lines, keep_unnamed=True).withColumnRenamed(
        "sales_date", "snapshot_date"
    )
    trailing_sales_expr = trailing_sum(
        "net_qty", "snapshot_date", settings.sales_window_days
    )
    readings = (
        history.select("sku", "snapshot_date", "inventory_qty")
        .unionByName(sales, allowMissingColumns=True)
        .groupBy("sku", "snapshot_date")
        .agg(
            expr("min(inventory_qty) AS inventory_qty"), expr("sum(net_qty) AS net_qty")
        )
        .selectExpr(
            "snapshot_date",
            "sku",
            "inventory_qty",
            f"{trailing_sales_expr} AS sold_qty",
        )
        .filter("inventory_qty IS NOT NULL")
    )
    return with_stock_cover(readings, settings)


def compute_stockout_state(readings: DataFrame) -> DataFrame:
    """Return each SKU's latest reading and current stock-out start date, for batch or streaming input.

    A late-arriving reading can mark any past day as a stock-out, so the state holds sets of dates per SKU.
    The sets are partially aggregated before the shuffle and bounded by calendar days, not by reading count.
    """
    return (
        readings.groupBy(expr(f"{current_sku('sku')} AS sku"))
        .agg(
            expr(
                "min(struct(-unix_date(snapshot_date) AS age, snapshot_date, inventory_qty)) AS latest"
            ),
            expr("collect_set(snapshot_date) AS days"),
            expr(
                f"collect_set(CASE WHEN {IS_SOLD_OUT} THEN snapshot_date END) AS low_days"
            ),
        )
        .withColumn("last_stocked", expr("array_max(array_except(days, low_days))"))
        .selectExpr(
            "sku",
            "latest.snapshot_date AS last_reading_date",
            "latest.inventory_qty AS last_qty",
            "bigint(size(low_days)) AS n_low_days",
            "array_min(filter(low_days, day -> last_stocked IS NULL OR day > last_stocked)) AS out_since",
        )
    )
