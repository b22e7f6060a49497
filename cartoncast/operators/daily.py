"""Gap-filled daily demand, with lost sales imputed on stock-out days.

Order lines and stock readings are aggregated to one row per SKU and day before any grouping by SKU, so
a SKU's row count is bounded by the date range regardless of sales volume. Only days with a sale or a
stock-out are shuffled and windowed; the gaps between them are filled afterwards, within the same task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.functions.dates import trailing_sum
from cartoncast.session import estimate_partition_count
from cartoncast.settings import Settings

# Lost sales are estimated from the higher of two trailing rates, so a recent dip cannot understate them.
ESTIMATE_WINDOWS_DAYS = (28, 56)
# Stored bytes of order lines and readings per gap-filling task. Sorting or grouping takes many times that size.
INPUT_BYTES_PER_TASK = 8 << 20


def eventful_days(sales: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Return one row per SKU and day with a sale or a stock-out; ``net_qty`` is null if there was no sale.

    Both inputs may have any number of rows per day, so raw lines and readings are aggregated in one shuffle.
    """
    sale_events = sales.selectExpr(
        "sku", "sales_date", "net_qty", "false AS is_low_stock"
    )
    stockout_events = stockouts.selectExpr(
        "sku", "inventory_date AS sales_date", "true AS is_low_stock"
    )
    return (
        sale_events.unionByName(stockout_events, allowMissingColumns=True)
        .groupBy("sku", "sales_date")
        .agg(
            expr("sum(net_qty) AS net_qty"),
            expr("bool_or(is_low_stock) AS is_low_stock"),
        )
    )


def in_stock_sales_rate_expr() -> str:
    """Build the SQL expression for expected daily sales: the highest trailing-window mean over in-stock days.

    Requires ``sales_date, first_sale_date, net_qty_raw, is_low_stock``. Missing days count as in stock
    with no sales, and a window with no in-stock days has a mean of 0.
    """

    def mean_expr(n_days: int) -> str:
        sold_qty = trailing_sum(
            "if(is_low_stock, 0, net_qty_raw)", "sales_date", n_days
        )
        stockout_days = trailing_sum("int(is_low_stock)", "sales_date", n_days)
        return f"coalesce(try_divide({sold_qty}, least({n_days}, datediff(sales_date, first_sale_date)) - {stockout_days}), 0)"

    return (
        f"greatest({', '.join(mean_expr(n_days) for n_days in ESTIMATE_WINDOWS_DAYS)})"
    )


def daily_demand(days: DataFrame, settings: Settings) -> DataFrame:
    """Expand ``eventful_days`` to daily demand per SKU, from its first sale to the last sale of any SKU.

    The result is partitioned by SKU, which the weekly steps reuse to avoid another shuffle.
    """
    launch_days = 7 * settings.launch_weeks
    is_estimated = (
        f"is_low_stock AND datediff(sales_date, first_sale_date) >= {launch_days}"
    )
    next_event_date = "lead(sales_date) OVER (PARTITION BY sku ORDER BY sales_date)"
    return (
        _filter_to_selling_period(days)
        .selectExpr(
            "*",
            f"if({is_estimated}, greatest(net_qty_raw, {in_stock_sales_rate_expr()}), net_qty_raw) AS demand",
            f"datediff(least({next_event_date} - 1, last_day), sales_date) AS n_quiet_days",
        )
        .selectExpr("*", "explode(sequence(0, n_quiet_days)) AS days_after")
        .selectExpr(
            "sku",
            "sales_date + days_after AS sales_date",
            "if(days_after = 0, net_qty_raw, 0) AS net_qty_raw",
            "days_after = 0 AND is_low_stock AS is_low_stock",
            f"datediff(sales_date, first_sale_date) + days_after < {launch_days} AS in_launch_window",
            "if(days_after = 0, demand, 0) AS net_qty_unconstrained",
        )
    )


def estimate_calendar_partitions(days: DataFrame) -> int:
    """Estimate the partition count for the shuffle by SKU from the input size.

    By default, Spark coalesces partitions by the compressed size of the sparse input, which does not account
    for the rows added by gap filling.
    """
    return estimate_partition_count(days, INPUT_BYTES_PER_TASK)


def _filter_to_selling_period(days: DataFrame) -> DataFrame:
    """Drop stock-outs before a SKU's first sale and after the last sale of any SKU, and add both dates."""
    # The subquery reuses the main plan's exchange instead of rescanning the order lines, but only if the plans
    # match. It therefore references every column, and the null filter a later join would infer is applied here.
    by_sku = days.filter("sku IS NOT NULL").repartition(
        estimate_calendar_partitions(days), "sku"
    )
    sale_day = "CASE WHEN net_qty IS NOT NULL OR NOT is_low_stock THEN sales_date END"
    last_day = by_sku.selectExpr(f"max({sale_day})").scalar()
    return (
        by_sku.selectExpr(
            "sku",
            "sales_date",
            "coalesce(net_qty, 0) AS net_qty_raw",
            "is_low_stock",
            f"min({sale_day}) OVER (PARTITION BY sku ORDER BY sales_date ROWS UNBOUNDED PRECEDING) AS first_sale_date",
        )
        .withColumn("last_day", last_day)
        .filter("sales_date BETWEEN first_sale_date AND last_day")
    )


def stockout_episodes(daily: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per run of consecutive stock-out days, with its sold and lost quantities."""
    sku_window = "OVER (PARTITION BY sku ORDER BY sales_date)"
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the episode.
    episodes = (
        daily.selectExpr("*", f"lead(sales_date) {sku_window} IS NULL AS is_last_day")
        .filter("is_low_stock")
        .selectExpr("*", f"sales_date - row_number() {sku_window} AS episode")
        .groupBy("sku", "episode")
        .agg(
            expr("min(sales_date) AS start_date"),
            expr("max(sales_date) AS end_date"),
            expr("count(*) AS n_days"),
            expr("count_if(in_launch_window) AS n_launch_days"),
            expr("sum(net_qty_raw) AS sold_qty"),
            expr("sum(net_qty_unconstrained - net_qty_raw) AS lost_qty"),
            expr("bool_or(is_last_day) AS is_open"),
        )
    )
    return episodes.join(labels, "sku", "left").selectExpr(
        "sku",
        "start_date",
        "end_date",
        "n_days",
        "n_launch_days",
        "sold_qty",
        "lost_qty",
        "lost_qty * unit_conversion AS lost_units",
        "is_open",
    )
