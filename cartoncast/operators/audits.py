"""Data quality audits and reconciliation reports for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import NumericType

from cartoncast.functions.dates import is_monday, month_start, week_start
from cartoncast.functions.literals import literal
from cartoncast.functions.products import current_sku
from cartoncast.operators.checks import DAILY_CHECKS, WEEKLY_CHECKS, CheckSuite
from cartoncast.operators.orders import filter_customer_lines, classify_order_lines
from cartoncast.operators.scope import with_scope_key
from cartoncast.settings import Settings
from cartoncast.sources.scratch import materialize


def negative_demand_rows(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Return the daily and weekly rows where product returns make demand negative."""

    def get_negative_rows(df: DataFrame, suite: CheckSuite, grain: str) -> DataFrame:
        return suite.violations(df, "non_negative").selectExpr(
            f"{literal(grain)} AS grain",
            "sku",
            f"{suite.period} AS period_start",
            "net_qty_raw",
            "net_qty_unconstrained",
        )

    return get_negative_rows(daily, DAILY_CHECKS, "day").unionByName(
        get_negative_rows(weekly, WEEKLY_CHECKS, "week")
    )


def find_stock_history_gaps(history: DataFrame) -> DataFrame:
    """Find SKUs with missing days in the daily feed. Feed rows are identified by a non-null sales rate."""
    days_skipped = "datediff(snapshot_date, lag(snapshot_date) OVER (PARTITION BY sku ORDER BY snapshot_date)) - 1"
    return (
        history.filter("avg_daily_sales_14d IS NOT NULL")
        .select("sku", "snapshot_date")
        .distinct()
        .selectExpr("*", f"{days_skipped} AS days_skipped")
        .groupBy("sku")
        .agg(
            expr("min(snapshot_date) AS first_date"),
            expr("max(snapshot_date) AS last_date"),
            expr(
                "datediff(max(snapshot_date), min(snapshot_date)) + 1L AS expected_days"
            ),
            expr("count(*) AS n_days"),
            expr("bigint(max(days_skipped)) AS longest_gap_days"),
        )
        .filter("n_days < expected_days")
    )


def find_duplicate_stock_days(history: DataFrame) -> DataFrame:
    """Find SKU-days with multiple stock readings, and flag those that disagree on a stock-out.

    A SKU appears under either its current or its legacy code, so two flags count the distinct codes
    without a second shuffle.
    """
    return (
        history.selectExpr(
            f"{current_sku('sku')} AS sku",
            "sku AS source_sku",
            "snapshot_date",
            "inventory_qty",
        )
        .groupBy("sku", "snapshot_date")
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                "bigint(bool_or(sku = source_sku)) + bigint(bool_or(sku != source_sku)) AS n_source_skus"
            ),
            expr("min(inventory_qty) AS min_qty"),
            expr("max(inventory_qty) AS max_qty"),
        )
        .filter("n_rows > 1")
        .withColumn("disagree_on_stockout", expr("min_qty <= 0 AND max_qty > 0"))
    )


def check_vintage_series(deliveries: DataFrame) -> DataFrame:
    """Find delivered forecast series with weeks that are missing, duplicated or do not start on a Monday."""
    series_keys = ["model_name", "forecast_run_date", "sku"]
    return (
        deliveries.filter("sku IS NOT NULL AND forecast_week_start IS NOT NULL")
        .groupBy(*series_keys, "forecast_week_start")
        .agg(expr("count(*) AS n_copies"))
        .withColumn(
            "monday",
            expr(
                f"CASE WHEN {is_monday('forecast_week_start')} THEN forecast_week_start END"
            ),
        )
        .groupBy(*series_keys)
        .agg(
            expr("sum(n_copies) AS n_rows"),
            expr("sum(if(monday IS NULL, n_copies, 0)) AS n_not_monday"),
            expr("count_if(n_copies > 1) AS n_repeated_weeks"),
            expr(
                "coalesce(datediff(max(monday), min(monday)) DIV 7 + 1 - count(monday), 0) AS n_missing_weeks"
            ),
        )
        .filter("n_not_monday + n_repeated_weeks + n_missing_weeks > 0")
    )


def reconcile_demand(
    lines: DataFrame, staged_categories: DataFrame, scope_keys: DataFrame
) -> DataFrame:
    """Total all order lines and cartons by month and outcome: an exclusion reason, or inclusion in weekly demand."""
    aggregates = [expr("sum(n_lines) AS n_lines"), expr("sum(net_qty) AS net_qty")]
    daily_totals = (
        classify_order_lines(lines)
        .selectExpr(
            f"CASE WHEN verdict = 'demand' THEN {current_sku('sku')} END AS sku",
            "order_date",
            "verdict",
            "1 AS n_lines",
            "coalesce(net_qty, 0) AS net_qty",
        )
        .groupBy("sku", "order_date", "verdict")
        .agg(*aggregates)
    )
    exclusion_reason = """CASE
        WHEN verdict != 'demand' THEN verdict
        WHEN order_date IS NULL THEN 'no_date'
        WHEN in_scope IS NULL THEN 'out_of_scope'
    END"""
    classified = materialize(
        with_scope_key(daily_totals, staged_categories)
        .join(
            scope_keys.distinct().withColumn("in_scope", lit(True)), "scope_key", "left"
        )
        .selectExpr(
            "sku",
            "order_date",
            "n_lines",
            "net_qty",
            f"{exclusion_reason} AS exclusion",
        )
        .selectExpr(
            "*",
            f"{week_start('order_date')} < min(order_date) OVER (PARTITION BY sku) AS starts_midweek",
        )
        .groupBy("order_date", "exclusion", "starts_midweek")
        .agg(*aggregates),
        "line-outcomes",
    )
    is_partial = f"starts_midweek OR {week_start('order_date')} + 6 > last_day"
    return (
        classified.withColumn(
            "last_day",
            classified.filter("exclusion IS NULL")
            .selectExpr("max(order_date)")
            .scalar(),
        )
        .withColumn(
            "outcome",
            expr(f"coalesce(exclusion, if({is_partial}, 'partial_week', 'in_weekly'))"),
        )
        .groupBy(expr(f"{month_start('order_date')} AS order_month"), "outcome")
        .agg(*aggregates)
    )


def profile_late_orders(lines: DataFrame, settings: Settings) -> DataFrame:
    """Summarize the volume and delay of late-arriving demand lines per order week.

    A line is late if its last update missed the next Monday's run. That run starts at ``weekly_run_hour``
    in the shop's time zone and reads only lines with an earlier timestamp.
    """
    local_start = (
        f"to_timestamp_ntz(week_start + 7) + INTERVAL {settings.weekly_run_hour} HOURS"
    )
    run_start = (
        f"convert_timezone({literal(settings.shop_time_zone)}, 'UTC', {local_start})"
    )
    return (
        classify_order_lines(
            filter_customer_lines(lines).filter("order_date IS NOT NULL")
        )
        .filter("verdict = 'demand'")
        .selectExpr(
            "net_qty", "last_updated_at", f"{week_start('order_date')} AS week_start"
        )
        .withColumn(
            "days_late",
            expr(f"timestampdiff(MICROSECOND, {run_start}, last_updated_at) / 86400e6"),
        )
        .groupBy("week_start")
        .agg(
            expr("count(*) AS n_lines"),
            expr("sum(net_qty) AS total_qty"),
            expr("count_if(days_late >= 0) AS n_late_lines"),
            expr("sum(if(days_late >= 0, net_qty, 0)) AS late_qty"),
            expr("avg(days_late) FILTER (WHERE days_late >= 0) AS mean_days_late"),
        )
        .withColumn("late_share", expr("try_divide(late_qty, total_qty)"))
    )


def find_duplicate_line_demand(lines: DataFrame) -> DataFrame:
    """Find SKUs whose demand has duplicate line IDs, with the excess cartons over each line's latest version."""
    return (
        classify_order_lines(
            filter_customer_lines(lines).filter("order_date IS NOT NULL")
        )
        .filter("verdict = 'demand'")
        .groupBy(expr(f"{current_sku('sku')} AS sku"), "line_id")
        .agg(
            expr("count(*) AS n_versions"),
            expr("sum(net_qty) AS counted_qty"),
            expr("max(struct(last_updated_at, net_qty)).net_qty AS latest_qty"),
        )
        .groupBy("sku")
        .agg(
            expr("count_if(n_versions > 1) AS n_repeated_lines"),
            expr("sum(counted_qty) AS counted_qty"),
            expr("sum(counted_qty - latest_qty) AS excess_qty"),
        )
        .filter("n_repeated_lines > 0")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count, null count, sum (if numeric) and description, in one pass."""
    column_stats = (f"""struct(
            {literal(field.name)} AS column_name,
            count(*) AS n_rows,
            count_if({field.name} IS NULL) AS n_nulls,
            sum(double({field.name if isinstance(field.dataType, NumericType) else "NULL"})) AS total,
            nullif({literal(field.metadata.get("comment", ""))}, '') AS description
        )""" for field in df.schema)
    return df.selectExpr(f"array({', '.join(column_stats)}) AS columns").selectExpr(
        "inline(columns)"
    )
