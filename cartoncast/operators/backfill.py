"""Backfill stock history from three legacy low-stock spreadsheets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.functions.literals import literal, literal_list
from cartoncast.functions.text import parse_leading_date, parse_number, trim_whitespace
from cartoncast.operators.joins import broadcast_if_small
from cartoncast.operators.stock import IS_SOLD_OUT

# Placeholders that the sheets use for a missing SKU, in lowercase.
_BLANK_SKUS = ("", "none", "nan")
# SQL predicates that mark a row as invalid, keyed by rejection reason.
REJECTION_RULES = {
    "no_date": "snapshot_date IS NULL",
    "no_quantity": "inventory_qty IS NULL",
    "no_sku": f"sku IS NULL OR lower(sku) IN ({literal_list(_BLANK_SKUS)})",
}


@dataclass(frozen=True)
class LogLayout:
    """Column mapping for one sheet. Each field is a SQL expression over the sheet's columns."""

    sku: str
    quantity: str
    title: str
    cover: str
    status: str = "string(NULL)"


LAYOUTS = {
    "juice": LogLayout(
        sku="sku",
        quantity="qty_merged",
        title=f"concat(coalesce({trim_whitespace('brand')}, ''), '-', coalesce({trim_whitespace('flavor')}, ''))",
        cover=f"CASE WHEN {IS_SOLD_OUT} THEN 0D END",
    ),
    "disposable": LogLayout(
        sku="sku",
        quantity="stock_merged",
        title="product_name",
        cover=parse_number("stock_in_days"),
        status="published",
    ),
    "house": LogLayout(
        sku="house_sku",
        quantity="qty_merged",
        title="product_title",
        cover=parse_number("stock_in_days"),
    ),
}


def parse_legacy_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Parse the sheets, keyed by layout name, into a common schema and flag usable rows with ``is_valid``."""
    parsed = reduce(
        DataFrame.unionByName,
        (_parse_log(name, log_df) for name, log_df in logs.items()),
    )
    return parsed.withColumn(
        "is_valid", expr(f"NOT ({' OR '.join(REJECTION_RULES.values())})")
    )


def _parse_log(name: str, log_df: DataFrame) -> DataFrame:
    layout = LAYOUTS[name]
    return log_df.withColumn(
        "inventory_qty", expr(parse_number(layout.quantity))
    ).selectExpr(
        f"{literal(name)} AS log_name",
        "line_no",
        f"{parse_leading_date('recording_date')} AS snapshot_date",
        f"{trim_whitespace(layout.sku)} AS sku",
        f"{layout.title} AS product_title",
        f"{layout.status} AS sku_status",
        "inventory_qty",
        f"{layout.cover} AS stock_in_days",
    )


def get_min_daily_readings(parsed_logs: DataFrame) -> DataFrame:
    """Return one history row per SKU and day, using the minimum reading to capture partial-day stock-outs."""
    return (
        parsed_logs.filter("is_valid")
        .groupBy("snapshot_date", "sku")
        .agg(
            expr(
                "min_by(sku_status, line_no) FILTER (WHERE sku_status IS NOT NULL) AS sku_status"
            ),
            expr("try_cast(rint(min(inventory_qty)) AS BIGINT) AS inventory_qty"),
            expr("double(NULL) AS avg_daily_sales_14d"),
            expr("min(stock_in_days) AS stock_in_days"),
        )
    )


def get_readings_for_missing_dates(
    parsed_logs: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the readings to backfill into ``history``. A date counts as loaded if any SKU has a row for it."""
    loaded_dates = broadcast_if_small(history.select("snapshot_date").distinct())
    return get_min_daily_readings(parsed_logs).join(
        loaded_dates, "snapshot_date", "left_anti"
    )
