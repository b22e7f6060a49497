"""Normalize order lines to current product codes and classify which of them count as demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.functions.dates import week_start
from cartoncast.functions.literals import literal, literal_list
from cartoncast.functions.products import current_flavour, current_sku
from cartoncast.functions.text import contains_any

# Title keywords for charges and returns paperwork; "rma" matches only as a whole word.
SERVICE_TITLES = (
    "excise",
    "tax",
    "fee",
    "custom item",
    "flavour menu",
    "return variance",
)
SERVICE_WORD = "rma"
# Markers for internal stock transfers, and the shop's placeholder for a missing SKU.
INTERNAL_SKU_SUFFIX = "-STH"
HOUSE_CUSTOMER_PREFIX = "VYRNO"
MISSING_SKU = "none"
# Orders for physical goods that are not indicative of future demand.
NON_DEMAND_TITLES = ("variety carton", "tester tips", "variety stand", "marketing")
NON_DEMAND_CUSTOMERS = ("staff account", "showroom hardware")


def is_service(lowered_title: str) -> str:
    """Build a SQL predicate matching lowercased service titles. A substring check short-circuits the slow regex."""
    word_pattern = literal(rf"(?<!\w){SERVICE_WORD}(?!\w)")
    has_word = f"contains({lowered_title}, {literal(SERVICE_WORD)}) AND {lowered_title} RLIKE {word_pattern}"
    return f"({contains_any(lowered_title, SERVICE_TITLES)} OR {has_word})"


# Rules are evaluated in order: the first match sets the verdict, which defaults to 'demand'.
_EXCLUSION_RULES = {
    "cancelled": "cancel_at IS NOT NULL",
    "service": is_service("lowered_title"),
    "internal_sku": f"endswith(sku, {literal(INTERNAL_SKU_SUFFIX)})",
    "house_customer": f"startswith(coalesce(customer_name, ''), {literal(HOUSE_CUSTOMER_PREFIX)})",
    "no_sku": f"sku IS NULL OR sku = {literal(MISSING_SKU)}",
    "no_qty": "net_qty IS NULL OR net_qty = 0",
    "non_demand": " OR ".join(
        [
            contains_any("lowered_title", NON_DEMAND_TITLES),
            contains_any("lowered_customer", NON_DEMAND_CUSTOMERS),
        ]
    ),
    "unnamed": "product_title IS NULL OR customer_name IS NULL",
}
_TITLE_INDEPENDENT_RULES = (
    "cancelled",
    "internal_sku",
    "house_customer",
    "no_sku",
    "no_qty",
)


def stage_order_lines(lines: DataFrame) -> DataFrame:
    """Map every line to its current SKU code and flavour name."""
    return lines.withColumns(
        {
            "sku": expr(current_sku("sku")),
            "product_title": expr(current_flavour("product_title")),
            "sku_variant_title": expr(current_flavour("sku_variant_title")),
        }
    )


def classify_order_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first matching exclusion rule, or 'demand' if none matches."""
    when_clauses = " ".join(
        f"WHEN {rule} THEN {literal(name)}" for name, rule in _EXCLUSION_RULES.items()
    )
    # The explode blocks predicate pushdown. Without it, a filter on the verdict would be inlined into
    # the scan and lowercase the title once per phrase, which triples the cost of the scan.
    return (
        lines.selectExpr(
            "*",
            "lower(product_title) AS lowered_title",
            "lower(customer_name) AS lowered_customer",
        )
        .selectExpr(
            "*", f"explode(array(CASE {when_clauses} ELSE 'demand' END)) AS verdict"
        )
        .drop("lowered_title", "lowered_customer")
    )


def filter_customer_lines(lines: DataFrame) -> DataFrame:
    """Apply the shared title-independent exclusion rules. These are cheap and are pushed down to the scan."""
    return lines.filter(
        " AND ".join(
            f"NOT ({_EXCLUSION_RULES[name]})" for name in _TITLE_INDEPENDENT_RULES
        )
    )


def filter_demand_lines(lines: DataFrame, *, keep_unnamed: bool) -> DataFrame:
    """Return ``sku, sales_date, net_qty`` for demand lines with an order date, keeping the source SKU codes.

    A line with no title or customer is indistinguishable from a sample. Forecasting excludes it; stock cover
    includes it via ``keep_unnamed``, because it still depletes inventory.
    """
    verdicts = ("demand", "unnamed") if keep_unnamed else ("demand",)
    return (
        classify_order_lines(
            filter_customer_lines(lines).filter("order_date IS NOT NULL")
        )
        .filter(f"verdict IN ({literal_list(verdicts)})")
        .selectExpr("sku", "order_date AS sales_date", "net_qty")
    )


def demand_lines(lines: DataFrame) -> DataFrame:
    """Return ``sku, sales_date, net_qty`` for the lines used in forecasting, mapped to current SKU codes."""
    return filter_demand_lines(lines, keep_unnamed=False).withColumn(
        "sku", expr(current_sku("sku"))
    )


def daily_sales(sold: DataFrame) -> DataFrame:
    """Sum cartons and count lines per SKU and day. Map-side aggregation limits skew from high-volume SKUs."""
    return sold.groupBy("sku", "sales_date").agg(
        expr("sum(net_qty) AS net_qty"), expr("count(*) AS n_lines")
    )


def weekly_sales(sold: DataFrame) -> DataFrame:
    """Sum cartons per SKU and week, including partial weeks."""
    week = expr(f"{week_start('sales_date')} AS week_start")
    return sold.groupBy("sku", week).agg(expr("sum(net_qty) AS sold_qty"))
