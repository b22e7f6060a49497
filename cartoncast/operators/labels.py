"""SKU labels: description, units per carton and product range, taken from each SKU's latest order line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cartoncast.functions.literals import literal
from cartoncast.functions.products import UNKNOWN_KEY, sku_description, unit_conversion
from cartoncast.operators.orders import (
    filter_customer_lines,
    is_service,
    stage_order_lines,
)

# Recency is encoded as a single decimal: the order date in the high digits and the last update time, in
# seconds, in the low digits, with 0 for null. Spark computes a numeric max with hash aggregation, whereas
# the max of a (date, timestamp) struct would force a sort of all order lines.
_MIN_TIMESTAMP = "TIMESTAMP_NTZ'0000-01-01 00:00:00'"
_DAY_WEIGHT = "1000000000000BD"
_RECENCY_EXPR = (
    f"coalesce(datediff(order_date, DATE'0000-01-01'), 0) * {_DAY_WEIGHT}"
    f" + coalesce(CAST(last_updated_at - {_MIN_TIMESTAMP} AS DECIMAL(20, 6)), 0)"
)


def latest_lines(lines: DataFrame) -> DataFrame:
    """Return each SKU's latest valid order line as the struct ``latest``. More recent structs compare as smaller.

    Recency is by order date, then last update time. Ties are broken by title and variant, ascending, nulls last.
    """
    candidates = filter_customer_lines(lines).selectExpr(
        "sku", "product_title", "sku_variant_title", f"{_RECENCY_EXPR} AS recency"
    )
    # A SKU has few distinct titles, so pre-aggregating leaves very few rows for the string rules and sort below.
    candidates = candidates.groupBy("sku", "product_title", "sku_variant_title").agg(
        expr("max(recency) AS recency")
    )
    sort_key = """named_struct(
        'age', -recency,
        'is_untitled', product_title IS NULL, 'title', product_title,
        'has_no_variant', sku_variant_title IS NULL, 'variant', sku_variant_title
    )"""
    is_product = f"{is_service('lowered_title')} IS NOT TRUE"
    return (
        stage_order_lines(candidates)
        .withColumn("lowered_title", expr("lower(product_title)"))
        .groupBy("sku")
        .agg(expr(f"min({sort_key}) FILTER (WHERE {is_product}) AS latest"))
        .filter("latest IS NOT NULL")
    )


def label_skus(latest: DataFrame, staged_categories: DataFrame) -> DataFrame:
    """Build SKU labels from the output of ``latest_lines``."""
    updated_at_seconds = f"nullif(-latest.age % {_DAY_WEIGHT}, 0)"
    return latest.join(staged_categories, "sku", "left").selectExpr(
        "sku",
        f"{sku_description('latest.title', 'latest.variant')} AS sku_description",
        f"{unit_conversion('latest.title')} AS unit_conversion",
        f"coalesce(brand_category_key, {literal(UNKNOWN_KEY)}) AS brand_category_key",
        f"{_MIN_TIMESTAMP} + make_dt_interval(0, 0, 0, {updated_at_seconds}) AS last_updated_at",
    )


def sku_labels(lines: DataFrame, staged_categories: DataFrame) -> DataFrame:
    """Build one label per SKU that has a valid line in the raw order lines."""
    return label_skus(latest_lines(lines), staged_categories)


def detect_label_drift(incremental: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find SKUs whose incrementally maintained label is missing or differs from a rebuild in value or timestamp."""
    same_label = " AND ".join(
        f"kept.{column} <=> rebuilt.{column}"
        for column in ("sku_description", "unit_conversion", "brand_category_key")
    )
    drift_type = f"""CASE
        WHEN is_kept IS NULL THEN 'missing'
        WHEN NOT ({same_label}) THEN 'label'
        WHEN NOT kept.last_updated_at <=> rebuilt.last_updated_at THEN 'stamp'
    END"""
    return (
        incremental.withColumn("is_kept", lit(True))
        .alias("kept")
        .join(rebuilt.alias("rebuilt"), "sku", "full")
        .selectExpr(
            "sku",
            f"{drift_type} AS drift",
            "kept.sku_description AS kept_description",
            "rebuilt.sku_description AS rebuilt_description",
            "kept.unit_conversion AS kept_unit_conversion",
            "rebuilt.unit_conversion AS rebuilt_unit_conversion",
        )
        .filter("drift IS NOT NULL")
    )
