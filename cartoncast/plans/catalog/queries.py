"""Queries on order lines, product ranges and SKU labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartoncast.functions.literals import literal
from cartoncast.jobs.labels import refresh_labels
from cartoncast.operators import labels, orders, scope
from cartoncast.plans.flow import PRODUCTION, DemandPipeline
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.warehouse import Warehouse

# UTC timestamps of the earlier daily refreshes to replay.
EARLIER_REFRESHES = (datetime(2026, 3, 2), datetime(2026, 3, 4))


def staged_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines, normalized to current SKU codes and flavour names."""
    return orders.stage_order_lines(Inputs(spark, data_dir)["order_lines"])


def order_line_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order line with the rule that excludes it from forecasting, or 'demand' if none applies."""
    return orders.classify_order_lines(Inputs(spark, data_dir)["order_lines"]).select(
        "line_id", "sku", "verdict"
    )


def staged_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one brand, category and product range per current SKU."""
    return scope.stage_product_categories(Inputs(spark, data_dir)["product_categories"])


def scope_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = PRODUCTION
) -> DataFrame:
    """Summarize SKUs and volume for every product range, in scope or not, to help choose the forecast scope."""
    inputs = Inputs(spark, data_dir)
    scope_keys = scope.build_scope_keys(inputs["forecast_scope"], settings)
    return scope.compute_scope_coverage(
        inputs["order_lines"], staged_product_categories(spark, data_dir), scope_keys
    )


def sku_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the label table from all order lines."""
    return refresh_labels(
        Inputs(spark, data_dir), Warehouse(spark, output_dir), full_refresh=True
    )


def sku_label_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_refreshes: Sequence[datetime] = EARLIER_REFRESHES,
) -> DataFrame:
    """Replay the daily incremental label refresh at each earlier timestamp, then refresh with current data."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    for refresh_time in earlier_refreshes:
        available_lines = inputs["order_lines"].filter(
            f"last_updated_at < {literal(refresh_time)}"
        )
        refresh_labels(inputs.replacing(order_lines=available_lines), warehouse)
    return refresh_labels(inputs, warehouse)


def label_drift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare incrementally refreshed labels with a full rebuild to show when a rebuild is needed.

    ``warehouse_dir`` is the daily job's output directory. If omitted, the job's recent refreshes are replayed.
    """
    stored = (
        Warehouse(spark, warehouse_dir)["sku_labels"].read()
        if warehouse_dir
        else sku_label_refresh(spark, data_dir)
    )
    return labels.detect_label_drift(
        stored, DemandPipeline(spark, data_dir, PRODUCTION).labels
    )
