"""Incremental and full refresh of the SKU label table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartoncast.functions.literals import literal
from cartoncast.jobs.validation import make_audit
from cartoncast.operators.checks import LABEL_CHECKS
from cartoncast.operators.labels import sku_labels
from cartoncast.operators.scope import stage_product_categories
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.warehouse import Warehouse


def refresh_labels(
    inputs: Inputs,
    warehouse: Warehouse,
    *,
    full_refresh: bool = False,
    progress: str | None = None,
) -> DataFrame:
    """Upsert labels from order lines updated after the table's high watermark, and return the table.

    The watermark is pushed down as a literal, so a daily refresh scans little of the order history. New labels
    overwrite existing ones even if they come from late-arriving lines of old orders; ``full_refresh`` fixes this drift.
    """
    table = warehouse["sku_labels"]
    order_lines = inputs["order_lines"]
    write = table.replace
    if table.exists() and not full_refresh:
        n_labels, watermark = (
            table.read().selectExpr("count(*)", "max(last_updated_at)").first()
        )
        if n_labels:
            is_new = (
                f"last_updated_at > {literal(watermark)}"
                if watermark
                else "last_updated_at IS NOT NULL"
            )
            order_lines = order_lines.filter(is_new)
            write = table.upsert
    labels = sku_labels(
        order_lines, stage_product_categories(inputs["product_categories"])
    )
    return write(labels, audit=make_audit(warehouse, LABEL_CHECKS), progress=progress)


def refresh_labels_once(
    inputs: Inputs, warehouse: Warehouse, *, full_refresh: bool = False
) -> DataFrame:
    """Refresh the labels idempotently, skipping the upsert if no order line has changed since the last call.

    Refreshing twice on the same input would pick up late-arriving lines of old orders, so a restarted run
    would produce different labels from an uninterrupted one.
    """
    table = warehouse["sku_labels"]
    order_lines = inputs["order_lines"]
    watermark = None if full_refresh else table.last_commit().progress
    if watermark:
        order_lines = order_lines.filter(
            f"last_updated_at > TIMESTAMP_NTZ{literal(watermark)}"
        )
    max_updated_at = order_lines.selectExpr("string(max(last_updated_at))").first()[0]
    if watermark and not max_updated_at:
        return table.read()
    return refresh_labels(
        inputs, warehouse, full_refresh=full_refresh, progress=max_updated_at
    )
