"""Build and validate the demand tables used for model training."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from cartoncast.functions.literals import literal
from cartoncast.jobs.labels import refresh_labels_once
from cartoncast.jobs.stock import read_stock_history
from cartoncast.jobs.validation import publish_checked, validate
from cartoncast.operators.checks import DAILY_CHECKS, LOW_STOCK_CHECKS, WEEKLY_CHECKS
from cartoncast.operators.daily import (
    estimate_calendar_partitions,
    daily_demand,
    eventful_days,
)
from cartoncast.operators.joins import broadcast_if_small
from cartoncast.operators.orders import daily_sales, demand_lines
from cartoncast.operators.scope import (
    ScopeFilter,
    build_scope_keys,
    stage_product_categories,
)
from cartoncast.operators.stock import low_stock_days, filter_stockout_readings
from cartoncast.operators.weekly import (
    compute_calendar_row_counts,
    calendar_weeks,
    complete_weeks,
    sku_histories,
    weekly_demand,
)
from cartoncast.session import meanwhile, run_concurrently
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.scratch import kept_on_disk, materialize
from cartoncast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DemandTables:
    """Outputs of the stored, validated demand tables used by downstream stages."""

    labels: DataFrame
    weekly: DataFrame
    sku_histories: DataFrame
    # Daily cartons sold per in-scope SKU, including unlabelled SKUs. Materialized only if labels are supplied.
    sales: DataFrame
    # Training histories for multiple holdouts, set when runs share these tables.
    training: DataFrame | None = None


@dataclass(frozen=True)
class PreviousRunSales:
    """The ``sales`` of a previous run with the same scope, covering exactly the lines updated before ``until``."""

    sales: DataFrame
    until: datetime

    def with_later_lines(self, order_lines: DataFrame) -> DataFrame:
        """Union these sales with demand from lines updated at or after ``until``, or with a null timestamp."""
        watermark = literal(self.until.astimezone(UTC).replace(tzinfo=None))
        new_lines = order_lines.filter(
            f"last_updated_at >= {watermark} OR last_updated_at IS NULL"
        )
        return self.sales.unionByName(demand_lines(new_lines))


def get_run_scope(inputs: Inputs, settings: Settings) -> ScopeFilter:
    """Return the filter that selects the SKUs to forecast."""
    return ScopeFilter(
        stage_product_categories(inputs["product_categories"]),
        build_scope_keys(inputs["forecast_scope"], settings),
    )


def get_scoped_sales(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return daily cartons sold per in-scope SKU."""
    return (
        get_run_scope(inputs, settings)
        .summed(daily_sales, demand_lines(inputs["order_lines"]))
        .drop("n_lines")
    )


def get_scoped_days(
    inputs: Inputs, settings: Settings, earlier: PreviousRunSales | None = None
) -> DataFrame:
    """Return days with a sale or stockout per in-scope SKU. Lines aggregated in ``earlier`` are not reprocessed."""
    sales = (
        earlier.with_later_lines(inputs["order_lines"])
        if earlier
        else demand_lines(inputs["order_lines"])
    )
    return get_run_scope(inputs, settings).summed(
        eventful_days, sales, filter_stockout_readings(inputs["stock_history"])
    )


def build_demand_tables(
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
    *,
    full_refresh: bool = False,
    labels: DataFrame | None = None,
    earlier: PreviousRunSales | None = None,
) -> DemandTables:
    """Upsert the labels and overwrite daily and weekly demand. Tables that fail validation are not published.

    Stockouts are derived from the input history plus the readings that the stock jobs added to this warehouse.
    If ``labels`` is supplied, it is used without a refresh and unlabelled SKUs are excluded.
    """
    inputs = inputs.replacing(stock_history=read_stock_history(inputs, warehouse))

    def rebuild_demand() -> tuple[DataFrame, DataFrame, DataFrame]:
        event_days = get_scoped_days(inputs, settings, earlier)
        n_partitions = estimate_calendar_partitions(event_days)
        if labels is not None:
            event_days = materialize(event_days, "days")
        sales = event_days.filter("net_qty IS NOT NULL").drop("is_low_stock")
        if labels is not None:
            # Anti-join the few unlabelled SKUs with sales; joining all labels would shuffle and sort the daily rows.
            unlabelled_skus = (
                sales.select("sku").distinct().join(labels, "sku", "left_anti")
            )
            event_days = event_days.join(
                broadcast_if_small(unlabelled_skus), "sku", "left_anti"
            )
        with kept_on_disk(daily_demand(event_days, settings)) as daily:
            # Daily rows are still partitioned by SKU, so the weekly rollup needs no shuffle or daily table scan.
            weeks = materialize(calendar_weeks(daily), "weeks")
            weekly = weekly_demand(
                complete_weeks(weeks).repartition(n_partitions, "sku"), settings
            )
            weekly = _publish_demand(
                warehouse, daily, weekly, *compute_calendar_row_counts(weeks)
            )
        return weekly, sku_histories(weeks, settings), sales

    (weekly, histories, sales), run_labels, _ = run_concurrently(
        inputs.spark,
        rebuild_demand,
        lambda: (
            refresh_labels_once(inputs, warehouse, full_refresh=full_refresh)
            if labels is None
            else labels
        ),
        lambda: validate(
            warehouse, LOW_STOCK_CHECKS, low_stock_days(inputs["stock_history"])
        ),
    )
    return DemandTables(run_labels, weekly, histories, sales)


def _publish_demand(
    warehouse: Warehouse,
    daily: DataFrame,
    weekly: DataFrame,
    daily_counts: DataFrame,
    weekly_counts: DataFrame,
) -> DataFrame:
    """Write both demand tables and return the weekly one, which is committed only after both pass validation."""
    publish_daily = partial(
        publish_checked, warehouse, DAILY_CHECKS, daily, sizes=daily_counts
    )
    with meanwhile(warehouse.spark, publish_daily) as daily_future:

        def audit(staged_df: DataFrame) -> None:
            run_concurrently(
                warehouse.spark,
                daily_future.result,
                lambda: validate(warehouse, WEEKLY_CHECKS, staged_df),
            )

        return warehouse["weekly_demand"].replace(
            weekly, audit=audit, sizes=weekly_counts
        )
