"""Streaming tables derived from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.functions.dates import month_start
from cartoncast.jobs.demand import get_run_scope
from cartoncast.jobs.stock import build_fetched_snapshot
from cartoncast.operators.checksums import checksums
from cartoncast.operators.labels import label_skus, latest_lines
from cartoncast.operators.orders import daily_sales, demand_lines, weekly_sales
from cartoncast.operators.scope import stage_product_categories
from cartoncast.operators.stock import aggregate_recent_sales, with_stock_cover
from cartoncast.operators.vintages import (
    get_accepted_forecasts,
    get_latest_forecasts,
    track_forecasts,
)
from cartoncast.sources.scratch import materialize
from cartoncast.streaming.buffer import BufferedTable
from cartoncast.streaming.live import LiveTable, StreamContext


def live_sku_labels(lines: DataFrame, context: StreamContext) -> LiveTable:
    """Maintain SKU labels that always match a full rebuild, using a state table of each SKU's latest order line.

    A streaming aggregation could hold the same state, but would force each task to sort all of its input lines.
    """
    table = context.buffered("live_sku_labels")
    state_table = context.buffered("live_latest_lines")
    categories = stage_product_categories(context.inputs["product_categories"])

    def merge_batch(latest_df: DataFrame, progress: str | None) -> None:
        if state_table.exists():
            existing_df = state_table.read().join(latest_df, "sku", "left_semi")
            latest_df = (
                latest_df.unionByName(existing_df)
                .groupBy("sku")
                .agg(expr("min(latest) AS latest"))
            )
        # After a failure between the two writes, the lines are already stored and the replay selects them again.
        if not state_table.exists() or state_table.last_commit().progress != progress:
            state_table.upsert(latest_df, progress=progress)
        table.upsert(label_skus(latest_df, categories), progress=progress)

    return LiveTable(table, lines, merge_batch, summarise=latest_lines)


def live_daily_sales(lines: DataFrame, context: StreamContext) -> LiveTable:
    """Maintain daily sales for in-scope SKUs. Late-arriving lines update the total for their order date."""
    table = context.buffered("live_daily_sales", additive=True)
    scope = get_run_scope(context.inputs, context.settings)

    def merge_batch(sales: DataFrame, progress: str | None) -> None:
        table.upsert(scope.keep(sales), progress=progress)

    return LiveTable(table, demand_lines(lines), merge_batch, summarise=daily_sales)


def live_stock_cover(lines: DataFrame, context: StreamContext) -> LiveTable:
    """Maintain days of cover for the run date's stock. Each run date has its own stream and table."""
    table = BufferedTable(
        context.warehouse,
        context.warehouse.for_day("live_stock_cover", context.settings.run_date),
    )
    snapshot = build_fetched_snapshot(context.inputs, context.settings.run_date)
    stock = materialize(snapshot.select("sku", "inventory_qty"), "snapshot")

    def merge_batch(sales: DataFrame, progress: str | None) -> None:
        # Left join on the first batch to also insert SKUs with no sales.
        changes_df = stock.join(sales, "sku", "inner" if table.exists() else "left")
        table.upsert(with_stock_cover(changes_df, context.settings), progress=progress)

    return LiveTable(
        table,
        aggregate_recent_sales(lines, context.settings.run_date, context.settings),
        merge_batch,
    )


def live_forecast_tracking(lines: DataFrame, context: StreamContext) -> LiveTable:
    """Compare each week's sales to date with its delivered forecasts, flagging sales above the upper bound.

    Forecasts are snapshotted when the stream starts. Sales are stored in a separate table, which is used on each
    start to recompute the months whose forecasts have changed.
    """
    table = context.buffered("live_forecast_tracking")
    sales_table = context.buffered("live_weekly_sales", additive=True)
    checksum_table = context.warehouse["tracked_months"]
    forecasts = materialize(
        get_latest_forecasts(
            get_accepted_forecasts(context.inputs["forecast_vintages"])
        ),
        "forecasts",
    )

    def refresh_changed_months() -> None:
        checksums_df = checksums(forecasts, f"{month_start('week_start')} AS month")
        if table.exists():
            diff_df = checksums_df.exceptAll(checksum_table.read()).union(
                checksum_table.read().exceptAll(checksums_df)
            )
            if not (
                months := table.folded.partitions_of(
                    diff_df.selectExpr("month AS week_start")
                )
            ):
                return
            table.fold()
            table.folded.replace_partitions(
                track_forecasts(forecasts, sales_table.read(months)), clear=months
            )
        checksum_table.replace(checksums_df)

    def merge_batch(sales: DataFrame, progress: str | None) -> None:
        # Avoid double-counting sales when a batch is replayed after a failure between the two writes.
        if not sales_table.exists() or sales_table.last_commit().progress != progress:
            sales_table.upsert(sales, progress=progress)
        totals = sales_table.read(sales_table.folded.partitions_of(sales))
        totals = totals.join(sales, ["sku", "week_start"], "left_semi")
        table.upsert(track_forecasts(forecasts, totals), progress=progress)

    return LiveTable(
        table,
        demand_lines(lines),
        merge_batch,
        summarise=weekly_sales,
        prepare=refresh_changed_months,
    )
