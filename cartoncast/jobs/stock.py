"""Jobs that load the stock history: the daily snapshot and the backfill from legacy spreadsheets."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from cartoncast.errors import EmptyResultError, SettingsError
from cartoncast.functions.literals import literal
from cartoncast.operators.backfill import (
    REJECTION_RULES,
    LAYOUTS,
    parse_legacy_logs,
    get_readings_for_missing_dates,
)
from cartoncast.operators.joins import broadcast_if_small
from cartoncast.operators.stock import (
    HISTORY_COLUMNS,
    inventory_snapshot,
    explode_product_variants,
    aggregate_recent_sales,
    compute_stock_cover,
    aggregate_item_inventory,
)
from cartoncast.session import run_concurrently
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.payloads import parse_payloads
from cartoncast.sources.schemas import PAYLOAD_SCHEMAS
from cartoncast.sources.scratch import materialize
from cartoncast.sources.sheets import read_sheet
from cartoncast.sources.tables import Table
from cartoncast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Values of the stock history's ``origin`` column.
GIVEN = "given"
BACKFILL = "backfill"
DAILY = "daily"


def run_daily_stock(
    inputs: Inputs, warehouse: Warehouse, run_instant: datetime, settings: Settings
) -> DataFrame:
    """Write the fetched stock levels and stock cover for the shop's local date, and return that date's rows."""
    if run_instant.tzinfo is None:
        raise SettingsError("the run instant needs a time zone")
    snapshot_date = run_instant.astimezone(ZoneInfo(settings.shop_time_zone)).date()
    items = materialize(read_fetched_items(inputs), "items")
    if not count_items_and_check_levels(items):
        raise EmptyResultError(
            "the payloads hold no SKU, so the fetch must have failed"
        )
    history_table, snapshot, _ = run_concurrently(
        inputs.spark,
        lambda: _get_or_create_history_table(inputs, warehouse),
        lambda: warehouse["daily_stock"].replace(
            inventory_snapshot(items, snapshot_date)
        ),
        lambda: report_malformed_payloads(inputs, warehouse, *PAYLOAD_SCHEMAS),
    )
    stock_cover = compute_stock_cover(
        snapshot,
        aggregate_recent_sales(inputs["order_lines"], snapshot_date, settings),
        settings,
    )
    month_partitions = [
        (origin, snapshot_date.replace(day=1).isoformat())
        for origin in (GIVEN, BACKFILL, DAILY)
    ]
    stored_df = history_table.replace_where(
        _with_origin(DAILY, stock_cover),
        f"snapshot_date = {literal(snapshot_date)}",
        within=month_partitions,
    )
    return stored_df.drop("origin")


def read_stock_history(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Union the current input history with backfilled and daily readings. Daily snapshots override their whole date."""
    table = warehouse["stock_history"]
    if not table.exists():
        return inputs["stock_history"]
    partitions = table.partitions()
    backfilled, daily = (
        table.read(p for p in partitions if p[0] == origin)
        for origin in (BACKFILL, DAILY)
    )
    history = (
        inputs.or_empty("stock_history")
        .select(*HISTORY_COLUMNS)
        .unionByName(backfilled.drop("origin"))
    )
    history = history.join(
        broadcast_if_small(daily.select("snapshot_date").distinct()),
        "snapshot_date",
        "left_anti",
    )
    return history.unionByName(daily.drop("origin"))


def parsed(inputs: Inputs, source: str) -> DataFrame:
    """Parse the bodies of a payload table using its declared schema."""
    return parse_payloads(inputs[source], PAYLOAD_SCHEMAS[source])


def build_fetched_snapshot(inputs: Inputs, snapshot_date: date) -> DataFrame:
    """Build a per-SKU stock snapshot from the fetched payloads."""
    return inventory_snapshot(read_fetched_items(inputs), snapshot_date)


def read_fetched_items(inputs: Inputs) -> DataFrame:
    """Return the inventory items of the fetched products with their stock levels."""
    return aggregate_item_inventory(
        explode_product_variants(parsed(inputs, "product_payloads")),
        parsed(inputs, "level_payloads"),
    )


def count_items_and_check_levels(items: DataFrame) -> int:
    """Return the item count, logging a warning if none of the items has a stock level."""
    n_items, n_with_levels = items.selectExpr("count(*)", "count(available)").first()
    if n_items and not n_with_levels:
        log.warning(
            "no stock level came for any of the %d items; all stock rests on the unreliable old count",
            n_items,
        )
    return n_items


def report_malformed_payloads(
    inputs: Inputs, warehouse: Warehouse, *sources: str
) -> None:
    """Quarantine payloads that fail to parse and log their count."""
    malformed_dfs = (
        parsed(inputs, source)
        .filter("content IS NULL")
        .selectExpr(f"{literal(source)} AS source", "payload_id", "body")
        for source in sources
    )
    table = warehouse["unreadable_payloads"]
    n_malformed = table.replace(reduce(DataFrame.unionByName, malformed_dfs)).count()
    if n_malformed:
        log.warning("%d payloads are unreadable; see %s", n_malformed, table.path)


def run_backfill(
    inputs: Inputs, warehouse: Warehouse, csv_paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Append spreadsheet readings for dates missing from the stock history, and return the appended rows.

    Sheets listed in ``csv_paths``, such as ``juice_log``, are read from CSV instead of their input tables.
    All new dates are committed atomically, so a failure cannot leave a partially loaded date that a restart would skip.
    """
    sheets = {
        name: read_sheet(inputs.spark, path, name)
        for name, path in (csv_paths or {}).items()
    }
    sheet_rows = read_sheet_rows(inputs.replacing(**sheets))
    counts_df = sheet_rows.selectExpr(
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in REJECTION_RULES.items()
        )
    )
    rejection_counts, history_table = run_concurrently(
        inputs.spark,
        counts_df.first,
        lambda: _get_or_create_history_table(inputs, warehouse),
    )
    log.log(
        logging.WARNING if any(rejection_counts) else logging.INFO,
        "unusable sheet rows: %s",
        rejection_counts.asDict(),
    )

    missing_df = materialize(
        get_readings_for_missing_dates(
            sheet_rows, read_stock_history(inputs, warehouse)
        ),
        "backfill",
    )
    n_missing = missing_df.count()
    log.info("the sheets hold %d rows of dates that the history lacks", n_missing)
    return (
        history_table.append(_with_origin(BACKFILL, missing_df)).drop("origin")
        if n_missing
        else missing_df
    )


def read_sheet_rows(inputs: Inputs) -> DataFrame:
    """Parse all three legacy sheets into typed rows."""
    return parse_legacy_logs({name: inputs[f"{name}_log"] for name in LAYOUTS})


def _get_or_create_history_table(inputs: Inputs, warehouse: Warehouse) -> Table:
    """Return the stock history table, seeding it from the input history if it does not exist."""
    return warehouse["stock_history"].create_if_missing(
        _with_origin(GIVEN, inputs.or_empty("stock_history"))
    )


def _with_origin(origin: str, readings: DataFrame) -> DataFrame:
    return readings.selectExpr(*HISTORY_COLUMNS, f"{literal(origin)} AS origin")
