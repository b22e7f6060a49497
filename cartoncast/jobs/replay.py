"""Replay past scheduled runs against a single warehouse using point-in-time inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from cartoncast.errors import SettingsError
from cartoncast.functions.literals import literal
from cartoncast.jobs import stock, weekly
from cartoncast.jobs.demand import PreviousRunSales
from cartoncast.jobs.labels import refresh_labels
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.warehouse import Warehouse


def replay_schedule(
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
    past_run_dates: Sequence[date],
    fetched_at: datetime,
    *,
    release_superseded: bool = False,
) -> DataFrame:
    """Run the production pipeline for each past date and then the run date; return each run's published output.

    Past runs use the inputs as of their start time; the final run uses all inputs. The backfill runs before the
    first run and the daily stock job before the last. Completed runs are skipped on restart.
    Within a call, each run after the first adds newly arrived order lines to the previous run's daily sales.
    With ``release_superseded``, each run cleans up superseded table versions written earlier in this call.
    """
    if settings.holdout_weeks or any(
        day >= settings.run_date for day in past_run_dates
    ):
        raise SettingsError(
            "a replay needs production settings, and dates before the run date"
        )
    replay_table = warehouse["replayed_demand"]
    run_dates = sorted({*past_run_dates, settings.run_date})
    previous_sales = None
    for run_date in run_dates:
        if str(run_date) <= (replay_table.last_commit().progress or ""):
            continue
        start = datetime.combine(
            run_date, time(settings.weekly_run_hour), ZoneInfo(settings.shop_time_zone)
        )
        run_inputs = (
            inputs if run_date == settings.run_date else inputs.as_known_at(start)
        )
        if run_date == run_dates[0]:
            stock.run_backfill(run_inputs, warehouse)
        if run_date == settings.run_date:
            stock.run_daily_stock(run_inputs, warehouse, fetched_at, settings)
        base_demand, previous_sales = _run_production_cycle(
            run_inputs,
            warehouse,
            replace(settings, run_date=run_date),
            start,
            previous_sales,
        )
        run_output = base_demand.selectExpr(f"{literal(run_date)} AS run_date", "*")
        replay_table.replace_partitions(run_output, progress=str(run_date))
        if release_superseded:
            warehouse.release_superseded()
    return replay_table.read((str(run_date),) for run_date in run_dates)


def _run_production_cycle(
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
    start: datetime,
    previous_sales: PreviousRunSales | None,
) -> tuple[DataFrame, PreviousRunSales]:
    """Run one production cycle, upserting the labels exactly once even if the run is resumed."""
    labels_table = warehouse["sku_labels"]
    run_timestamp = f"{start.astimezone(UTC):%F %T}"
    if (labels_table.last_commit().progress or "") < run_timestamp:
        refresh_labels(inputs, warehouse, progress=run_timestamp)
    demand = weekly.build_and_forecast(
        inputs, warehouse, settings, labels=labels_table.read(), earlier=previous_sales
    )
    base_demand = weekly.publish(
        demand, weekly.read_latest_winners(inputs, warehouse), warehouse, settings
    )
    return base_demand, PreviousRunSales(demand.sales, start)
