"""Test successive weekly runs against one output directory, and the resulting dashboard tables."""

from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cartoncast import Inputs, Warehouse
from cartoncast.forecasters.baselines import NAIVE
from cartoncast.jobs import stock, weekly
from cartoncast.jobs.replay import replay_schedule
from cartoncast.operators.orders import demand_lines
from cartoncast.plans.flow import FETCHED_AT, PRODUCTION
from cartoncast.plans.publishing.queries import (
    dashboard_publish_job,
    scheduled_operations_run,
)
from cartoncast.plans.statements import statement
from cartoncast.sources.schemas import RAW_TABLE_SCHEMAS
from tests.support import (
    SETTINGS,
    day,
    forecast,
    make_df,
    make_order_line,
    get_selected_queries,
    make_timestamp,
    collect_tuples,
)

BENCHMARK_ONLY = replace(SETTINGS, models=(NAIVE,), fallback_model=NAIVE)


@pytest.fixture(scope="module", autouse=True)
def start_queries(request, runs):
    runs.start(*get_selected_queries(request))


def make_shop_inputs(spark, **overrides) -> Inputs:
    """Build inputs for a synthetic shop with one in-scope SKU, which a legacy sheet marks out of stock on day 90."""
    default_rows = {name: [] for name in RAW_TABLE_SCHEMAS} | {
        "product_categories": [("A", "Foo", "Pods")],
        "forecast_scope": [("FOO_PODS",)],
        "juice_log": [(1, f"{day(90)}AM", "A", "Foo", "Mint", "0")],
        "product_payloads": [
            (1, '{"variants": [{"sku": "A", "inventory_quantity": 5}]}')
        ],
    }
    return Inputs(
        spark,
        **{
            name: make_df(spark, name, rows)
            for name, rows in (default_rows | overrides).items()
        },
    )


def test_incremental_run_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    order_lines = [
        make_order_line(order_date=day(n), net_qty=3)
        for n in range(126)
        if n != 90 and not 110 <= n < 117
    ]
    initial_forecasts = [forecast(forecast_run_date=day(n)) for n in (7, 9)]
    late_forecast = forecast(forecast_run_date=day(8), forecast_value=8.0)
    conflicting_forecast = forecast(forecast_run_date=day(9), forecast_value=1.0)
    initial_inputs = make_shop_inputs(
        spark, order_lines=order_lines, forecast_vintages=initial_forecasts
    )
    updated_inputs = initial_inputs.replacing(
        forecast_vintages=make_df(
            spark,
            "forecast_vintages",
            [*initial_forecasts, late_forecast, conflicting_forecast],
        ),
        stock_history=make_df(
            spark,
            "stock_history",
            [(day(n), "A", None, 0) for n in (90, *range(110, 117))],
        ),
    )

    def run_and_collect(inputs: Inputs, warehouse: Warehouse) -> dict[str, list]:
        weekly.run("production", inputs, warehouse, BENCHMARK_ONLY)
        table_names = (
            "daily_demand",
            "weekly_demand",
            "base_demand",
            "forecast_vintages",
            "rejected_forecasts",
        )
        return {name: collect_tuples(warehouse[name].read()) for name in table_names}

    reused_warehouse = Warehouse(spark, tmp_path / "kept")
    fresh_warehouse = Warehouse(spark, tmp_path / "fresh")
    stock.run_backfill(initial_inputs, reused_warehouse)
    run_and_collect(initial_inputs, reused_warehouse)
    assert collect_tuples(
        reused_warehouse["base_demand"].read(), "n_oos_days_total", "forecast_total_qty"
    ) == [(1, 157.5)]
    incremental_result = run_and_collect(updated_inputs, reused_warehouse)
    assert collect_tuples(
        reused_warehouse["base_demand"].read(), "n_oos_days_total", "forecast_total_qty"
    ) == [(8, 210.0)]
    external_df = (
        reused_warehouse["forecast_vintages"].read().filter("model_name = 'outside'")
    )
    assert collect_tuples(external_df, "forecast_run_date", "forecast_value") == [
        (day(7), 10.0),
        (day(8), 8.0),
    ]

    stock.run_backfill(updated_inputs, fresh_warehouse)
    commit_before_rerun = reused_warehouse["rejected_forecasts"].last_commit()
    assert (
        incremental_result
        == run_and_collect(updated_inputs, fresh_warehouse)
        == run_and_collect(updated_inputs, reused_warehouse)
    )
    assert reused_warehouse["rejected_forecasts"].last_commit() == commit_before_rerun


def test_input_winners_override_evaluated_winners_only_if_newer(spark, warehouse):
    order_lines = [make_order_line(order_date=day(n), net_qty=3) for n in range(126)]
    inputs = make_shop_inputs(spark, order_lines=order_lines)
    settings = replace(BENCHMARK_ONLY, run_date=day(126), holdout_weeks=10)
    evaluated_winners_df = weekly.run("evaluation", inputs, warehouse, settings)

    def with_winner_history(*days: int) -> Inputs:
        return inputs.replacing(
            winner_history=make_df(
                spark, "winner_history", [("A", day(n), 8, "m") for n in days]
            )
        )

    assert collect_tuples(
        weekly.read_latest_winners(with_winner_history(100, 126), warehouse),
        "selected_model",
    ) == [(NAIVE,)]
    assert collect_tuples(
        weekly.read_latest_winners(with_winner_history(100, 127), warehouse),
        "selected_model",
    ) == [("m",)]
    weekly.snapshot_winners(
        evaluated_winners_df,
        with_winner_history(100, 126, 127),
        warehouse,
        replace(settings, run_date=day(133)),
    )
    history_rows = collect_tuples(
        warehouse["winner_history"].read(), "evaluation_run_date", "selected_model"
    )
    assert history_rows == [
        (day(100), "m"),
        (day(126), NAIVE),
        (day(127), "m"),
        (day(133), NAIVE),
    ]


def test_interrupted_replay_resumes_without_repeating_label_upsert(
    spark, warehouse, monkeypatch
):
    order_lines = [
        make_order_line(
            order_date=day(n), net_qty=1, last_updated_at=make_timestamp(n, 12)
        )
        for n in range(42)
    ]
    # A late-arriving order lands in the last week. A second upsert would overwrite the label with its title.
    order_lines.append(
        make_order_line(
            order_date=day(20),
            net_qty=8,
            product_title="Old",
            last_updated_at=make_timestamp(41, 20),
        )
    )
    inputs = make_shop_inputs(spark, order_lines=order_lines)
    settings = replace(BENCHMARK_ONLY, run_date=day(42))
    original_publish = weekly.publish

    def fail_on_last_run(demand, winners, warehouse, run_settings):
        if run_settings.run_date == day(42):
            raise ConnectionError
        return original_publish(demand, winners, warehouse, run_settings)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(weekly, "publish", fail_on_last_run)
        replay_schedule(inputs, warehouse, settings, [day(35)], FETCHED_AT)
    published_df = replay_schedule(
        inputs, warehouse, settings, [day(35)], FETCHED_AT, release_superseded=True
    )
    columns = "run_date", "sku_description", "forecast_total_qty"
    assert collect_tuples(published_df, *columns) == [
        (day(35), "POD", 70.0),
        (day(42), "POD", 90.0),
    ]
    assert len(list(Path(warehouse["daily_demand"].path).glob("write-*"))) == 1
    assert warehouse["forecast_vintages"].read().count() == 20


def test_replay_processes_each_order_line_exactly_once(spark, warehouse, monkeypatch):
    order_lines = [
        make_order_line(order_date=day(n), last_updated_at=make_timestamp(n, 12))
        for n in range(42)
    ]
    # Old orders: one updated just as the first run starts, a late-arriving return, and one with no update timestamp.
    order_lines.append(
        make_order_line(
            order_date=day(20), net_qty=8, last_updated_at=make_timestamp(35, 13)
        )
    )
    order_lines.append(
        make_order_line(
            order_date=day(21), net_qty=-1, last_updated_at=make_timestamp(40, 9)
        )
    )
    order_lines.append(make_order_line(order_date=day(22), net_qty=4))
    # The label watermark is already past these two timestamps, so B is labeled only in the last run and C never is.
    order_lines += [
        make_order_line(
            sku=sku, order_date=day(2), net_qty=6, last_updated_at=make_timestamp(2, 9)
        )
        for sku in "BC"
    ]
    order_lines.append(
        make_order_line(
            sku="B",
            order_date=day(40),
            net_qty=2,
            last_updated_at=make_timestamp(40, 9),
        )
    )
    weekly.run(
        "sku_refresh",
        make_shop_inputs(spark, order_lines=order_lines[:5]),
        warehouse,
        BENCHMARK_ONLY,
    )
    processed_counts = []

    def demand_lines_spy(df):
        processed_counts.append(df.count())
        return demand_lines(df)

    monkeypatch.setattr("cartoncast.jobs.demand.demand_lines", demand_lines_spy)
    inputs = make_shop_inputs(
        spark,
        order_lines=order_lines,
        product_categories=[(sku, "Foo", "Pods") for sku in "ABC"],
    )
    published_df = replay_schedule(
        inputs,
        warehouse,
        replace(BENCHMARK_ONLY, run_date=day(42)),
        [day(35)],
        FETCHED_AT,
    )
    assert collect_tuples(published_df, "run_date", "sku") == [
        (day(35), "A"),
        (day(42), "A"),
        (day(42), "B"),
    ]
    sales = collect_tuples(
        warehouse["daily_demand"].read().filter("net_qty_raw != 0"),
        "sku",
        "sales_date",
        "net_qty_raw",
    )
    corrected_sales = [
        ("A", day(n), {20: 9, 22: 5}.get(n, 1)) for n in range(42) if n != 21
    ]
    assert sales == [*corrected_sales, ("B", day(2), 6), ("B", day(40), 2)]
    assert processed_counts == [38, 10]
