"""Tests that a scope change runs the steps shared by evaluation and production only once. Uses synthetic data."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from cartoncast import Inputs, Warehouse
from cartoncast.forecasters.baselines import NAIVE
from cartoncast.jobs import demand, forecasts, weekly
from cartoncast.sources.scratch import kept_on_disk
from tests.support import (
    SETTINGS,
    day,
    forecast,
    make_df,
    make_order_line,
    collect_tuples,
    week,
)

EVALUATION = replace(
    SETTINGS, run_date=day(126), holdout_weeks=10, models=(NAIVE,), fallback_model=NAIVE
)
PRODUCTION = replace(EVALUATION, run_date=day(127), holdout_weeks=0)


def make_vintage(run_day: int, train_end: int, value: float, **overrides) -> list[dict]:
    fields = {
        "forecast_run_date": day(run_day),
        "train_end_week": week(train_end),
        "forecast_value": value,
    }
    return [
        forecast(forecast_week_start=week(train_end + step), **fields, **overrides)
        for step in range(1, 11)
    ]


@pytest.fixture
def inputs(spark) -> Inputs:
    """Inputs with duplicate and incomplete rows. Demand triples in the holdout, as the external model predicts."""
    lines = [
        make_order_line(order_date=day(n), net_qty=1 if n < 56 else 3)
        for n in range(126)
    ]
    lines += [
        lines[0],
        make_order_line(sku=None),
        make_order_line(order_date=None),
        make_order_line(product_title=None),
    ]
    deliveries = (
        make_vintage(126, 7, 21.0) * 2
        + make_vintage(127, 17, 30.0)
        + make_vintage(128, 17, 40.0)
    )
    deliveries += make_vintage(127, 17, 1.0, sku=None) + make_vintage(
        127, 17, 2.0, model_name=NAIVE
    )
    deliveries += make_vintage(127, 17, 3.0, model_name="torn") + make_vintage(
        127, 17, 4.0, model_name="torn"
    )
    tables = {
        "order_lines": lines,
        "forecast_vintages": deliveries,
        "forecast_scope": [("unknown",)],
    }
    tables |= {"stock_history": [], "product_categories": []}
    return Inputs(
        spark, **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def test_combined_run_matches_separate_runs(spark, inputs, tmp_path, monkeypatch):
    combined = Warehouse(spark, tmp_path / "together")
    separate = Warehouse(spark, tmp_path / "apart")
    spies = {
        name: Mock(wraps=getattr(forecasts, name))
        for name in ("checksums", "training_histories")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(forecasts, name, spy)
    published_df = weekly.evaluate_then_publish(
        inputs, combined, EVALUATION, PRODUCTION.run_date
    )
    assert collect_tuples(published_df, "selected_model", "forecast_total_qty") == [
        ("outside", 300.0)
    ]
    assert [spy.call_count for spy in spies.values()] == [1, 1]

    weekly.run("evaluation", inputs, separate, EVALUATION)
    weekly.run("production", inputs, separate, PRODUCTION)
    for name in (
        "forecast_vintages",
        "rejected_forecasts",
        "vetted_deliveries",
        "scored_weeks",
        "base_demand",
    ):
        assert collect_tuples(combined[name].read()) == collect_tuples(
            separate[name].read()
        ), name


@pytest.mark.parametrize(("has_orders", "n_days"), [("true", 126), ("false", 0)])
def test_demand_tables_reuse_persisted_daily_rows(
    inputs, warehouse, monkeypatch, capsys, has_orders, n_days
):
    aggregate_weekly = demand.calendar_weeks

    def explain_and_aggregate(daily_df):
        aggregate_weekly(daily_df).explain()
        return aggregate_weekly(daily_df)

    monkeypatch.setattr(demand, "calendar_weeks", explain_and_aggregate)
    inputs = inputs.replacing(order_lines=inputs["order_lines"].filter(has_orders))
    tables = demand.build_demand_tables(inputs, warehouse, PRODUCTION)
    assert (warehouse["daily_demand"].read().count(), tables.weekly.count()) == (
        n_days,
        n_days // 7,
    )
    assert "StorageLevel(disk, 1 replicas)" in capsys.readouterr().out


def test_dataframe_is_unpersisted_after_failure(spark):
    with pytest.raises(ConnectionError), kept_on_disk(spark.range(7, 77)) as df:
        assert df.storageLevel.useDisk and not df.storageLevel.useMemory
        raise ConnectionError
    assert not df.storageLevel.useDisk
