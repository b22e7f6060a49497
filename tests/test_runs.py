"""End-to-end tests for the weekly job and the holdout sweep.

With the fitted models' stored forecasts as input, the reference SQL reproduces the rest of a run exactly.
"""

from dataclasses import replace

import pyarrow as pa
import pytest

from cartoncast import Inputs, Warehouse, cli
from cartoncast.errors import DataCheckError
from cartoncast.forecasters.baselines import NAIVE
from cartoncast.jobs import demand, weekly
from cartoncast.jobs.forecasts import ForecastIngestion, current_vintages
from cartoncast.jobs.sweep import SWEEP_MODELS, run_sweep
from cartoncast.plans.evaluation.queries import holdout_sweep_job, weekly_evaluation_run
from cartoncast.plans.flow import EVALUATION, PRODUCTION
from cartoncast.plans.publishing.queries import scope_change_run, weekly_production_run
from cartoncast.plans.studies.queries import winner_payoff
from cartoncast.sources.warehouse import TABLES
from tests.support import (
    SETTINGS,
    SqlTables,
    assert_same_table,
    day,
    forecast,
    make_df,
    make_order_line,
    get_selected_queries,
    collect_tuples,
)


@pytest.fixture(scope="module", autouse=True)
def start_queries(request, runs):
    runs.start(*get_selected_queries(request))


def sql_with_fitted_models(data_dir, sql, warehouse: Warehouse) -> SqlTables:
    fitted = (
        warehouse["forecast_vintages"]
        .read()
        .where("model_name IN ('kalman_llt', 'arima_plus')")
        .toArrow()
    )
    assert set(fitted["model_name"].to_pylist()) == {"kalman_llt", "arima_plus"}
    return SqlTables(
        data_dir, forecast_vintages=pa.concat_tables([sql["forecast_vintages"], fitted])
    )


def list_stored_tables(warehouse: Warehouse) -> set[str]:
    return {name for name in TABLES if warehouse[name].exists()}


@pytest.mark.parametrize("query", [scope_change_run])
def test_scope_change_persists_winners_and_both_vintages(query, runs):
    assert runs[query].num_rows
    warehouse = runs.warehouse(query)
    assert warehouse["model_winners"].last_commit().number == 1
    run_dates = [
        run_date
        for model, run_date in warehouse["forecast_vintages"].partitions()
        if model == NAIVE
    ]
    assert {str(EVALUATION.run_date), str(PRODUCTION.run_date)} <= set(run_dates)


@pytest.mark.parametrize("query", [holdout_sweep_job])
def test_sweep_winners_match_or_beat_naive_baseline_on_same_weeks(query, runs, sql):
    shared_columns = [
        "holdout_weeks",
        "sku",
        "total_actual",
        "n_weeks_scored",
        "sales_category",
    ]
    shared_columns += ["naive_extreme_weeks", "naive_total_err"]
    assert_same_table(
        runs[query].select(shared_columns),
        sql["baseline_sweep_winners"].select(shared_columns),
    )
    assert set(runs[query]["selected_model"].to_pylist()) == set(SWEEP_MODELS)
    for row in runs[query].to_pandas().itertuples():
        winner = (row.winner_extreme_weeks, row.winner_total_err)
        naive = (row.naive_extreme_weeks, row.naive_total_err)
        assert (
            winner == pytest.approx(naive, abs=1e-9)
            if row.selected_model == NAIVE
            else winner < naive
        )
    demand_tables = {"sku_labels", "daily_demand", "weekly_demand"}
    assert list_stored_tables(runs.warehouse(query)) == demand_tables | {
        "sweep_metrics",
        "sweep_winners",
    }


@pytest.mark.parametrize("query", [holdout_sweep_job])
def test_single_holdout_sweep_matches_same_holdout_in_full_sweep(
    query, runs, spark, data_dir, warehouse
):
    run_date = runs[query]["sweep_run_date"][0].as_py()
    run_sweep(
        Inputs(spark, data_dir),
        warehouse,
        replace(PRODUCTION, run_date=run_date, models=SWEEP_MODELS),
        [11],
    )
    for name in ("sweep_metrics", "sweep_winners"):
        expected_df = runs.warehouse(query)[name].read().where("holdout_weeks = 11")
        assert_same_table(warehouse[name].read().toArrow(), expected_df.toArrow())


def test_cli_rerun_after_failure_matches_uninterrupted_run(
    runs, data_dir, warehouse, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    command = [
        "production",
        "--data",
        data_dir,
        "--output",
        warehouse.root,
        "--run-date",
        str(PRODUCTION.run_date),
    ]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(weekly, "merge_listings", raise_connection_error)
        cli.main(command)
    assert not warehouse["base_demand"].exists()
    cli.main([*command, "--store-display", "true"])

    assert runs[weekly_production_run].num_rows
    reference_warehouse = runs.warehouse(weekly_production_run)
    assert list_stored_tables(warehouse) == list_stored_tables(reference_warehouse) | {
        "forecast_display"
    }
    display_df = weekly.load_forecast_display(reference_warehouse, PRODUCTION)
    assert_same_table(
        warehouse["forecast_display"].read().toArrow(), display_df.toArrow()
    )
    for name in list_stored_tables(reference_warehouse):
        assert_same_table(
            warehouse[name].read().toArrow(), reference_warehouse[name].read().toArrow()
        )


def test_failed_data_check_aborts_run_before_forecasting(
    spark, data_dir, warehouse, monkeypatch
):
    original = demand.daily_demand
    monkeypatch.setattr(
        demand,
        "daily_demand",
        lambda *args: original(*args).where("dayofmonth(sales_date) != 13"),
    )
    with pytest.raises(DataCheckError, match="no_gaps"):
        weekly.run("production", Inputs(spark, data_dir), warehouse, PRODUCTION)
    assert list_stored_tables(warehouse) == {"sku_labels"}


@pytest.mark.parametrize(
    ("mode", "holdout_weeks"), [("production", 10), ("evaluation", 0)]
)
def test_rejects_invalid_holdout_for_mode(spark, warehouse, mode, holdout_weeks):
    with pytest.raises(ValueError, match="holdout"):
        weekly.run(
            mode,
            Inputs(spark),
            warehouse,
            replace(SETTINGS, holdout_weeks=holdout_weeks),
        )


def test_winner_snapshot_overwrites_all_rows_for_run_date(spark, warehouse):
    inputs = Inputs(
        spark,
        winner_history=make_df(spark, "winner_history", [("old", day(0), 8, "m")]),
    )
    history = warehouse["winner_history"]
    old_row = ("old", day(0), None)

    def save_winners(*skus):
        winners_df = make_df(
            spark,
            "sku string, selected_model string, total_actual double",
            [(s, "m", 1.0) for s in skus],
        )
        weekly.snapshot_winners(winners_df, inputs, warehouse, SETTINGS)
        return collect_tuples(
            history.read(), "sku", "evaluation_run_date", "total_actual"
        )

    save_winners("A", "B")
    assert save_winners("B") == [("B", SETTINGS.run_date, 1.0), old_row]
    assert save_winners() == [old_row]


def test_conflicting_vintage_falls_back_to_previous_vintage(spark, warehouse):
    def ingest_and_get_run_dates(deliveries):
        ForecastIngestion(
            make_df(spark, "forecast_vintages", deliveries), warehouse, day(8)
        ).store()
        return collect_tuples(
            current_vintages(warehouse, SETTINGS), "forecast_run_date"
        )

    deliveries = [forecast(forecast_run_date=day(n)) for n in (7, 8, 9)]
    assert ingest_and_get_run_dates(deliveries) == [(day(8),)]
    assert ingest_and_get_run_dates(
        [*deliveries, forecast(forecast_run_date=day(8), forecast_value=1.0)]
    ) == [(day(7),)]


def test_current_vintages_exclude_retired_models(spark, warehouse):
    ForecastIngestion(
        make_df(spark, "forecast_vintages", [forecast(), forecast(model_name="O/d")]),
        warehouse,
        day(8),
    ).store()
    current_df = current_vintages(warehouse, replace(SETTINGS, retired_models=("O/d",)))
    assert collect_tuples(current_df, "model_name") == [("outside",)]


def test_new_installation_runs_without_external_stock_history_or_forecasts(
    spark, warehouse
):
    reading_df = make_df(spark, "stock_history", [(day(95), "A", None, 0)])
    warehouse["stock_history"].replace(reading_df.selectExpr("*", "'daily' AS origin"))
    lines = [
        make_order_line(order_date=day(n), net_qty=2) for n in range(98) if n != 95
    ]
    inputs = Inputs(
        spark,
        order_lines=make_df(spark, "order_lines", lines),
        product_categories=make_df(spark, "product_categories", [("A", "Foo", "Pods")]),
        forecast_scope=make_df(spark, "forecast_scope", [("FOO_PODS",)]),
    )
    base_demand_df = weekly.run(
        "production", inputs, warehouse, replace(SETTINGS, fallback_model="kalman_llt")
    )
    columns = (
        "sku",
        "selected_model",
        "forecast_total_qty",
        "n_oos_days_total",
        "n_models_comparable",
    )
    assert collect_tuples(base_demand_df, *columns) == [
        ("A", "kalman_llt", 140.0, 1, 3)
    ]
