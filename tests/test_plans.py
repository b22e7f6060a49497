"""Test the physical plan properties needed to scale to large tables."""

import re
from dataclasses import replace

import pytest

from cartoncast import Inputs, Warehouse
from cartoncast.forecasters.baselines import NAIVE
from cartoncast.jobs import weekly
from cartoncast.operators import winners
from cartoncast.operators.joins import broadcast_if_small
from cartoncast.operators.orders import daily_sales, demand_lines
from cartoncast.operators.scope import (
    ScopeFilter,
    build_scope_keys,
    stage_product_categories,
)
from cartoncast.operators.stock import aggregate_recent_sales
from cartoncast.operators.vintages import cap_forecasts, build_capped_forecast_query
from cartoncast.plans.evaluation.queries import baseline_sweep_winners
from cartoncast.plans.flow import EVALUATION, PRODUCTION, DemandPipeline
from cartoncast.plans.publishing.queries import forecast_display
from tests.support import assert_same_table, forecast, make_df, collect_tuples


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins and AQE disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_order_line_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "order_lines" in line
    ]


def test_weekly_demand_scans_orders_once_with_no_shuffle_after_densification(
    large, data_dir, plan_of
):
    plan = plan_of(DemandPipeline(large, data_dir, PRODUCTION).weekly)
    (scan,) = find_order_line_scans(plan)
    assert "IsNull(cancel_at)" in scan and "unit_price" not in scan
    assert "Exchange" not in plan[: plan.index("Generate explode(sequence")]


def test_joining_weekly_demand_does_not_rescan_orders(large, data_dir, plan_of):
    pipeline = DemandPipeline(large, data_dir, PRODUCTION)
    assert (
        len(
            find_order_line_scans(
                plan_of(pipeline.weekly.join(pipeline.inputs["winner_history"], "sku"))
            )
        )
        == 1
    )


def test_order_lines_are_partially_aggregated_before_first_shuffle(
    large, data_dir, plan_of
):
    pipeline = DemandPipeline(large, data_dir, PRODUCTION)
    for plan in (plan_of(pipeline.daily), plan_of(pipeline.labels)):
        above_scan = plan[: plan.index(find_order_line_scans(plan)[0])]
        first_stage = above_scan[above_scan.rindex("Exchange") :]
        assert (
            re.search(r"HashAggregate.*partial_", first_stage)
            and "Sort" not in first_stage
        )


def test_sales_date_filter_is_pushed_down_to_scan(large, data_dir, plan_of):
    sales_df = aggregate_recent_sales(
        Inputs(large, data_dir)["order_lines"], PRODUCTION.run_date, PRODUCTION
    )
    (scan,) = find_order_line_scans(plan_of(sales_df))
    assert (
        "GreaterThanOrEqual(order_date,2026-02-18)" in scan
        and "LessThan(order_date,2026-03-04)" in scan
    )


@pytest.mark.parametrize("build", [forecast_display, baseline_sweep_winners])
def test_plan_has_no_unbounded_broadcasts_cross_joins_or_python_udfs(
    build, large, data_dir, plan_of
):
    plan = plan_of(build(large, data_dir))
    assert not re.search("NestedLoop|Cartesian|Python", plan)
    assert all(
        "LocalTableScan" in source
        for source in re.findall(r"- BroadcastExchange.*\n(.*)", plan)
    )


def test_baseline_sweep_avoids_forecast_shuffle_and_scales_partitions_with_size(
    large, data_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(winners, "select_winners", winners.best_models)
    monkeypatch.setattr(
        "cartoncast.plans.evaluation.queries.WEEKLY_BYTES_PER_TASK", 256
    )
    plan = plan_of(baseline_sweep_winners(large, data_dir))
    assert (
        "Exchange" not in plan[: plan.rindex("Generate")]
        and "SortMergeJoin" not in plan
    )
    (n_partitions,) = set(
        re.findall(r"Exchange hashpartitioning\(sku#\d+, (\d+)\)", plan)
    )
    assert int(n_partitions) > large.sparkContext.defaultParallelism


def test_capping_avoids_sort_and_preserves_duplicate_and_unmatched_rows(large, plan_of):
    forecasts_df = make_df(
        large,
        "forecast_vintages",
        [forecast(sku=sku) for sku in ("A", "A", "B", "C", None)],
    )
    weekly_df = make_df(
        large,
        "sku string, winsor_ref_p75 double",
        [("A", 2.0), ("A", 2.0), ("B", None), (None, 1.0)],
    )
    view_df = large.sql(
        build_capped_forecast_query("{forecasts}", "{weeks}", PRODUCTION),
        forecasts=forecasts_df,
        weeks=weekly_df,
    )
    for capped_df in (cap_forecasts(forecasts_df, weekly_df, PRODUCTION), view_df):
        assert not re.search("Sort|Broadcast", plan_of(capped_df))
        assert collect_tuples(capped_df, "sku", "forecast_value") == [
            (None, 10),
            ("A", 6),
            ("A", 6),
            ("B", 10),
            ("C", 10),
        ]


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(large, plan_of, max_rows, is_broadcast):
    joined_df = large.range(100).join(
        broadcast_if_small(large.range(10), max_rows), "id"
    )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == 10


@pytest.mark.parametrize("extra_scope", [(), ("unknown",)])
def test_scope_filter_runs_before_first_shuffle_when_broadcastable(
    large, data_dir, plan_of, extra_scope
):
    inputs = Inputs(large, data_dir)
    categories_df = stage_product_categories(inputs["product_categories"])
    scope_keys = build_scope_keys(
        inputs["forecast_scope"], replace(PRODUCTION, extra_scope=extra_scope)
    )
    lines_df = demand_lines(inputs["order_lines"])
    broadcast_join_df, shuffle_join_df = (
        ScopeFilter(categories_df, scope_keys, max_skus).summed(daily_sales, lines_df)
        for max_skus in (10**6, 1)
    )
    plan = plan_of(broadcast_join_df)
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert "Broadcast" not in plan_of(shuffle_join_df)
    assert_same_table(broadcast_join_df.toArrow(), shuffle_join_df.toArrow())


def test_warehouse_jobs_scan_daily_demand_once_and_prune_unscored_months(
    large, data_dir, tmp_path
):
    def find_table_scans(table: str) -> list[str]:
        """Return all scans of a warehouse table in this application, as recorded in Spark's SQL status store."""
        large.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = large._jsparkSession.sharedState().statusStore().executionsList()
        plans = (
            executions.apply(n).physicalPlanDescription()
            for n in range(executions.size())
        )
        return [
            scan
            for plan in plans
            for scan in re.findall(f"Location: .*{tmp_path}/{table}/.*\\n.*", plan)
        ]

    inputs = Inputs(large, data_dir)
    warehouse = Warehouse(large, tmp_path)
    settings = replace(EVALUATION, models=(NAIVE,))
    demand = weekly.build_and_forecast(inputs, warehouse, settings)
    assert (
        warehouse.violations("daily_demand").exists()
        and len(find_table_scans("daily_demand")) == 1
    )

    weekly.evaluate(demand, inputs, warehouse, settings)
    (scan,) = (
        scan
        for scan in find_table_scans("weekly_demand")
        if "GreaterThanOrEqual(week_start," in scan
    )
    assert scan.count("month=") < len(warehouse["weekly_demand"].partitions()) / 2
