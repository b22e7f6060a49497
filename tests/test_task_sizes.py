"""Test that larger inputs increase the task count, not the task size, for daily rows. Order lines are synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartoncast import Inputs
from cartoncast.jobs.demand import build_demand_tables
from cartoncast.jobs.forecasts import ForecastIngestion
from cartoncast.operators import daily, weekly
from cartoncast.plans.directory import discover_queries
from tests.support import (
    SETTINGS,
    day,
    forecast,
    make_df,
    make_order_line,
    collect_tuples,
)

BYTES_PER_TASK = 64
ROWS_PER_TASK = 300


@pytest.fixture
def tasks_of(spark, tmp_path, monkeypatch, capsys):
    """Return a helper that gets a query's explicit SKU partition counts and the task count its input size requires."""
    monkeypatch.setattr(daily, "INPUT_BYTES_PER_TASK", BYTES_PER_TASK)
    input_dir = tmp_path / "raw tables"
    lines = [make_order_line(sku=str(n), order_date=day(n)) for n in range(300)]
    tables = {
        "order_lines": lines,
        "stock_history": [],
        "product_categories": [],
        "forecast_scope": [("unknown",)],
    }
    for name, rows in tables.items():
        (input_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                make_df(spark, name, rows).toArrow(),
                input_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    n_bytes = sum(
        file.stat().st_size for file in input_dir.glob("order_lines.parquet/*")
    )

    def get_task_counts(query_name: str) -> tuple[list[int], float]:
        discover_queries()[query_name](spark, str(input_dir)).explain()
        counts = re.findall(
            r"hashpartitioning\(sku#\d+, (\d+)\), REPARTITION_BY_NUM",
            capsys.readouterr().out,
        )
        return list(map(int, counts)), n_bytes / BYTES_PER_TASK

    return get_task_counts


def test_demand_table_checks_partitions_scale_with_input_size(tasks_of):
    partition_counts, required_tasks = tasks_of("demand_table_checks")
    assert partition_counts and min(partition_counts) >= required_tasks


def test_negative_demand_rows_partitions_scale_with_input_size(tasks_of):
    partition_counts, required_tasks = tasks_of("negative_demand_rows")
    assert partition_counts and min(partition_counts) >= required_tasks


def test_imputation_backtest_partitions_scale_with_input_size(tasks_of):
    partition_counts, required_tasks = tasks_of("imputation_backtest")
    assert partition_counts and min(partition_counts) >= required_tasks


def test_stockout_episodes_partitions_scale_with_input_size(tasks_of):
    partition_counts, required_tasks = tasks_of("stockout_episodes")
    assert partition_counts and min(partition_counts) >= required_tasks


@pytest.fixture
def file_sizes(monkeypatch):
    """Return a helper that gets a table's per-file row counts and asserts each file is sorted by the table key."""
    monkeypatch.setattr("cartoncast.sources.tables.ROWS_PER_TASK", ROWS_PER_TASK)

    def get_file_row_counts(table) -> list[int]:
        files = [
            pq.ParquetFile(file).read(list(table.spec.key))
            for file in Path(table.path).rglob("*.parquet")
        ]
        assert all(
            file.equals(file.sort_by([(name, "ascending") for name in table.spec.key]))
            for file in files
        )
        return sorted(file.num_rows for file in files)

    return get_file_row_counts


def test_large_demand_month_is_split_into_small_sorted_files(
    spark, warehouse, file_sizes
):
    lines = [
        make_order_line(sku=str(n), order_date=day(offset))
        for n in range(300)
        for offset in (0, 27)
    ]
    tables = {
        "order_lines": lines,
        "stock_history": [],
        "product_categories": [],
        "forecast_scope": [("unknown",)],
    }
    inputs = Inputs(
        spark, **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )
    build_demand_tables(inputs, warehouse, SETTINGS)
    for name, n_rows in (("daily_demand", 300 * 28), ("weekly_demand", 300 * 4)):
        row_counts = file_sizes(warehouse[name])
        assert sum(row_counts) == n_rows and max(row_counts) < 2 * ROWS_PER_TASK


def test_only_large_vintages_are_split(spark, warehouse, file_sizes):
    forecasts = [
        forecast(sku=str(n), model_name="small" if n < 20 else "large")
        for n in range(1020)
    ]
    ForecastIngestion(
        make_df(spark, "forecast_vintages", forecasts), warehouse, day(8)
    ).store()
    small_count, *large_counts = file_sizes(warehouse["forecast_vintages"])
    assert small_count == 20 and len(large_counts) == 4 and sum(large_counts) == 1000


@pytest.mark.parametrize(
    "counts", [[], [(day(0), 0)], [(day(0), None)], [(day(0), 2_000_000), (None, 1)]]
)
def test_replace_preserves_duplicates_and_nulls_with_incorrect_size_estimates(
    spark, warehouse, counts
):
    rows = [("A", day(0)), ("A", day(0)), (None, day(0)), ("B", day(40)), ("C", None)]
    df = make_df(spark, "sku string, sales_date date", rows)
    stored_df = warehouse["daily_demand"].replace(
        df, sizes=make_df(spark, "sales_date date, n_rows bigint", counts)
    )
    assert collect_tuples(stored_df) == collect_tuples(df)


def test_calendar_row_counts_include_partial_weeks_in_daily_counts_only(spark):
    weeks_df = make_df(
        spark,
        "first_day date, n_days bigint",
        [(day(5), 2), (day(7), 7), (day(7), 7), (day(13), 1)],
    )
    daily_counts_df, weekly_counts_df = weekly.compute_calendar_row_counts(weeks_df)
    expected = [
        (day(5), 1),
        (day(6), 1),
        *((day(n), 2) for n in range(7, 13)),
        (day(13), 3),
    ]
    assert (
        collect_tuples(daily_counts_df.groupBy("sales_date").sum("n_rows")) == expected
    )
    assert collect_tuples(weekly_counts_df) == [(day(7), 2)]
