"""Tests that streaming output matches batch output despite out-of-order data and failures around commits."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartoncast import Inputs, Warehouse, cli
from cartoncast.plans.flow import PRODUCTION
from cartoncast.streaming import buffer
from cartoncast.streaming.catalog import LIVE_TABLES
from cartoncast.streaming.live import LiveTable, StreamContext, read_file_stream
from cartoncast.streaming.vintages import read_latest_accepted_vintages
from tests.support import (
    assert_same_table,
    day,
    forecast,
    make_df,
    make_order_line,
    collect_tuples,
    week,
)

STATEMENTS = {
    "live_sku_labels": "stream_sku_labels",
    "live_daily_sales": "stream_daily_sales",
    "live_stock_cover": "stream_stock_cover",
    "live_forecast_tracking": "stream_forecast_tracking",
    "live_stockout_state": "stream_stockout_state",
    "live_deliveries": "stream_latest_vintages",
}


def make_live_table(name: str, inputs: Inputs, folder: Path) -> LiveTable:
    source, build_table = LIVE_TABLES[name]
    (folder / "arrivals").mkdir(exist_ok=True)
    stream_df = read_file_stream(
        inputs.spark, str(folder / "arrivals"), source, files_per_batch=1
    )
    return build_table(
        stream_df,
        StreamContext(inputs, Warehouse(inputs.spark, folder / "tables"), PRODUCTION),
    )


def run_with_stops(name: str, rows: pa.Table, inputs: Inputs, folder: Path) -> pa.Table:
    """Stream randomly ordered rows as three files, failing once just before a batch commit and once just after."""
    live = make_live_table(name, inputs, folder)
    for part, indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(rows)), 3)
    ):
        pq.write_table(rows.take(indices), folder / "arrivals" / f"{part}.parquet")

    def fail_before_commit(changes, progress):
        raise ConnectionError("stopped")

    def fail_after_second_commit(changes, progress):
        live.merge(changes, progress)
        if live.table.last_commit().progress == "1":
            raise ConnectionError("stopped")

    for merge in (fail_before_commit, fail_after_second_commit):
        with pytest.raises(StreamingQueryException, match="stopped"):
            replace(live, merge=merge).catch_up()
    table = live.catch_up()
    assert table.last_commit().progress == "2"
    return (
        read_latest_accepted_vintages(table)
        if name == "live_deliveries"
        else table.read()
    ).toArrow()


@pytest.fixture(scope="module")
def interrupted(spark, data_dir, sql, runs, tmp_path_factory):
    inputs = Inputs(spark, data_dir)
    return {
        name: runs.pool.submit(
            run_with_stops, name, sql[source], inputs, tmp_path_factory.mktemp(name)
        )
        for name, (source, _) in LIVE_TABLES.items()
    }


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_interrupted_stream_processes_rows_exactly_once(name, interrupted, sql):
    assert_same_table(interrupted[name].result(), sql[STATEMENTS[name]])


def test_latest_vintage_handles_late_and_conflicting_deliveries(spark, tmp_path):
    live = make_live_table("live_deliveries", Inputs(spark), tmp_path)

    def ingest_and_get_run_dates(**overrides):
        file = tmp_path / "arrivals" / f"{live.table.last_commit().number}.parquet"
        pq.write_table(
            make_df(spark, "forecast_vintages", [forecast(**overrides)]).toArrow(), file
        )
        return collect_tuples(
            read_latest_accepted_vintages(live.catch_up()), "forecast_run_date"
        )

    assert ingest_and_get_run_dates(forecast_run_date=day(8)) == [(day(8),)]
    assert ingest_and_get_run_dates(forecast_run_date=day(7)) == [(day(8),)]
    assert ingest_and_get_run_dates(forecast_run_date=day(8), forecast_value=1.0) == [
        (day(7),)
    ]
    assert (
        collect_tuples(
            live.table.read([("rejected", "outside", str(day(8)))]), "verdict"
        )
        == [("conflict",)] * 2
    )


def test_label_stream_plan_has_no_sort(spark, tmp_path, capsys):
    live = make_live_table(
        "live_sku_labels",
        Inputs(spark, product_categories=make_df(spark, "product_categories", [])),
        tmp_path,
    )
    pq.write_table(
        make_df(spark, "order_lines", [make_order_line()]).toArrow(),
        tmp_path / "arrivals" / "0.parquet",
    )
    query = live.start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Sort" not in plan


def test_label_stream_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    live = make_live_table(
        "live_sku_labels",
        Inputs(spark, product_categories=make_df(spark, "product_categories", [])),
        tmp_path,
    )

    def write_order_line(title, day_offset):
        lines_df = make_df(
            spark,
            "order_lines",
            [make_order_line(order_date=day(day_offset), product_title=title)],
        )
        pq.write_table(
            lines_df.toArrow(), tmp_path / "arrivals" / f"{day_offset}.parquet"
        )

    assert live.catch_up().read().isEmpty()
    write_order_line("NEW", 8)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live.table, "upsert", None)
        live.catch_up()
    assert collect_tuples(live.catch_up().read(), "sku_description") == [("NEW",)]
    write_order_line("OLD", 1)
    assert collect_tuples(live.catch_up().read(), "sku_description") == [("NEW",)]


def test_tracking_stream_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    inputs = Inputs(
        spark, forecast_vintages=make_df(spark, "forecast_vintages", [forecast()])
    )
    live = make_live_table("live_forecast_tracking", inputs, tmp_path)

    def write_order_line(net_qty):
        lines_df = make_df(
            spark, "order_lines", [make_order_line(order_date=day(8), net_qty=net_qty)]
        )
        pq.write_table(lines_df.toArrow(), tmp_path / "arrivals" / f"{net_qty}.parquet")

    write_order_line(16)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live.table, "upsert", None)
        live.catch_up()
    assert collect_tuples(live.catch_up().read(), "sold_qty", "above_band") == [
        (16, True)
    ]
    write_order_line(-1)
    assert collect_tuples(live.catch_up().read(), "sold_qty", "above_band") == [
        (15, False)
    ]


def test_restart_joins_updated_forecasts_to_existing_sales(spark, tmp_path):
    def make_tracking_table(*forecasts):
        inputs = Inputs(
            spark, forecast_vintages=make_df(spark, "forecast_vintages", forecasts)
        )
        return make_live_table("live_forecast_tracking", inputs, tmp_path)

    march = forecast(forecast_week_start=week(9))
    withdrawn = forecast(forecast_week_start=week(5))
    live = make_tracking_table(forecast(), withdrawn, march)
    lines_df = make_df(
        spark,
        "order_lines",
        [make_order_line(order_date=week(n), net_qty=16) for n in (1, 5, 9)],
    )
    pq.write_table(lines_df.toArrow(), tmp_path / "arrivals" / "0.parquet")
    march_files = live.catch_up().read([("2025-03-01",)]).inputFiles()

    revised = forecast(forecast_run_date=day(8), upper_bound=50.0)
    table = make_tracking_table(
        forecast(), march, revised, forecast(model_name="new")
    ).catch_up()
    assert collect_tuples(table.read(), "model_name", "week_start", "above_band") == [
        ("new", week(1), True),
        ("outside", week(1), False),
        ("outside", week(9), True),
    ]
    assert table.read([("2025-03-01",)]).inputFiles() == march_files


def test_compaction_skips_unchanged_month_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(buffer, "BATCHES_PER_FOLD", 2)
    table = buffer.BufferedTable(
        warehouse, warehouse["live_daily_sales"], additive=True
    )
    january = [("2025-01-01",)]
    sales_df = make_df(
        spark,
        "sku string, sales_date date, net_qty bigint",
        [("A", day(0), 2), ("A", day(40), -1)],
    )
    table.upsert(sales_df, progress="0")
    january_files = table.read(january).inputFiles()
    compaction_counts = []
    for batch_id in range(1, 6):
        table.upsert(sales_df.filter("net_qty < 0"), progress=str(batch_id))
        assert collect_tuples(table.read()) == [
            ("A", day(0), 2),
            ("A", day(40), -1 - batch_id),
        ]
        compaction_counts.append(table.folded.last_commit().number - 1)
    assert compaction_counts == [0, 1, 1, 2, 2] and table.pending.partitions() == [
        ("5", "2025-02-01")
    ]
    assert table.read(january).inputFiles() == january_files
    assert (
        "Exchange"
        not in table.read(january)._jdf.queryExecution().executedPlan().toString()
    )


def test_buffered_upsert_keeps_latest_row_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(buffer, "BATCHES_PER_FOLD", 3)
    table = buffer.BufferedTable(warehouse, warehouse["live_sku_labels"])
    expected = {}
    for batch_id, skus in enumerate(["AB", "BC", "B", "D", "A"]):
        rows = dict.fromkeys(skus, None if batch_id == 2 else str(batch_id))
        expected |= rows
        table.upsert(
            make_df(spark, "sku string, sku_description string", rows.items()),
            progress=str(batch_id),
        )
        assert collect_tuples(table.read()) == sorted(expected.items())


def test_release_flag_deletes_files_superseded_by_compaction(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(buffer, "BATCHES_PER_FOLD", 1)
    (tmp_path / "stock_history.parquet").mkdir()
    for n in range(3):
        reading_df = make_df(spark, "stock_history", [(day(n), "A", None, 0)])
        pq.write_table(
            reading_df.toArrow(), tmp_path / "stock_history.parquet" / f"{n}.parquet"
        )
    path_args = ["--data", str(tmp_path), "--output", warehouse.root]
    cli.main(
        [
            "stream",
            "live_stockout_state",
            *path_args,
            "--files-per-batch",
            "1",
            "--release",
        ]
    )
    table = warehouse["live_stockout_state"]
    assert collect_tuples(table.read()) == [("A", day(2), 0, 3, day(0))]
    assert table.last_commit().number == 3 and not warehouse.unused_folders()


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    live = make_live_table("live_deliveries", Inputs(spark), tmp_path)
    deliveries_df = make_df(spark, "forecast_vintages", [forecast()])
    live.merge(deliveries_df.selectExpr("*", "1L AS n_copies"), "7")
    pq.write_table(deliveries_df.toArrow(), tmp_path / "arrivals" / "0.parquet")
    with pytest.raises(StreamingQueryException, match="is at batch 7"):
        live.catch_up()


def test_stock_cover_lists_every_sku_before_any_order_arrives(
    spark, data_dir, sql, tmp_path
):
    cover_df = (
        make_live_table("live_stock_cover", Inputs(spark, data_dir), tmp_path)
        .catch_up()
        .read()
    )
    assert (
        collect_tuples(cover_df, "avg_daily_sales_14d", "stock_in_days")
        == [(0.0, None)] * sql["inventory_snapshot"].num_rows
    )
