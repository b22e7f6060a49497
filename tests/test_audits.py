"""Tests for the audits and smaller reports on raw tables, using hand-calculated expected rows."""

from dataclasses import replace
from datetime import date

import pytest

from cartoncast.operators import audits, checks, scope, stock, vintages
from tests.support import (
    SETTINGS,
    approx_rows,
    day,
    forecast,
    make_df,
    make_order_line,
    make_timestamp,
    collect_tuples,
    week,
)


def catalog(spark, *scope_keys: str) -> tuple:
    categories = make_df(
        spark,
        "product_categories",
        [("A", "Foo", "Pods"), ("B", "foo", "pods"), ("C", "Bar", "Kits")],
    )
    keys = scope.build_scope_keys(
        make_df(spark, "forecast_scope", [(key,) for key in scope_keys]), SETTINGS
    )
    return scope.stage_product_categories(categories), keys


def test_negative_demand_ignores_zero_rounding_error_and_imputed_days(spark):
    values = [
        ("zero", 0, 0.0),
        ("dust", 0, -4e-10),
        ("small", 0, -6e-10),
        ("lifted", -3, 1.0),
        ("null", None, None),
    ]
    columns = "net_qty_raw bigint, net_qty_unconstrained double"
    daily = make_df(
        spark,
        f"sales_date date, sku string, {columns}",
        [(day(1), *row) for row in values],
    )
    weekly = make_df(
        spark, f"week_start date, sku string, {columns}", [(week(0), "small", -2, -2.0)]
    )
    assert collect_tuples(audits.negative_demand_rows(daily, weekly)) == [
        ("day", "small", day(1), 0, -6e-10),
        ("week", "small", week(0), -2, -2.0),
    ]


def test_stock_gaps_are_not_masked_by_duplicate_or_backfilled_rows(spark):
    feed_days = {
        "gaps": [0, 0, 0, 2, 6],
        "whole": [3, 4],
        "single": [9],
        "two equal": [0, 2, 4],
    }
    rows = [
        (day(n), sku, None, 1, 0.0) for sku, days in feed_days.items() for n in days
    ] + [(day(4), "gaps", None, 0, None)]
    assert collect_tuples(
        audits.find_stock_history_gaps(make_df(spark, "stock_history", rows))
    ) == [
        ("gaps", day(0), day(6), 7, 3, 3),
        ("two equal", day(0), day(4), 5, 3, 1),
    ]


def test_finds_duplicate_and_low_stock_days(spark):
    snapshots = [
        ("90939-1", 0, None),
        ("91386-1", 1, 0.5),
        ("", -2, 3.0),
        ("", -2, 3.0),
        ("", 0, 1.0),
        ("once", 1, 0.0),
    ]
    history = make_df(
        spark,
        "stock_history",
        [(day(0), sku, None, qty, None, cover) for sku, qty, cover in snapshots],
    )
    assert collect_tuples(audits.find_duplicate_stock_days(history)) == [
        ("", day(0), 3, 1, -2, 0, False),
        ("91386-1", day(0), 2, 2, 0, 1, True),
    ]
    assert collect_tuples(stock.low_stock_days(history)) == [
        ("", day(0), -2, 1.0),
        ("91386-1", day(0), 0, None),
    ]


def test_restated_cover_uses_fourteen_days_before_snapshot(spark):
    lines = [
        make_order_line(order_date=day(n), net_qty=qty)
        for n, qty in [(5, 100), (6, 7), (6, 7), (20, 100)]
    ]
    lines += [make_order_line(order_date=day(19), net_qty=14, customer_name=None)]
    lines += [make_order_line(sku="91386", order_date=day(19))]
    snapshots = [
        (day(20), "A", None, 9),
        (day(20), "A", None, -4),
        (day(20), "90939", None, 3),
    ]
    history = make_df(spark, "stock_history", snapshots)
    assert collect_tuples(
        stock.restate_stock_cover(
            history, make_df(spark, "order_lines", lines), SETTINGS
        )
    ) == [
        (day(20), "90939", 3, 0.0, None),
        (day(20), "A", -4, 2.0, -2.0),
    ]


def test_series_check_reports_missing_duplicate_and_misaligned_weeks(spark):
    start_offsets = {
        "fine": [7, 14, None],
        "holes": [7, 7, 28, 13],
        "sundays": [6, 6],
        None: [7, 7],
    }
    rows = [
        forecast(sku=sku, forecast_week_start=n and day(n))
        for sku, days in start_offsets.items()
        for n in days
    ]
    result = audits.check_vintage_series(make_df(spark, "forecast_vintages", rows))
    assert [row[2:] for row in collect_tuples(result)] == [
        ("holes", 4, 1, 1, 2),
        ("sundays", 2, 2, 1, 0),
    ]


def test_opposite_revisions_do_not_cancel(spark):
    values_by_run = {
        7: {1: 10.0, 2: 20.0},
        8: {1: 15.0, 3: 9.0},
        9: {1: 20.0, 2: 15.0, 3: 9.0},
    }
    rows = [
        forecast(
            forecast_run_date=day(run_day),
            forecast_week_start=week(n),
            forecast_value=value,
        )
        for run_day, weeks in values_by_run.items()
        for n, value in weeks.items()
    ]
    revisions = vintages.compute_forecast_revisions(
        make_df(spark, "forecast_vintages", [*rows, forecast(model_name="once")])
    )
    assert collect_tuples(revisions) == [
        ("outside", "A", day(8), 1, 15, 10, 5),
        ("outside", "A", day(9), 3, 44, 44, 10),
    ]


def test_reconciliation_accounts_for_every_line(spark):
    # A starts on a Monday and B on a Tuesday. The last in-scope sale is on a Sunday, so that week is complete.
    sales = [("A", 0, 1), ("A", 0, 1), ("B", 1, 4), ("B", 27, 8), ("C", 29, 16)]
    lines = [
        make_order_line(sku=sku, order_date=day(n), net_qty=qty)
        for sku, n, qty in sales
    ]
    lines += [
        make_order_line(order_date=None, net_qty=32),
        make_order_line(net_qty=None),
        make_order_line(cancel_at=day(1), sku=None),
    ]
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert collect_tuples(
        audits.reconcile_demand(
            make_df(spark, "order_lines", lines), *catalog(spark, "FOO_PODS")
        )
    ) == [
        (None, "no_date", 1, 32),
        (january, "cancelled", 1, 1),
        (january, "in_weekly", 2, 2),
        (january, "no_qty", 1, 0),
        (january, "partial_week", 1, 4),
        (february, "in_weekly", 1, 8),
        (february, "out_of_scope", 1, 16),
    ]


def test_scope_coverage_includes_sold_and_in_scope_product_ranges(spark):
    lines = [make_order_line(net_qty=2)] * 2 + [
        make_order_line(sku="B", order_date=day(3)),
        make_order_line(order_date=None),
    ]
    lines += [
        make_order_line(sku="C", customer_name=None),
        make_order_line(sku="new"),
        make_order_line(sku="x", product_title="Tax"),
    ]
    catalog_tables = catalog(spark, "FOO_PODS", "Foo_Pods", "Idle_Range")
    assert collect_tuples(
        scope.compute_scope_coverage(
            make_df(spark, "order_lines", lines), *catalog_tables
        )
    ) == [
        ("BAR_KITS", False, 1, 0, None),
        ("FOO_PODS", True, 2, 5, day(3)),
        ("IDLE_RANGE", True, 0, 0, None),
        ("UNKNOWN", False, 1, 1, day(0)),
    ]


def test_late_order_cutoff_is_monday_run_start_in_shop_time_zone(spark):
    # UTC timestamps for Sunday 22:00 and Monday 07:00 in Toronto, the run start and a day later, plus a null.
    timestamps = [
        make_timestamp(7, 3),
        make_timestamp(7, 12),
        make_timestamp(7, 13),
        make_timestamp(8, 13),
        None,
    ]
    lines = [
        make_order_line(net_qty=2**n, last_updated_at=ts)
        for n, ts in enumerate(timestamps)
    ]
    # During daylight saving time the run starts at 12:00 UTC.
    lines += [
        make_order_line(
            order_date=week(25), net_qty=qty, last_updated_at=make_timestamp(182, 12)
        )
        for qty in (3, -3)
    ]
    lines = make_df(spark, "order_lines", lines)
    assert collect_tuples(audits.profile_late_orders(lines, SETTINGS)) == approx_rows(
        (week(0), 5, 31, 2, 12, 0.5, 12 / 31), (week(25), 2, 0, 2, 0, 0.0, None)
    )
    later_run_profile = audits.profile_late_orders(
        lines, replace(SETTINGS, weekly_run_hour=9)
    )
    assert collect_tuples(later_run_profile, "n_late_lines") == [(0,), (1,)]


def test_duplicate_demand_counts_all_but_latest_line_version_as_excess(spark):
    versions = [
        ("A", 1, 5, 1),
        ("A", 1, 3, 2),
        ("A", 1, 9, None),
        ("A", 2, 7, 1),
        ("B", 1, 4, 1),
    ]
    versions += [("90939", 3, 2, 1), ("91386", 3, 6, 1)]
    lines = [
        make_order_line(
            sku=sku,
            line_id=line_id,
            net_qty=qty,
            last_updated_at=hour and make_timestamp(0, hour),
        )
        for sku, line_id, qty, hour in versions
    ]
    duplicates = audits.find_duplicate_line_demand(make_df(spark, "order_lines", lines))
    assert collect_tuples(duplicates) == [("91386", 1, 8, 2), ("A", 1, 24, 14)]


@pytest.mark.parametrize(
    ("check", "n_rows", "n_values"),
    [
        (checks.not_null("sku"), 2, 0),
        (checks.unique(), 5, 2),
        (checks.accepted_values("sku", ["a"]), 4, 3),
    ],
)
def test_column_checks_compare_exactly_and_only_not_null_flags_nulls(
    spark, check, n_rows, n_values
):
    df = make_df(
        spark,
        "sku string",
        [(sku,) for sku in ("a", "a", "a", "A", "a ", "", "", None, None)],
    )
    assert collect_tuples(checks.check_column(df, "t", "sku", check)) == [
        ("t", "sku", check.name, 9, n_rows, n_values)
    ]
    assert collect_tuples(checks.check_column(df.limit(0), "t", "sku", check)) == [
        ("t", "sku", check.name, 0, 0, 0)
    ]
