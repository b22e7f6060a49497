"""Tests for the what-if studies against hand-calculated results."""

import math
from dataclasses import replace

from cartoncast.forecasters.baselines import NAIVE
from cartoncast.operators import studies
from cartoncast.plans.studies import queries
from tests.support import (
    SETTINGS,
    approx_rows,
    day,
    forecast,
    make_df,
    make_order_line,
    collect_tuples,
    week,
)

WEEKLY_SCHEMA = (
    "sku string, week_start date, net_qty_raw bigint, net_qty_unconstrained double, "
    "low_stock_days bigint, winsor_ref_p75 double"
)


def weeks(spark, series: dict[str, list[int]], low_days=None, typical=None):
    """Build weekly demand; ``low_days`` is keyed by (SKU, week index) and ``typical`` (the p75 reference) by SKU."""
    rows = [
        (
            sku,
            week(n),
            qty,
            float(qty),
            (low_days or {}).get((sku, n), 0),
            (typical or {}).get(sku),
        )
        for sku, quantities in series.items()
        for n, qty in enumerate(quantities)
    ]
    return make_df(spark, WEEKLY_SCHEMA, rows)


def write_shop_tables(spark, folder, daily_qty: list[int], **tables) -> str:
    """Write synthetic raw tables for a single SKU with the given daily carton sales and return their directory."""
    tables = (
        dict.fromkeys(["stock_history", "juice_log", "disposable_log", "house_log"], [])
        | tables
    )
    tables["order_lines"] = [
        make_order_line(order_date=day(n), net_qty=qty)
        for n, qty in enumerate(daily_qty)
    ]
    tables |= {
        "product_categories": [("A", "Foo", "Pods")],
        "forecast_scope": [("FOO_PODS",)],
    }
    for name, rows in tables.items():
        make_df(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_ceiling_quantiles_by_volume_quartile(spark):
    # A and B have equal sales, so the SKU breaks the tie. After the first two weeks, A's quantiles are 2, 4 and 33.
    complete_weeks_df = weeks(
        spark, {"B": [0, 0, 0, 0, 0, 40], "A": [0, 0, 1, 2, 4, 33], "C": [0]}
    )
    assert collect_tuples(
        studies.compare_ceiling_quantiles(complete_weeks_df, SETTINGS)
    ) == approx_rows(
        ("max", 1, 1, 0, 40, 0, 0),
        ("max", 2, 1, 0, 40, 0, 0),
        ("max", 3, 1, 1, 0, 0, None),
        ("median", 1, 1, 0, 40, 27, 27 / 40),
        ("median", 2, 1, 1, 40, 0, 0),
        ("median", 3, 1, 1, 0, 0, None),
        ("p75", 1, 1, 0, 40, 21, 21 / 40),
        ("p75", 2, 1, 1, 40, 0, 0),
        ("p75", 3, 1, 1, 0, 0, None),
    )


def test_imputation_backtest_on_single_observed_day(spark):
    # Day 57 is tested. The 56-day lookback includes day 1 but not day 0; day 29 is 28 days back; day 50 is a stockout.
    sales = {0: 1000, 1: 83, 29: 27, 50: 500, 57: 5}
    rows = [("A", day(n), sales.get(n, 0), n == 50, n < 57) for n in range(58)]
    rows += [
        ("first day", day(0), 4, False, False),
        ("sold out", day(0), 4, True, False),
    ]
    schema = "sku string, sales_date date, net_qty_raw bigint, is_low_stock boolean, in_launch_window boolean"
    assert collect_tuples(
        studies.imputation_backtest(make_df(spark, schema, rows))
    ) == approx_rows(
        ("A", 1, 5, 110 / 55, 27 / 3, 3, 4), ("first day", 1, 4, 0, 0, 4, 4)
    )


def test_rolling_backtest_caps_forecasts_and_skips_low_stock_weeks(spark):
    # From week 3, A's mean of 20 is capped at 15, exactly 50% above the actual 10. B forecasts exactly 5 against 0.
    series = {
        "A": [20, 20, 20, 20, 10, 99, 9],
        "B": [5, 5, 5, 5, 0],
        "young": [1, 1, 1, 1],
    }
    weekly_df = weeks(
        spark, series, low_days={("A", 4): 3, ("A", 5): 4}, typical={"A": 5.0}
    )
    assert collect_tuples(
        studies.run_rolling_backtest(weekly_df, SETTINGS)
    ) == approx_rows(
        (week(3), 2, 3, 2, (5 + 6 + 5) / 19),
        (week(4), 1, 1, 1, 6 / 9),
        (week(5), 1, 1, 1, 6 / 9),
    )


def test_output_cap_study_counts_only_reductions_above_tolerance(spark):
    values = [
        ("A", 10.0000005),
        ("A", 25.0),
        ("A", 25.0),
        ("A", -4.0),
        ("uncapped", 100.0),
    ]
    uncapped_df = make_df(
        spark,
        "forecast_vintages",
        [forecast(sku=sku, forecast_value=value) for sku, value in values],
    )
    weekly_df = weeks(spark, {"A": [1], "uncapped": [1]}, typical={"A": 10.0})
    assert collect_tuples(
        studies.compare_output_caps(uncapped_df, weekly_df, [1, 3])
    ) == approx_rows(
        (1, "outside", 5, 2, 1, 160, 130), (3, "outside", 5, 0, 0, 160, 160)
    )


def test_wide_low_stock_rule_includes_days_with_at_most_one_day_of_cover(
    spark, tmp_path
):
    readings = [
        (3, 0, None),
        (85, 0, None),
        (86, 5, 1.0),
        (87, 5, 1.01),
        (88, 5, math.nan),
        (89, 5, None),
    ]
    history = [(day(n), "A", None, qty, None, cover) for n, qty, cover in readings]
    folder = write_shop_tables(
        spark, tmp_path, [2] * 85 + [0, 0, 2, 2, 2], stock_history=history
    )
    assert collect_tuples(queries.low_stock_rule_study(spark, folder, SETTINGS)) == [
        ("A", 176, 2, 3, 178, 180)
    ]


def test_backfill_changes_only_dates_missing_from_history(spark, tmp_path):
    sheet = [
        (n, f"{day(n)}AM", "A", "Foo", "Mint", qty)
        for n, qty in [(85, "0"), (86, "0"), (87, None)]
    ]
    history = [(day(86), "other", None, 5)]
    folder = write_shop_tables(
        spark,
        tmp_path,
        [2] * 85 + [0, 0, 0, 2, 2, 2],
        stock_history=history,
        juice_log=sheet,
    )
    assert collect_tuples(queries.backfill_reimputation(spark, folder, SETTINGS)) == [
        ("A", 0, 1, 176, 178, 14, 14)
    ]


def test_holdout_leakage_inflates_winsorization_ceiling(spark, tmp_path):
    folder = write_shop_tables(spark, tmp_path, [1] * 28 + [10] * 14)
    assert collect_tuples(
        queries.holdout_leakage_study(spark, folder, replace(SETTINGS, holdout_weeks=2))
    ) == [("A", 4 * 7 + 2 * 70, 4 * 7 + 2 * 21, 70, 7)]
    no_reference_df = queries.holdout_leakage_study(
        spark, folder, replace(SETTINGS, holdout_weeks=4)
    )
    assert collect_tuples(no_reference_df) == [("A", 168, 168, 70, None)]


def test_calibration_coverage_threshold_is_inclusive(spark):
    metrics_by_sku = {
        "at the gate": [("m", 0, 0.85), (NAIVE, 3, 0.1)],
        "runner-up": [("m", 0, 0.84), ("z", 1, 0.9), ("y", 1, 0.9), (NAIVE, 3, 0.1)],
        "no band": [("m", 0, None), (NAIVE, 3, 0.1)],
    }
    rows = [
        (sku, *metrics, 10, 100.0, 0.1, 0.1)
        for sku, models in metrics_by_sku.items()
        for metrics in models
    ]
    schema = (
        "sku string, model_name string, n_extreme_weeks bigint, coverage_rate double, n_weeks_scored bigint, "
        "total_actual double, total_abs_pct_err double, wape double"
    )
    result_df = studies.evaluate_calibration_gate(
        make_df(spark, schema, rows), SETTINGS
    )
    assert collect_tuples(result_df) == [
        ("m", "m", 1, 100),
        ("m", NAIVE, 1, 100),
        ("m", "y", 1, 100),
    ]


def test_baseline_comparison_uses_only_winners_selected_before_scored_week(spark):
    errors = {"kalman_llt": 1.0, "arima_plus": 2.0, "ext_foundation": 4.0, NAIVE: 8.0}
    scored = [
        (model, sku, week(n), 10.0, error, error > 5)
        for model, error in errors.items()
        for sku in ("A", "dropped", "never", "no forecast")
        for n in range(3)
    ]
    schema = "model_name string, sku string, week_start date, actual double, abs_err double, is_extreme_week boolean"
    # Week 0 precedes every evaluation. The day 8 evaluation is too late for week 1 and leaves one SKU without a winner.
    history = [
        ("A", day(1), 10, "kalman_llt"),
        ("dropped", day(1), 10, NAIVE),
        ("A", day(8), 10, "arima_plus"),
    ]
    history.append(("no forecast", day(8), 10, "retired"))
    comparison_df = studies.compare_winners_to_baselines(
        make_df(spark, schema, scored),
        make_df(spark, "winner_history", history),
        SETTINGS,
    )
    assert collect_tuples(comparison_df) == approx_rows(
        ("fallback", 2, 2, 3, 0, 0.4),
        ("naive", 2, 2, 3, 1, 0.8),
        ("winner", 2, 2, 3, 1 / 3, (1 + 2 + 8) / 30),
    )


def test_demand_patterns_at_both_thresholds(spark):
    # 3 and 17 have a squared CV of exactly 0.49; sales in 25 of 33 weeks give an average demand interval of exactly 1.32.
    series = {
        "a": [4, 16],
        "b": [3, 17],
        "c": [5] * 25 + [0] * 8,
        "d": [3, 0, 17, -1],
        "e": [0],
    }
    assert collect_tuples(
        studies.classify_demand_patterns(weeks(spark, series))
    ) == approx_rows(
        ("a", 2, 2, 1, 0.36, "smooth"),
        ("b", 2, 2, 1, 0.49, "erratic"),
        ("c", 33, 25, 1.32, 0, "intermittent"),
        ("d", 4, 2, 2, 0.49, "lumpy"),
        ("e", 1, 0, None, None, "no demand"),
    )
