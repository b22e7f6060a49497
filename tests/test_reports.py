"""Test the model accuracy and buyer reports against manually computed results."""

import math

import pytest

from cartoncast.operators import evaluation, totals, winners
from tests.support import (
    SETTINGS,
    approx_rows,
    day,
    forecast,
    make_df,
    collect_tuples,
    week,
)

WEEKLY_SCHEMA = (
    "sku string, week_start date, net_qty_unconstrained double, low_stock_days bigint, "
    "net_qty_raw bigint, winsor_ref_p75 double"
)
WINNERS_SCHEMA = (
    "sku string, winner_extreme_weeks bigint, n_weeks_scored bigint, "
    "holdout_weeks bigint, sales_category string, selected_model string, total_actual double"
)
# SKU, weeks ahead, demand, stock-out days, forecast value, lower bound, upper bound.
EVALUATION_ROWS = [
    (
        "A",
        1,
        10.0,
        3,
        15.0,
        10.0,
        25.0,
    ),  # error is exactly 50%; demand equals the lower bound
    (
        "A",
        2,
        0.0,
        0,
        5.0,
        1.0,
        11.0,
    ),  # exactly at the extreme-error threshold for zero demand
    ("A", 3, 50.0, 4, 1.0, 0.0, 2.0),  # not scored: too many stock-out days
    ("A", 10, 20.0, 0, 8.0, 0.0, 4.0),  # the last week of the order window
    ("A", 11, 10.0, 0, 10.0, 0.0, 30.0),  # beyond the order window
    ("idle", 1, 0.0, 0, 0.0, 0.0, 0.0),
    ("returns", 11, -2.0, 0, 0.0, 0.0, 1.0),
]


@pytest.fixture(scope="module")
def contest(spark):
    forecast_rows = [
        forecast(
            sku=sku,
            forecast_week_start=week(n),
            forecast_value=value,
            lower_bound=lower,
            upper_bound=upper,
        )
        for sku, n, _, _, value, lower, upper in EVALUATION_ROWS
    ]
    weekly_rows = [
        (sku, week(n), demand, low_stock_days)
        for sku, n, demand, low_stock_days, *_ in EVALUATION_ROWS
    ]
    return make_df(spark, "forecast_vintages", forecast_rows), make_df(
        spark, WEEKLY_SCHEMA, weekly_rows
    )


def test_model_metrics(contest):
    metrics_df = evaluation.model_metrics(
        evaluation.score_weeks(*contest, SETTINGS)
    ).drop("model_name")
    assert collect_tuples(metrics_df) == approx_rows(
        (
            "A",
            4,
            2,
            0.5,
            30,
            28,
            2 / 30,
            0.5,
            1.0,
            22 / 40,
            22 / 4,
            math.sqrt(194 / 4),
            (0.5 + 0.6 + 0) / 3,
        ),
        ("idle", 1, 0, 0, 0, 0, None, 1, None, None, 0, 0, None),
        ("returns", 1, 0, 0, 0, 0, None, 0, None, -1, 2, 2, None),
    )


def test_interval_calibration(contest):
    calibration_df = evaluation.compute_interval_calibration(*contest, SETTINGS)
    assert collect_tuples(calibration_df) == approx_rows(
        ("outside", 6, 0.5, 1 / 6, 1, 3, 2)
    )


def test_accuracy_by_lead_counts_each_week_once_per_vintage(spark, contest):
    forecasts_df, weekly_df = contest
    older_vintage_df = make_df(
        spark,
        "forecast_vintages",
        [forecast(forecast_run_date=day(0), train_end_week=week(-9))],
    )
    assert collect_tuples(
        evaluation.compute_accuracy_by_lead(
            forecasts_df.union(older_vintage_df), weekly_df, SETTINGS
        )
    ) == approx_rows(
        ("outside", 1, 2, 0, 0.5, 0.5),
        ("outside", 2, 1, 1, None, None),
        ("outside", 10, 2, 0.5, 12 / 30, -12 / 30),
        ("outside", 11, 2, 0, 2 / 8, 2 / 8),
    )


def test_sweep_reports(spark):
    rows = [
        ("A", 4, 8, 8, "1", "m", 10.0),
        ("B", 3, 8, 8, "1", "m", 5.0),
        ("C", 8, 8, 8, "2", "n", 1.0),
    ]
    winners_df = make_df(spark, WINNERS_SCHEMA, [*rows, ("A", 0, 9, 9, "1", "n", 7.0)])
    # The shares 93.75 and 6.25 both round away from zero.
    assert collect_tuples(winners.summarize_sweep(winners_df)) == [
        (8, "m", 2, 15, 93.8),
        (8, "n", 1, 1, 6.3),
        (9, "n", 1, 7, 100),
    ]
    assert collect_tuples(
        winners.compute_sweep_forecastability(winners_df, SETTINGS)
    ) == approx_rows(
        (8, "1", 2, 7 / 16, 1, 0.5),
        (8, "2", 1, 1, 1, 1),
        (8, "all", 3, 15 / 24, 2, 2 / 3),
        (9, "1", 1, 0, 0, 0),
        (9, "all", 1, 0, 0, 0),
    )


def test_review_list_includes_hard_to_forecast_and_divergent_skus(spark):
    divergence_by_sku = {
        "both": totals.DISAGREE,
        "half": "agree",
        "unrated": totals.DISAGREE,
        "fine": "agree",
        "new": None,
    }
    schema = "sku string, model_divergence string, forecast_total_qty double, sku_description string, selected_model string"
    published_df = make_df(
        spark,
        schema,
        [(sku, divergence, 7.0) for sku, divergence in divergence_by_sku.items()],
    )
    winners_df = make_df(
        spark,
        WINNERS_SCHEMA,
        [("both", 9, 10), ("half", 5, 10), ("fine", 4, 10), ("unpublished", 9, 10)],
    )
    assert collect_tuples(
        totals.build_buyer_review_list(published_df, winners_df, SETTINGS),
        "sku",
        "winner_extreme_rate",
        "reason",
    ) == [
        ("both", 0.9, "both"),
        ("half", 0.5, "hard"),
        ("unrated", None, "disputed"),
    ]


def test_demand_is_compared_to_total_stock_across_listings(spark):
    demand_rows = [("91386-1", 20.0), ("even", 5.0), ("idle", 0.0), ("unstocked", 3.0)]
    stock_rows = [
        ("90939-1-LK", 9),
        ("91386-1", -4),
        ("91386-1-lk", 99),
        ("even", 5),
        ("idle", 2),
    ]
    base_demand_df = make_df(
        spark, "sku string, forecast_total_qty double", demand_rows
    )
    snapshot_df = make_df(spark, "sku string, inventory_qty bigint", stock_rows)
    assert collect_tuples(
        totals.compare_demand_to_stock(base_demand_df, snapshot_df, SETTINGS)
    ) == [
        ("91386-1", 20, 5, 2.5, 15),
        ("even", 5, 5, 10, 0),
        ("idle", 0, 2, None, 0),
        ("unstocked", 3, None, None, None),
    ]
