"""Test demand totals, listing merges and the dashboard table on handcrafted forecasts."""

from dataclasses import replace
from datetime import timedelta

import pytest

from cartoncast.operators import display, totals
from tests.support import SETTINGS, day, forecast, make_df, collect_tuples, week

RUN_SETTINGS = replace(SETTINGS, fallback_model="outside")
LABELS_SCHEMA = "sku string, unit_conversion bigint, sku_description string, brand_category_key string"
HISTORIES_SCHEMA = "sku string, first_sale_date date, n_oos_days_total bigint, last_sale_date date, weekly_run_rate double"


@pytest.fixture(scope="module")
def choices(spark):
    rows = [
        forecast(sku="A", model_name="best", forecast_value=4.0),
        forecast(
            sku="A", model_name="best", forecast_value=6.0, forecast_week_start=week(10)
        ),
        forecast(
            sku="A",
            model_name="best",
            forecast_value=99.0,
            forecast_week_start=week(11),
        ),
        *(forecast(sku=sku) for sku in ("A", "A-LK", "B-LK", "lost")),
    ]
    winners_df = make_df(
        spark,
        "sku string, selected_model string",
        [("A", "best"), ("lost", "best"), ("gone", "best")],
    )
    return totals.choose_models(
        totals.compute_model_totals(
            make_df(spark, "forecast_vintages", rows), RUN_SETTINGS
        ),
        winners_df,
        RUN_SETTINGS,
    )


@pytest.fixture(scope="module")
def sku_totals(spark, choices):
    recent_date = RUN_SETTINGS.run_date - timedelta(62)
    stale_date = RUN_SETTINGS.run_date - timedelta(63)
    history_rows = [
        ("A", day(0), 1, recent_date, 9.0),
        ("A-LK", day(-7), 5, recent_date, 9.0),
        ("lost", day(0), 0, recent_date, 9.0),
        ("new", recent_date, 0, recent_date, 1.125),
        ("dead", day(0), 0, stale_date, 9.0),
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [("A", 2, "base"), ("A-LK", 3, "second"), ("new", 10, "new")],
    )
    return totals.build_sku_demand_totals(
        choices, make_df(spark, HISTORIES_SCHEMA, history_rows), labels_df, RUN_SETTINGS
    )


def test_total_uses_winner_fallback_model_or_run_rate(sku_totals):
    columns = (
        "sku",
        "selected_model",
        "is_fallback_model",
        "n_forecast_weeks",
        "forecast_total_qty",
    )
    assert collect_tuples(sku_totals, *columns, "forecast_total_unit") == [
        ("A", "best", False, 2, 10.0, 20.0),
        ("A-LK", "outside", True, 1, 10.0, 30.0),
        ("B-LK", "outside", True, 1, 10.0, None),
        ("new", totals.BOOTSTRAP, True, 10, 11.3, 113.0),
    ]


def test_sku_missing_winning_model_forecast_is_reported(choices):
    assert collect_tuples(totals.dropped_skus(choices)) == [
        ("lost", "best", False, "outside")
    ]


def test_secondary_listings_are_merged_with_base_listing_as_tiebreaker(sku_totals):
    columns = (
        "sku",
        "sku_raw",
        "sku_description",
        "is_fallback_model",
        "forecast_total_unit",
        "n_oos_days_total",
    )
    assert collect_tuples(
        totals.merge_listings(sku_totals), *columns, "sku_age_weeks"
    ) == [
        ("A", "A + A-LK", "base", True, 50.0, 5, 2.0),
        ("B", "B-LK", None, True, None, None, None),
        ("new", "new", "new", True, 113.0, 0, 8.9),
    ]


def test_divergence_labels_at_threshold_boundaries(spark):
    values = {
        "low": (0.7, 0.9),
        "high": (5.0, 11.0),
        "over": (5.0, 11.1),
        "single": (3.0,),
        "zero": (0.0, 0.0),
    }
    rows = [
        forecast(sku=sku, model_name=str(n), forecast_value=value)
        for sku in values
        for n, value in enumerate(values[sku])
    ]
    result_df = totals.model_divergence(
        totals.compute_model_totals(
            make_df(spark, "forecast_vintages", rows), RUN_SETTINGS
        ),
        RUN_SETTINGS,
    )
    assert dict(collect_tuples(result_df, "sku", "model_divergence")) == {
        "low": totals.AGREE,
        "high": totals.MEDIUM,
        "over": totals.DISAGREE,
        "single": totals.NOT_COMPARABLE,
        "zero": totals.NOT_COMPARABLE,
    }


@pytest.mark.parametrize(
    ("match_business_sku", "selected"), [(False, None), (True, "best")]
)
def test_display_repeats_actuals_for_every_model(spark, match_business_sku, selected):
    weekly_df = make_df(
        spark,
        "sku string, week_start date, net_qty_raw bigint, net_qty_unconstrained double, "
        "low_stock_days bigint, winsor_cap_qty double",
        [("A-LK", week(1), 4)],
    )
    forecasts_df = make_df(
        spark,
        "forecast_vintages",
        [forecast(sku="A-LK"), forecast(sku="unsold", model_name="best")],
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [("A-LK", 3)])
    base_demand_df = make_df(
        spark, "sku string, selected_model string", [("A", "best")]
    )
    result_df = display.forecast_display(
        forecasts_df,
        weekly_df,
        labels_df,
        base_demand_df,
        match_business_sku=match_business_sku,
    )
    assert collect_tuples(
        result_df,
        "model_name",
        "sku",
        "actual",
        "forecast_value",
        "selected_model",
        "period",
    ) == [
        ("best", "A-LK", 12, None, selected, "train (history)"),
        ("best", "unsold", None, 10.0, None, "forecast only"),
        ("outside", "A-LK", 12, 30.0, selected, "test (holdout)"),
    ]
