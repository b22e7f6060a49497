"""Tests for validation, capping, scoring and winner selection on handcrafted forecasts."""

from math import inf, nan

import pytest

from cartoncast.errors import SchemaMismatchError
from cartoncast.forecasters.baselines import NAIVE
from cartoncast.operators import evaluation, vintages, winners
from cartoncast.sources.inputs import enforce_vintage_schema
from tests.support import SETTINGS, day, forecast, make_df, collect_tuples, week

WEEKLY_SCHEMA = (
    "sku string, week_start date, net_qty_unconstrained double, low_stock_days bigint, "
    "winsor_ref_p75 double, net_qty_raw bigint"
)
METRICS_SCHEMA = (
    "sku string, model_name string, n_extreme_weeks bigint, total_abs_pct_err double, wape double, "
    "n_weeks_scored bigint, total_actual double"
)


def test_forecasts_are_classified_by_first_failed_validation(spark):
    rows = [
        *[forecast(sku="copied")] * 2,
        *[forecast(sku="nan", upper_bound=nan)] * 2,
        forecast(sku="infinite", lower_bound=-inf, forecast_week_start=day(6)),
        forecast(sku=None),
        forecast(sku="sunday", forecast_week_start=day(6)),
        forecast(sku="past", forecast_week_start=week(0)),
        forecast(sku="twice"),
        forecast(sku="twice", train_end_week=week(-1)),
        forecast(sku="mended", forecast_value=None),
        forecast(sku="mended", forecast_value=-1.0),
    ]
    raw_forecasts = make_df(spark, "forecast_vintages", rows)
    valid = vintages.deduplicate_valid_forecasts(raw_forecasts)
    classified = valid.filter(vintages.IS_ACCEPTED).unionByName(
        vintages.rejected_forecasts(raw_forecasts, valid)
    )
    assert collect_tuples(classified, "sku", "verdict", "n_copies") == [
        (None, "incomplete", 1),
        ("copied", "accepted", 2),
        ("infinite", "incomplete", 1),
        ("mended", "accepted", 1),
        ("mended", "incomplete", 1),
        ("nan", "incomplete", 2),
        ("past", "off_grid", 1),
        ("sunday", "off_grid", 1),
        ("twice", "conflict", 1),
        ("twice", "conflict", 1),
    ]
    assert collect_tuples(
        vintages.get_accepted_forecasts(raw_forecasts), "sku", "forecast_value"
    ) == [("copied", 10), ("mended", -1)]


@pytest.mark.parametrize(
    "columns",
    [
        ["* EXCEPT (sku)"],
        ["*", "1 AS extra"],
        ["* EXCEPT (upper_bound)", "float(upper_bound) AS upper_bound"],
    ],
)
def test_vintage_schema_mismatch_raises(spark, columns):
    with pytest.raises(SchemaMismatchError):
        enforce_vintage_schema(
            make_df(spark, "forecast_vintages", []).selectExpr(*columns)
        )


def test_latest_vintage_is_chosen_per_model(spark):
    rows = [
        forecast(sku="A"),
        forecast(sku="B", forecast_run_date=day(8)),
        forecast(model_name="stale"),
    ]
    latest = vintages.get_latest_vintages(make_df(spark, "forecast_vintages", rows))
    assert collect_tuples(latest, "model_name", "sku") == [
        ("outside", "B"),
        ("stale", "A"),
    ]


@pytest.mark.parametrize(("second_value", "run_day"), [(10.0, 8), (11.0, 7)])
def test_latest_accepted_vintage_skips_fully_rejected_vintages(
    spark, second_value, run_day
):
    rows = [
        forecast(),
        forecast(forecast_run_date=day(9), forecast_value=nan),
        forecast(model_name="stale"),
    ]
    rows += [
        forecast(forecast_run_date=day(8), forecast_value=value)
        for value in (10.0, second_value)
    ]
    latest = vintages.get_latest_accepted_vintages(
        make_df(spark, "forecast_vintages", rows)
    )
    assert collect_tuples(latest, "model_name", "forecast_run_date") == [
        ("outside", day(run_day)),
        ("stale", day(7)),
    ]


def test_forecasts_are_capped_then_floored_at_zero_with_bounds_unchanged(spark):
    values = {
        "capped": 10.0,
        "no_cap": 1e9,
        "absent": 10.0,
        "negative": -4.0,
        "negative_cap": 10.0,
    }
    p75_by_sku = {"capped": 2.0, "no_cap": None, "negative": 2.0, "negative_cap": -1.0}
    forecasts = make_df(
        spark,
        "forecast_vintages",
        [forecast(sku=sku, forecast_value=v) for sku, v in values.items()],
    )
    weekly = make_df(
        spark,
        WEEKLY_SCHEMA,
        [{"sku": sku, "winsor_ref_p75": p75} for sku, p75 in p75_by_sku.items()] * 2,
    )
    assert collect_tuples(
        vintages.cap_forecasts(forecasts, weekly, SETTINGS),
        "sku",
        "forecast_value",
        "upper_bound",
    ) == [
        ("absent", 10, 15),
        ("capped", 6, 15),
        ("negative", 0, 15),
        ("negative_cap", 0, 15),
        ("no_cap", 1e9, 15),
    ]


@pytest.mark.parametrize(("kept", "n_scored"), [("true", 5), ("false", 0)])
def test_partitioned_scoring_matches_shuffle_join_on_edge_cases(spark, kept, n_scored):
    join_keys = [
        ("A", week(1)),
        ("A", week(1)),
        ("A", week(2)),
        ("A", None),
        (None, week(1)),
    ]
    rows = [
        forecast(sku=sku, forecast_week_start=start)
        for sku, start in [*join_keys, ("A", week(3)), ("B", week(1))]
    ]
    forecasts = make_df(spark, "forecast_vintages", rows).repartition(3, "sku")
    weekly = (
        make_df(
            spark,
            WEEKLY_SCHEMA,
            [(*key, 8.0, 0) for key in [*join_keys, ("C", week(1))]],
        )
        .filter(kept)
        .repartition(3, "sku")
    )
    shuffled, partitioned = (
        evaluation.score_weeks(forecasts, weekly, SETTINGS, partitioned=p)
        for p in (False, True)
    )
    assert (
        collect_tuples(partitioned) == collect_tuples(shuffled)
        and partitioned.count() == n_scored
    )
    assert collect_tuples(
        evaluation.model_metrics(partitioned, partitioned=True)
    ) == collect_tuples(evaluation.model_metrics(shuffled))


def test_scoring_boundary_conditions(spark):
    cases = {
        "half_off": (15.0 + 1e-12, 10.0, 3),
        "just_over": (15.001, 10.0, 0),
        "on_bound": (0.0, 15.0 + 1e-12, 0),
        "returns": (2.0, -2.0, 0),
        "sold_out": (10.0, 10.0, 4),
        "zero_large": (5.0, 0.0, 0),
        "zero_small": (4.99, 0.0, 0),
    }
    forecasts = make_df(
        spark,
        "forecast_vintages",
        [forecast(sku=s, forecast_value=cases[s][0]) for s in cases],
    )
    weekly = make_df(
        spark,
        WEEKLY_SCHEMA,
        [
            (sku, week(1), actual, low_stock_days)
            for sku, (_, actual, low_stock_days) in cases.items()
        ],
    )
    scored = evaluation.score_weeks(forecasts, weekly, SETTINGS)
    assert collect_tuples(
        scored,
        "sku",
        "is_extreme_week",
        "in_interval",
        "round(ape, 2)",
        "rel_interval_width IS NULL",
    ) == [
        ("half_off", False, True, 0.5, False),
        ("just_over", True, True, 0.5, False),
        ("on_bound", True, True, 1.0, True),
        ("returns", False, False, -2.0, False),
        ("zero_large", True, False, None, False),
        ("zero_small", False, False, None, False),
    ]


def test_winner_must_beat_naive_baseline(spark):
    challengers = {
        "fewer_extremes": (1, 0.9, 0.9, 6, 80.0),
        "smaller_total": (2, 0.1, 0.9, 6, 70.0),
        "only_wape": (2, 0.2 - 1e-13, 0.1, 6, 60.0),
        "too_few_weeks": (0, 0.0, 0.0, 5, 60.0),
        "no_demand": (0, None, None, 6, 0.0),
    }
    rows = [(sku, "rival", *metrics) for sku, metrics in challengers.items()]
    rows += [
        (sku, NAIVE, 2, 0.2, 0.5, 6, 0.0 if sku == "no_demand" else 50.0)
        for sku in challengers
    ]
    rows += [
        ("no_benchmark", "rival", 0, 0.0, 0.0, 6, 40.0),
        ("smaller_total", "equal", *challengers["smaller_total"]),
    ]
    selected = winners.select_winners(make_df(spark, METRICS_SCHEMA, rows), SETTINGS)
    columns = (
        "sku",
        "selected_model",
        "winner_extreme_weeks",
        "naive_extreme_weeks",
        "left(sales_category, 1)",
    )
    assert collect_tuples(selected, *columns) == [
        ("fewer_extremes", "rival", 1, 2, "1"),
        ("no_benchmark", NAIVE, 0, None, "4"),
        ("only_wape", NAIVE, 2, 2, "2"),
        ("smaller_total", "equal", 2, 2, "1"),
        ("too_few_weeks", NAIVE, 2, 2, "3"),
    ]


def test_winner_consistency_counts_switches_and_breaks_ties_by_recency(spark):
    winners_by_sku = {"steady": "aaa", "tied": "aabbc", "streak": "abb"}
    rows = [
        (sku, day(n), 10, model)
        for sku, models in winners_by_sku.items()
        for n, model in enumerate(models)
    ]
    assert collect_tuples(
        winners.compute_winner_consistency(make_df(spark, "winner_history", rows))
    ) == [
        ("steady", 3, 0, "a", 3, "a", 1.0),
        ("streak", 3, 1, "b", 2, "b", 2 / 3),
        ("tied", 5, 2, "c", 1, "b", 0.4),
    ]


def test_always_hard_flag_requires_winner_at_every_holdout(spark):
    rows = [("always", 3), ("always", 6), ("unlucky", 3), ("unlucky", 2), ("young", 6)]
    sweep = make_df(spark, "sku string, winner_extreme_weeks bigint", rows).selectExpr(
        "*", "6 AS n_weeks_scored", "'m' AS selected_model"
    )
    result = winners.classify_sku_forecastability(sweep, 2, SETTINGS)
    assert collect_tuples(result, "sku", "always_hard") == [
        ("always", True),
        ("unlucky", False),
        ("young", False),
    ]
