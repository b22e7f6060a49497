"""Tests for daily and weekly demand on handcrafted and random series."""

import random
from dataclasses import replace
from statistics import fmean

import pytest

from cartoncast.operators import daily, weekly
from tests.support import SETTINGS, day, make_df, collect_tuples, week

WEEKLY_SCHEMA = "sku string, week_start date, net_qty_raw bigint, net_qty_unconstrained double, low_stock_days bigint"


def build_daily(spark, sales, stockouts, settings=SETTINGS):
    sales_df = make_df(
        spark,
        "sku string, sales_date date, net_qty bigint",
        [(s, day(d), qty) for s, d, qty in sales],
    )
    stockouts_df = make_df(
        spark, "sku string, inventory_date date", [(s, day(d)) for s, d in stockouts]
    )
    return daily.daily_demand(daily.eventful_days(sales_df, stockouts_df), settings)


def reference_daily_demand(sales, stockouts, launch_days):
    """Yield the expected daily demand rows using a pure Python reference implementation."""
    last_day = max(d for _, d, _ in sales)
    for sku in sorted({s for s, _, _ in sales}):
        first_day = min(d for s, d, _ in sales if s == sku)
        raw = {
            d: sum(qty for s, e, qty in sales if (s, e) == (sku, d))
            for d in range(first_day, last_day + 1)
        }
        for d, qty in raw.items():
            is_low_stock = (sku, d) in stockouts
            in_launch = d - first_day < launch_days
            windows = [
                [raw[e] for e in raw if d - n <= e < d and (sku, e) not in stockouts]
                for n in (28, 56)
            ]
            estimate = max(qty, *(fmean(window or [0]) for window in windows))
            yield sku, day(d), qty, is_low_stock, in_launch, (
                estimate if is_low_stock and not in_launch else qty
            )


def make_weekly_df(spark, series, low_stock_days=None):
    rows = [
        (
            sku,
            week(n - len(values)),
            int(qty),
            float(qty),
            (low_stock_days or {}).get((sku, n), 0),
        )
        for sku, values in series.items()
        for n, qty in enumerate(values)
    ]
    return make_df(spark, WEEKLY_SCHEMA, rows)


@pytest.mark.parametrize("launch_weeks", [0, 12])
def test_daily_demand_matches_reference_implementation(spark, launch_weeks):
    rng = random.Random(launch_weeks)
    sales = [
        (f"S{n}", rng.randrange(20 * n, 220), rng.randint(-6, 20))
        for n in range(8)
        for _ in range(2**n)
    ]
    sales += [("returns", d, -3) for d in range(0, 200, 2)] + [
        ("even", 3, 5),
        ("even", 3, -5),
    ]
    stockouts = {
        (f"S{n}", d) for n in range(9) for d in range(-10, 240) if rng.random() < 0.2
    }
    stockouts |= {("S3", d) for d in range(140, 230)} | {
        ("returns", 150),
        ("returns", 151),
    }
    result = build_daily(
        spark, sales, [*stockouts] * 2, replace(SETTINGS, launch_weeks=launch_weeks)
    )
    assert collect_tuples(result) == list(
        reference_daily_demand(sales, stockouts, 7 * launch_weeks)
    )


def test_daily_demand_is_empty_without_sales(spark):
    assert build_daily(spark, [], [("A", 0)]).count() == 0


@pytest.mark.parametrize(("last_day", "n_weeks"), [(19, 1), (20, 2), (21, 2)])
def test_partial_weeks_at_both_ends_are_dropped(spark, last_day, n_weeks):
    daily_df = build_daily(
        spark, [("A", 2, 1), ("A", 8, 4), ("young", last_day, 1)], [("A", 9)]
    )
    expected = [("A", week(1), 4, 4.0, 1), ("A", week(2), 0, 0.0, 0)]
    assert (
        collect_tuples(weekly.complete_weeks(weekly.calendar_weeks(daily_df)))
        == expected[:n_weeks]
    )


def test_stockout_episodes_end_when_back_in_stock(spark):
    sales = [("A", d, 2) for d in range(90)] + [("A", 99, 1)]
    daily_df = build_daily(
        spark, sales, [("A", 83), ("A", 84), ("A", 90), ("A", 91), ("A", 99)]
    )
    episodes = daily.stockout_episodes(
        daily_df, make_df(spark, "sku string, unit_conversion bigint", [("A", 10)])
    )
    assert collect_tuples(
        episodes,
        "start_date",
        "n_days",
        "n_launch_days",
        "sold_qty",
        "rint(lost_units)",
        "is_open",
    ) == [
        (day(83), 2, 1, 4, 0.0, False),
        (day(90), 2, 0, 0, 40.0, False),
        (day(99), 1, 0, 1, 7.0, True),
    ]


@pytest.mark.parametrize("exact", [True, False])
def test_spike_ceiling_ignores_initial_and_stockout_weeks(spark, exact):
    series = {
        "young": [9, 9],
        "sparse": [9, 9, 0, 0, 0, 7],
        "spiky": [99, 99, 1, 2, 3, 50],
        "out": [5, 5, 1, 8],
    }
    weekly_df = make_weekly_df(
        spark, series | {"returns": [1, 1, -2]}, {("out", 2): 3, ("out", 3): 4}
    )
    assert collect_tuples(
        weekly.compute_spike_ceilings(
            weekly_df, replace(SETTINGS, exact_ceilings=exact)
        )
    ) == [
        ("out", 1, 1.0, 3.0),
        ("returns", 1, -2.0, -6.0),
        ("sparse", 4, None, None),
        ("spiky", 4, 3.0, 9.0),
        ("young", 0, None, None),
    ]


def test_all_weeks_are_winsorized_at_unrounded_ceiling(spark):
    result = weekly.weekly_demand(make_weekly_df(spark, {"A": [99, 2, 1.25]}), SETTINGS)
    assert collect_tuples(
        result,
        "net_qty_raw",
        "net_qty_unconstrained",
        "winsor_ref_p75",
        "winsor_cap_qty",
    ) == [
        (1, 1.25, 1.3, 3.8),
        (2, 2.0, 1.3, 3.8),
        (99, 3.75, 1.3, 3.8),
    ]


def test_eligibility_boundary_conditions(spark):
    series = {
        "three": [1] * 3,
        "four": [1] * 4,
        "quiet8": [1] + [0] * 8,
        "quiet9": [1] + [0] * 9,
        "never": [-1] * 4,
    }
    result = weekly.weekly_demand(make_weekly_df(spark, series), SETTINGS)
    assert set(collect_tuples(result, "sku", "has_min_history", "is_active")) == {
        ("three", False, True),
        ("four", True, True),
        ("quiet8", True, True),
        ("quiet9", True, False),
        ("never", True, False),
    }
