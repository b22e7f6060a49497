"""Tests for order line classification, forecast scope and SKU labels on handcrafted data."""

from dataclasses import replace
from datetime import datetime

from cartoncast import Inputs
from cartoncast.jobs.demand import get_run_scope
from cartoncast.jobs.labels import refresh_labels, refresh_labels_once
from cartoncast.operators import labels, orders, scope
from tests.support import SETTINGS, day, make_df, make_order_line, collect_tuples


def make_timestamp(hour: int) -> datetime:
    return datetime(2025, 3, 9, hour, 30, 0, 1)


def make_label_inputs(spark, lines) -> Inputs:
    categories = make_df(spark, "product_categories", [("A", "Foo", "Pods")])
    return Inputs(
        spark,
        order_lines=make_df(spark, "order_lines", lines),
        product_categories=categories,
    )


def test_order_lines_are_classified_by_first_matching_rule(spark):
    cases = [
        ({}, "demand"),
        ({"cancel_at": day(1), "product_title": "Tax"}, "cancelled"),
        ({"product_title": "Iced COFFEE", "sku": "A-STH"}, "service"),
        ({"product_title": "RMA #4"}, "service"),
        ({"product_title": "érma"}, "service"),
        ({"product_title": "Marmalade rma_1"}, "demand"),
        ({"sku": "A-STH"}, "internal_sku"),
        ({"sku": "A-sth", "customer_name": "vyrno"}, "demand"),
        ({"customer_name": "VYRNO Outlet", "sku": None}, "house_customer"),
        ({"sku": "none"}, "no_sku"),
        ({"sku": None, "net_qty": 0}, "no_sku"),
        ({"sku": "None"}, "demand"),
        ({"sku": "", "net_qty": -2}, "demand"),
        ({"net_qty": None}, "no_qty"),
        ({"product_title": None, "customer_name": "STAFF Account 3"}, "non_demand"),
        ({"product_title": "Marketing kit"}, "non_demand"),
        ({"customer_name": None}, "unnamed"),
    ]
    lines = make_df(
        spark,
        "order_lines",
        [
            make_order_line(line_id=n, **overrides)
            for n, (overrides, _) in enumerate(cases)
        ],
    )
    verdicts = [verdict for _, verdict in cases]
    assert collect_tuples(
        orders.classify_order_lines(lines), "line_id", "verdict"
    ) == list(enumerate(verdicts))
    assert orders.filter_demand_lines(
        lines, keep_unnamed=False
    ).count() == verdicts.count("demand")
    assert (
        orders.filter_demand_lines(lines, keep_unnamed=True).count()
        == verdicts.count("demand") + 1
    )


def test_legacy_and_current_sku_deduplicate_to_one_category_row(spark):
    rows = [
        ("90939-1", "B", "x"),
        ("91386-1", "A", "z"),
        ("91386-1", "A", "y"),
        (None, "Q", "q"),
        (None, None, "r"),
    ]
    staged = scope.stage_product_categories(make_df(spark, "product_categories", rows))
    assert collect_tuples(staged) == [
        (None, None, "r", "unknown"),
        ("91386-1", "A", "y", "A_y"),
    ]


def test_scope_matches_full_keys_case_insensitively_without_duplicating_rows(spark):
    inputs = Inputs(
        spark,
        product_categories=make_df(
            spark, "product_categories", [("A", "Foo", "Pods"), ("B", "Foo 2", "Pods")]
        ),
        forecast_scope=make_df(spark, "forecast_scope", [("FOO_PODS",), ("foo_pods",)]),
    )
    skus = make_df(spark, "sku string", [("A",), ("B",), ("C",)])
    assert collect_tuples(get_run_scope(inputs, SETTINGS).keep(skus)) == [("A",)]
    assert collect_tuples(
        get_run_scope(inputs, replace(SETTINGS, extra_scope=("Unknown",))).keep(skus)
    ) == [("A",), ("C",)]


def test_label_comes_from_the_latest_valid_line_with_nulls_last(spark):
    lines = [
        make_order_line(sku="A", order_date=day(1), product_title="new (6 PCS/C)"),
        make_order_line(
            sku="A",
            order_date=day(0),
            product_title="late",
            last_updated_at=make_timestamp(9),
        ),
        make_order_line(
            sku="A",
            order_date=None,
            product_title="undated",
            last_updated_at=make_timestamp(9),
        ),
        make_order_line(sku="A", order_date=day(2), product_title="Excise"),
        make_order_line(sku="B", product_title="a", last_updated_at=make_timestamp(1)),
        make_order_line(sku="B", product_title=None, last_updated_at=make_timestamp(2)),
        make_order_line(sku="B", product_title="z", last_updated_at=make_timestamp(2)),
        make_order_line(
            sku="B",
            product_title="z",
            sku_variant_title="v",
            last_updated_at=make_timestamp(2),
        ),
        make_order_line(
            sku="C",
            product_title="SOUR PEACH ICE",
            last_updated_at=datetime(1960, 1, 1),
        ),
        make_order_line(
            sku="C", product_title="SWEET", last_updated_at=datetime(1960, 1, 1)
        ),
        make_order_line(sku="D", product_title="Handling fee"),
        make_order_line(sku="E", order_date=None, product_title=None),
    ]
    inputs = make_label_inputs(spark, lines * 2)
    result = labels.sku_labels(
        inputs["order_lines"],
        scope.stage_product_categories(inputs["product_categories"]),
    )
    assert collect_tuples(result) == [
        ("A", "NEW (6 PCS/C)", 6, "FOO_Pods", None),
        ("B", "Z_V", 1, "unknown", make_timestamp(2)),
        ("C", "SWEET", 1, "unknown", datetime(1960, 1, 1)),
        ("E", None, 1, "unknown", None),
    ]


def test_late_arriving_line_overwrites_label_until_full_refresh(spark, warehouse):
    first_batch = [
        make_order_line(
            sku="A",
            order_date=day(5),
            product_title="new",
            last_updated_at=make_timestamp(1),
        ),
        make_order_line(
            sku="B", product_title="kept", last_updated_at=make_timestamp(2)
        ),
    ]
    second_batch = [
        make_order_line(
            sku="A",
            order_date=day(0),
            product_title="old",
            last_updated_at=make_timestamp(3),
        ),
        make_order_line(
            sku="C", product_title="same stamp", last_updated_at=make_timestamp(2)
        ),
    ]
    assert refresh_labels(make_label_inputs(spark, []), warehouse).count() == 0
    refresh_labels(make_label_inputs(spark, first_batch), warehouse)
    incremental = refresh_labels(
        make_label_inputs(spark, first_batch + second_batch), warehouse
    )
    rebuilt = refresh_labels(
        make_label_inputs(spark, first_batch + second_batch),
        warehouse,
        full_refresh=True,
    )
    assert collect_tuples(incremental, "sku", "sku_description") == [
        ("A", "OLD"),
        ("B", "KEPT"),
    ]
    assert collect_tuples(
        labels.detect_label_drift(incremental, rebuilt), "sku", "drift"
    ) == [("A", "label"), ("C", "missing")]


def test_restarted_run_does_not_refresh_the_labels_twice(spark, warehouse):
    lines = [
        make_order_line(
            order_date=day(5), product_title="new", last_updated_at=make_timestamp(1)
        ),
        make_order_line(
            order_date=day(0), product_title="old", last_updated_at=make_timestamp(3)
        ),
    ]
    for _ in range(2):
        assert collect_tuples(
            refresh_labels_once(make_label_inputs(spark, lines), warehouse),
            "sku_description",
        ) == [("NEW",)]
    lines.append(
        make_order_line(
            order_date=day(6), product_title="newer", last_updated_at=make_timestamp(4)
        )
    )
    assert collect_tuples(
        refresh_labels_once(make_label_inputs(spark, lines), warehouse),
        "sku_description",
    ) == [("NEWER",)]
