"""Tests for the stock jobs. All payloads and sheets, including the malformed ones, are synthetic."""

import json
from datetime import UTC, datetime, time

import pytest

from cartoncast import Inputs
from cartoncast.errors import EmptyResultError, SchemaMismatchError
from cartoncast.jobs import stock as jobs
from cartoncast.operators import stock
from cartoncast.sources.sheets import read_sheet
from tests.support import SETTINGS, day, make_df, make_order_line, collect_tuples

# Still the evening of day 20 in the shop's time zone.
RUN_INSTANT = datetime.combine(day(21), time(2, 30), UTC)


def make_product_payload(*variants, title="Pod", status="active") -> str:
    fields = ("sku", "inventory_item_id", "inventory_quantity")
    return json.dumps(
        {
            "title": title,
            "status": status,
            "variants": [dict(zip(fields, v)) for v in variants],
        }
    )


def level(item_id, available) -> str:
    return json.dumps(
        {"inventory_item_id": item_id, "location_id": "ignored", "available": available}
    )


def make_payload_inputs(spark, products, levels=(), **tables) -> Inputs:
    return Inputs(
        spark,
        product_payloads=make_df(spark, "product_payloads", enumerate(products)),
        level_payloads=make_df(spark, "level_payloads", enumerate(levels)),
        **{name: make_df(spark, name, rows) for name, rows in tables.items()},
    )


def test_malformed_payloads_are_skipped_and_reported(spark, warehouse, caplog):
    valid = make_product_payload(("é", 1, 2))
    malformed = [
        None,
        "",
        "null",
        "7",
        "<html>",
        valid[:-1],
        valid[:-3],
        f"[{valid}]",
        valid + "x",
        valid + "}",
        valid + valid,
    ]
    malformed += [
        valid.replace('"', "'"),
        '{"variants": {"sku": "A"}}',
        '{"variants": ""}',
    ]
    malformed += [
        make_product_payload(("A", 1, 2), ("B", invalid_id, 2))
        for invalid_id in ("1", 1.5, True, [1], 2**63)
    ]
    malformed += [
        valid + suffix
        for suffix in (
            ',"x":1',
            ',"is_whole":true} <html>',
            ',"content":' + valid,
            ',"mark"] <html>',
        )
    ]
    inputs = make_payload_inputs(
        spark, [f" {valid}\n", "{}", make_product_payload(), *malformed]
    )

    variants_df = stock.explode_product_variants(
        jobs.parsed(inputs, "product_payloads")
    )
    assert collect_tuples(variants_df) == [(0, 0, "Pod", "active", "é", None, 1, 2)]
    jobs.report_malformed_payloads(inputs, warehouse, "product_payloads")
    assert {
        row.body for row in warehouse["unreadable_payloads"].read().collect()
    } == set(malformed)
    assert f"{len(malformed)} payloads are unreadable" in caplog.text


def test_snapshot_deduplicates_items_and_falls_back_to_variant_quantity(spark):
    products = [
        make_product_payload(("none", 1, 9), (None, 2, 9), ("A", 1, 9), title=None),
        make_product_payload(
            ("B", 1, 9), ("A", 2, 9), ("", 3, 4), title="Second", status="draft"
        ),
        make_product_payload(("C", 4, 9), ("D", None, None), ("E", None, 9)),
    ]
    levels = [
        level(1, 5),
        level(1, 5),
        level(2, -1),
        level(4, None),
        level(None, 7),
        level(3, "7"),
        "{",
    ]
    snapshot_df = jobs.build_fetched_snapshot(
        make_payload_inputs(spark, products, levels), day(0)
    )
    assert collect_tuples(
        snapshot_df, "sku", "product_title", "sku_status", "inventory_qty"
    ) == [
        ("", "Second", "draft", 4),
        ("A", "Second", "active", 9),
        ("C", "Pod", "active", 0),
        ("D", "Pod", "active", 0),
    ]


def test_daily_job_overwrites_only_run_date_and_is_idempotent(spark, warehouse):
    lines = [
        make_order_line(order_date=day(n), net_qty=14, customer_name=None)
        for n in (5, 6, 19, 20)
    ]
    lines += [
        make_order_line(sku="B", order_date=day(10), net_qty=qty) for qty in (3, -3)
    ]
    history = [(day(19), "A", None, 1), (day(20), "stale", None, 1)]
    inputs = make_payload_inputs(
        spark,
        [make_product_payload(("A", 1, 10), ("B", 2, 5))],
        order_lines=lines,
        stock_history=history,
    )
    for _ in range(2):
        jobs.run_daily_stock(inputs, warehouse, RUN_INSTANT, SETTINGS)
    assert collect_tuples(warehouse["stock_history"].read()) == [
        (day(19), "A", None, 1, None, None, "given"),
        (day(20), "A", "active", 10, 2.0, 5.0, "daily"),
        (day(20), "B", "active", 5, 0.0, None, "daily"),
    ]
    assert collect_tuples(warehouse["daily_stock"].read(), "sku") == [("A",), ("B",)]


def test_updated_input_history_applies_except_on_daily_job_dates(spark, warehouse):
    inputs = make_payload_inputs(
        spark,
        [make_product_payload(("A", 1, 10))],
        order_lines=[],
        stock_history=[(day(19), "A", None, 1)],
    )
    jobs.run_daily_stock(inputs, warehouse, RUN_INSTANT, SETTINGS)
    updated_df = make_df(
        spark, "stock_history", [(day(n), "A", None, 0) for n in (19, 20, 21)]
    )
    history_df = jobs.read_stock_history(
        inputs.replacing(stock_history=updated_df), warehouse
    )
    assert collect_tuples(history_df, "snapshot_date", "inventory_qty") == [
        (day(19), 0),
        (day(20), 10),
        (day(21), 0),
    ]


@pytest.mark.parametrize(
    ("levels", "warns"),
    [([], True), (["<html>", level(7, 1)], True), ([level(1, None)], False)],
)
def test_daily_job_warns_and_continues_without_matching_stock_levels(
    spark, warehouse, caplog, levels, warns
):
    inputs = make_payload_inputs(
        spark, [make_product_payload(("A", 1, 10), ("B", 2, 5))], levels, order_lines=[]
    )
    assert jobs.run_daily_stock(inputs, warehouse, RUN_INSTANT, SETTINGS).count() == 2
    assert ("no stock level came" in caplog.text) == warns


def test_level_coverage_splits_stock_by_quantity_source(spark):
    variants = [
        ("all", 1, 9),
        ("all", 2, None),
        ("some", 3, 2),
        ("some", 4, -3),
        ("old", None, 6),
        ("old", 5, None),
    ]
    levels = [level(1, 5), level(1, -1), level(2, 7), level(3, None), level(None, 8)]
    assert collect_tuples(
        stock.compute_level_coverage(
            jobs.read_fetched_items(
                make_payload_inputs(spark, [make_product_payload(*variants)], levels)
            )
        )
    ) == [
        ("all", 2, 2, 11, 0, "levels", 5),
        ("old", 2, 0, 0, 6, "old_count", None),
        ("some", 2, 1, 0, -3, "mixed", 2),
    ]


def test_daily_job_writes_nothing_when_fetch_is_empty(spark, warehouse, tmp_path):
    with pytest.raises(EmptyResultError):
        jobs.run_daily_stock(
            make_payload_inputs(spark, ["<html>"]), warehouse, RUN_INSTANT, SETTINGS
        )
    assert not list(tmp_path.iterdir())


def test_backfill_inserts_minimum_readings_for_missing_dates_and_is_idempotent(
    spark, warehouse, tmp_path, caplog
):
    sheets = {
        "juice_log": [
            " Recording_date ,SKU ,Brand,Flavor, SHOP_QTY_merged",
            f"{day(0)}AM, 007 ,Foo,Mint,3.5",
            f"{day(0)}AM,B,Foo,Mint,-1",
            f"{day(1)}AM,C,Foo,Mint,0",
            f"{day(2)}AM,NaN,Foo,Mint,0",
        ],
        "disposable_log": [
            "Recording_date,SKU,Product Name ,PUBLISHED,SHOP_STOCK_merged,STOCK IN DAYS,v1.2 notes",
            f'{day(0)}AM,A,"two\n""lines""",,2.5,9,',
            f"{day(0)}PM,A,Pod,TRUE,8,1.5,",
            f"{day(0)}PM,A,Pod,FALSE,8,,",
            "2025-13-01AM,A,Pod,TRUE,0,0,",
        ],
        "house_log": [
            "Recording_date,OUR SKU,Product Title,qty_merged,STOCK_IN_DAYS",
            f'{day(3)}AM,D,Pod,"1,200",0',
        ],
    }
    for name, lines in sheets.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8-sig")
    paths = {name: str(tmp_path / name) for name in sheets}
    existing_row = (day(1), "other", None, 5)
    inputs = Inputs(
        spark, stock_history=make_df(spark, "stock_history", [existing_row])
    )

    new_rows = [
        (day(0), "007", None, 4, None, None),
        (day(0), "A", "TRUE", 2, None, 1.5),
        (day(0), "B", None, -1, None, 0),
    ]
    assert collect_tuples(jobs.run_backfill(inputs, warehouse, paths)) == new_rows
    assert "{'no_date': 1, 'no_quantity': 1, 'no_sku': 1}" in caplog.text
    history = warehouse["stock_history"]
    commit = history.last_commit()
    assert jobs.run_backfill(inputs, warehouse, paths).count() == 0
    assert history.last_commit() == commit and not history.unused_folders()
    assert collect_tuples(history.read()) == [
        *((*row, "backfill") for row in new_rows),
        (*existing_row, None, None, "given"),
    ]


def test_rejects_sheet_missing_required_column(spark, tmp_path):
    (tmp_path / "juice.csv").write_text("Recording_date,SKU\n")
    with pytest.raises(SchemaMismatchError, match="brand"):
        read_sheet(spark, str(tmp_path / "juice.csv"), "juice_log")


def test_stockout_lasts_across_days_without_readings(spark):
    readings = {
        "never": [0, None, 0],
        "again": [0, 5, 0, None, -1],
        "back": [0, 5],
        "90939": [5],
        "91386": [0],
    }
    rows = [
        (day(n), sku, None, qty)
        for sku in readings
        for n, qty in enumerate(readings[sku])
        if qty is not None
    ]
    assert collect_tuples(
        stock.compute_stockout_state(make_df(spark, "stock_history", rows * 2))
    ) == [
        ("91386", day(0), 0, 1, day(0)),
        ("again", day(4), -1, 3, day(2)),
        ("back", day(1), 5, 1, None),
        ("never", day(2), 0, 2, day(0)),
    ]
