"""Generate small synthetic raw tables with ties, nulls, boundary values and malformed text.

Run ``python -m tests.awkward_tables FOLDER [SEED]``, then compare every query with its reference SQL on them:
``python -m pytest tests/test_against_sql.py --tables FOLDER``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartoncast.session import build_session
from cartoncast.sources.schemas import RAW_TABLE_SCHEMAS

TODAY = date(2026, 3, 4)
SKUS = [f"S{n}" for n in range(30)] + [
    "",
    " S1",
    "None",
    "none",
    "007",
    "é",
    "S0-STH",
    "90939-1",
    "91386-1",
]
SKUS += ["S1-LK", "S1-LK-LK", "S2-LK", "S3-lk", "X-LK", "-LK", "90939-2-LK"]
TITLES = [
    "Pod (5 PCS/C)",
    "pod ( 12 pc/c)\t",
    "SOUR PEACH ICE",
    "Crème (0 PCS/C)",
    "",
] * 5
TITLES += [None, "Coffee", "RMA 7", "Karma", "Marketing"]
CUSTOMERS = ["Kiosk"] * 20 + [None, "VYRNO 1", "vyrno", "Staff Account"]
CELLS = [
    "0",
    "-1",
    "2.5",
    "3.5",
    "0.5",
    "-0.5",
    " 4\t",
    "1e1",
    "1,200",
    "",
    "inf",
    None,
]
MODELS = ["ext_foundation", "ext_other", "naive_4wk_avg", "a/b é", ""]
FORECAST_VALUES = [
    [7.0],
    [10.5],
    [14.0],
    [0.0],
    [0.025, 5.0, -1.0, 1e12],
    [21.0] * 9 + [nan, inf, None],
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write all raw tables as Parquet files. Requires an active Spark session."""
    rng = Random(seed)
    choice = rng.choice
    brands = ["Foo", "LKfoo (x)", "\tFOO [y])", "Foo", "Mossvane", "Bar", None]
    run_dates = [TODAY - timedelta(days) for days in (90, 60, 30, 1)]
    tables = {
        "order_lines": _generate_order_lines(rng),
        "product_categories": [
            (sku, choice(brands), choice(["Pods", "PODS", "Pods", "e-liquid", None]))
            for sku in [*SKUS, None]
            for _ in range(choice([0, 1, 1, 1, 2]))
        ],
        "forecast_scope": [("foo_pods",), ("FOO_PODS",), ("Unknown",), ("BAR",)],
        "stock_history": _generate_stock_history(rng),
        "product_payloads": enumerate(
            _generate_payload(rng, _generate_product(rng)) for _ in range(60)
        ),
        "level_payloads": enumerate(
            _generate_payload(rng, _generate_inventory_level(rng)) for _ in range(150)
        ),
        "juice_log": _generate_sheet_rows(rng, brands, TITLES, CELLS),
        "disposable_log": _generate_sheet_rows(
            rng, TITLES, ["TRUE", "FALSE", None], CELLS, CELLS
        ),
        "house_log": _generate_sheet_rows(rng, TITLES, CELLS, CELLS),
        "forecast_vintages": _generate_forecasts(rng),
        "winner_history": [
            (sku, run, 10, choice(MODELS))
            for sku in SKUS
            for run in run_dates
            if rng.random() < 0.6
        ],
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(RAW_TABLE_SCHEMAS[name]))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.03 else value


def _generate_order_lines(rng: Random) -> Iterator[tuple]:
    min_age = rng.randrange(4)
    for sku in [*SKUS, None]:
        max_age = rng.choice([4, 12, 20, 31, 45, 80, 100, 150, 260, 260, 260, 260])
        ages = range(
            min(rng.choice([min_age] * 6 + [62, 63, 70]), max_age), max_age + 1
        )
        quantities = rng.choice([[1], [2], [1, 2, 0], [5, 5, 90], [-3, 1], [-1]])
        density = rng.choice([1, 1, 0.5, 0.05])
        for age in (age for age in ages if rng.random() < density):
            order_date = TODAY - timedelta(age)
            timestamp = datetime.combine(
                order_date + timedelta(rng.choice([0, 0, 0, 1, age])),
                time(rng.choice([0, 9])),
            )
            text_fields = (
                rng.choice(TITLES),
                rng.choice([None, "", " a", "b"]),
                rng.choice(CUSTOMERS),
            )
            if density == 1 and len(quantities) == 1:
                yield age, order_date, sku, TITLES[0], None, CUSTOMERS[0], quantities[
                    0
                ], None, None, timestamp
                continue
            order_date, qty, timestamp = (
                _maybe_null(rng, value)
                for value in (order_date, rng.choice(quantities), timestamp)
            )
            cancel_date = rng.choice([None] * 30 + [TODAY])
            yield from [
                (age, order_date, sku, *text_fields, qty, None, cancel_date, timestamp)
            ] * rng.choice([1, 1, 1, 2])


def _generate_stock_history(rng: Random) -> Iterator[tuple]:
    days = [TODAY - timedelta(age) for age in range(-5, 280) if rng.random() < 0.85]
    for sku in SKUS:
        stock_levels = rng.choice([[9], [9] * 9 + [0], [0, -2, 4], [0]])
        for day in days:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                status = rng.choice(["active", "Active", "", None])
                rate = rng.choice([1.0, 1.0, nan, None])
                yield day, sku, status, rng.choice(stock_levels), rate, rng.choice(
                    [9.0] * 6 + [1.0, -1.0, nan, None]
                )


def _generate_product(rng: Random) -> dict:
    variants = [
        {
            "sku": rng.choice([*SKUS, None]),
            "inventory_item_id": _generate_item_id(rng),
            "inventory_quantity": _generate_quantity(rng),
        }
        for _ in range(rng.randrange(4))
    ]
    return {
        "title": rng.choice(TITLES),
        "status": rng.choice(["active", "draft", None]),
        "variants": variants,
    }


def _generate_inventory_level(rng: Random) -> dict:
    return {
        "inventory_item_id": _generate_item_id(rng),
        "available": _generate_quantity(rng),
    }


def _generate_item_id(rng: Random) -> int | None:
    return _maybe_null(rng, rng.randrange(90))


def _generate_quantity(rng: Random) -> object:
    return rng.choice([0, 7, -2, 30, None] * 4 + ["7", 1.5])


def _generate_payload(rng: Random, content: dict) -> str | None:
    body = json.dumps(content)
    return rng.choice([body] * 20 + [body[:-1], f"[{body}]", body + "x", "", None])


def _generate_sheet_rows(rng: Random, *column_choices: list) -> Iterator[tuple]:
    for line_no in range(1500):
        timestamp = rng.choice(
            [f"{TODAY - timedelta(rng.randrange(90))}AM"] * 9 + ["2026-02-30PM", None]
        )
        yield line_no, timestamp, rng.choice([*SKUS, "NaN", None]), *map(
            rng.choice, column_choices
        )


def _generate_forecasts(rng: Random) -> Iterator[tuple]:
    last_week = date(2026, 2, 23)
    runs = [
        (TODAY - timedelta(age), last_week - timedelta(weeks=n))
        for age, n in [(80, 12), (1, 10), (0, 0), (-1, 0)]
    ]
    for model in MODELS:
        for run_date, train_end in rng.sample(runs, 3):
            for sku in rng.sample([*SKUS, "unsold", None], 28):
                values = rng.choice(FORECAST_VALUES)
                for step in rng.choice([range(1, 11), range(14), range(11, 14)]):
                    week = _maybe_null(
                        rng, train_end + timedelta(7 * step - (rng.random() < 0.03))
                    )
                    for _ in range(rng.choice([0] + [1] * 12 + [2])):
                        yield model, sku, week, rng.choice(
                            values
                        ), 0.0, 14.0, 0.9, run_date, train_end


if __name__ == "__main__":
    build_session("local[1]")
    write_edge_case_tables(
        Path(sys.argv[1]), int(sys.argv[2]) if len(sys.argv) > 2 else 0
    )
