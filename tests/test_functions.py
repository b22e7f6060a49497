"""Test row-level SQL expressions on handcrafted values. The unusual and malformed strings are synthetic."""

from datetime import date, datetime

import pytest

from cartoncast import Settings
from cartoncast.functions import numbers, products, text
from cartoncast.functions.literals import literal
from tests.support import make_df


def assert_expression_results(spark, schema: str, expression: str, cases: dict) -> None:
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = make_df(spark, schema, inputs).selectExpr(expression).collect()
    assert dict(zip(cases, (row[0] for row in results))) == cases


def test_current_sku_replaces_only_leading_legacy_prefix(spark):
    cases = {
        "90939-1": "91386-1",
        "90939": "91386",
        "1-90939": "1-90939",
        " 90939": " 90939",
        "": "",
        None: None,
    }
    assert_expression_results(spark, "sku string", products.current_sku("sku"), cases)


def test_business_sku_strips_exactly_one_listing_suffix(spark):
    cases = {
        "A-LK": "A",
        "A-LK-LK": "A-LK",
        "A-lk": "A-lk",
        "A-LK2": "A-LK2",
        "A-LK\n": "A-LK\n",
        "-LK": "",
    }
    assert_expression_results(spark, "sku string", products.business_sku("sku"), cases)


def test_brand_category_key_normalizes_brand_and_preserves_category(spark):
    cases = {
        ("LKFoo (a) [b])", "Pods"): "FOO_Pods",
        ("xLKFoo", "Pods"): "XLKFOO_Pods",
        ("(x)LKFoo", "Pods"): "LKFOO_Pods",
        ("\tbrévane  duo (open", " pods"): "BRÉVANE  DUO (OPEN_ pods",
        (None, "Pods"): "unknown",
        ("Foo", None): "unknown",
    }
    assert_expression_results(
        spark,
        "brand string, category string",
        products.brand_category_key("brand", "category"),
        cases,
    )


def test_unit_conversion_uses_first_pack_size_in_title(spark):
    cases = {
        "Pod (10 PCS/C)": 10,
        "Pod ( 5\tpc/c) (7 PCS/C)": 5,
        "Pod (4PCS/CTN)": 4,
        "Pod (0 PCS/C)": 0,
        "Pod (5 PACK)": 1,
        "Pod (99999999999999999999 PCS/C)": 1,
        "x" * 100_000 + "(3 PC/C)": 3,
        None: 1,
    }
    assert_expression_results(
        spark, "title string", products.unit_conversion("title"), cases
    )


def test_sku_description_omits_blank_variant(spark):
    cases = {
        (" pod\t", " crème "): "POD_CRÈME",
        ("pod", None): "POD",
        ("pod", " \t"): "POD",
        (None, "x"): None,
    }
    assert_expression_results(
        spark,
        "title string, variant string",
        products.sku_description("title", "variant"),
        cases,
    )


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    cases = {"\t2.5 ": 2.5, "-1e2": -100.0, "+.5": 0.5, "7.": 7.0}
    cases |= dict.fromkeys(
        ["1,200", "n/a", "", "NaN", "Infinity", "1e999", "1d", "0x10", "1 2", None]
    )
    assert_expression_results(spark, "cell string", text.parse_number("cell"), cases)


def test_parse_leading_date_accepts_only_valid_dates(spark):
    cases = {"2025-08-14AM": date(2025, 8, 14), "2024-02-29 14:05": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        [
            "2025-09-31AM",
            "2025-8-4AM",
            " 2025-08-14",
            "0000-01-01",
            "2025",
            "Date",
            None,
        ]
    )
    assert_expression_results(
        spark, "cell string", text.parse_leading_date("cell"), cases
    )


def test_round_half_away_tolerates_floating_point_error(spark):
    cases = {
        0.25: 0.3,
        0.25 - 1e-12: 0.3,
        0.25 - 1e-7: 0.2,
        -0.25 + 1e-12: -0.3,
        12345678.25: 12345678.3,
    }
    assert_expression_results(
        spark,
        "x double",
        numbers.round_half_away("x", 1),
        cases | {1e300: 1e300, None: None},
    )


def test_sql_literals_round_trip(spark):
    values = ["it's", "a\\b", "${spark.app.name}", "", 0.1, 1e-12, 7]
    values += [date(2025, 1, 2), datetime(2025, 3, 9, 2, 30, 0, 1)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize(
    "values",
    [
        {"horizon_weeks": 0},
        {"holdout_weeks": -1},
        {"confidence_level": 1.0},
        {"models": ("a", "a")},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        Settings(date(2025, 1, 1), **values)
