"""Data quality checks that count violations in a single pass and return the failing records on demand."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.functions.dates import is_monday
from cartoncast.functions.literals import literal, literal_list
from cartoncast.functions.numbers import round_to_nine_decimals
from cartoncast.operators.winners import SALES_CATEGORIES

_PERIOD_RANGE_AGGS = (
    "min(first_period) AS first_period",
    "max(last_period) AS last_period",
)


@dataclass(frozen=True)
class Check:
    """A data quality rule, defined by a SQL predicate that is true when a row, key or series violates it."""

    name: str
    level: Literal["row", "key", "series"]
    fails: str
    # A blocking check fails the job; a non-blocking check is only reported.
    blocking: bool = True


def not_null(*columns: str) -> Check:
    """Check that none of the given columns is null."""
    return Check(
        "not_null", "row", " OR ".join(f"{column} IS NULL" for column in columns)
    )


def accepted_values(column: str, values: Iterable[str]) -> Check:
    """Check that the column is null or one of the given values."""
    return Check("accepted_values", "row", f"{column} NOT IN ({literal_list(values)})")


def monday_start(column: str) -> Check:
    """Check that every week starts on a Monday."""
    return Check("monday_start", "row", f"NOT {is_monday(column)}")


def non_negative(column: str) -> Check:
    """Check that no value is negative. Non-blocking, because returns can legitimately exceed sales."""
    return Check(
        "non_negative",
        "row",
        f"{column} < 0 AND {round_to_nine_decimals(column)} < 0",
        blocking=False,
    )


def unique() -> Check:
    """Check that there are no duplicate keys."""
    return Check("unique", "key", "n_rows > n_keys")


def no_gaps(step_days: int) -> Check:
    """Check that the row count of each series equals the number of periods in its date range."""
    return Check(
        "no_gaps",
        "series",
        f"n_rows != datediff(last_period, first_period) DIV {step_days} + 1",
    )


@dataclass(frozen=True)
class CheckSuite:
    """Checks for one table, whose key is the series column plus the optional period column."""

    table_name: str
    checks: tuple[Check, ...]
    period: str | None = None
    series: str = "sku"

    def summary(self, df: DataFrame, *, quick: bool = False) -> DataFrame:
        """Return one row per check with its violation count.

        With ``quick``, each 64-day block of a series is shuffled as one bitmap instead of one row per key.
        Pass/fail results are the same, but duplicate keys within a block count as a single violation.
        """
        return (
            self.digest_summary(self.digest(df))
            if quick and self.period
            else self._summary(self._keys(df))
        )

    def violations(self, df: DataFrame, check_name: str) -> DataFrame:
        """Return the rows, keys or series that fail the named check."""
        check = {check.name: check for check in self.checks}[check_name]
        if check.level != "row":
            df = (
                self._keys(df) if check.level == "key" else self._series(self._keys(df))
            )
        return df.filter(check.fails).drop(
            "n_keys", *(f"n_{suite_check.name}" for suite_check in self.checks)
        )

    def digest(self, df: DataFrame) -> DataFrame:
        """Aggregate the table in one scan to counts and a date bitmap per 64-day block of each series.

        This is enough to evaluate every check on a passing table. Rows that fail a non-blocking check are
        retained separately, as JSON in ``tolerated_row``.
        """
        epoch_day = f"unix_date({self.period})"
        fails_non_blocking = " OR ".join(
            ["false", *(check.fails for check in self.tolerant_checks)]
        )
        df = df.selectExpr(
            "*", f"if({fails_non_blocking}, to_json(struct(*)), NULL) AS tolerated_row"
        )
        period_range = [
            f"min({self.period}) AS first_period",
            f"max({self.period}) AS last_period",
        ]
        day_bitmap = f"bit_or(shiftleft(1L, pmod({epoch_day}, 64))) AS days"
        by = [self.series, f"shiftright({epoch_day}, 6) AS block", "tolerated_row"]
        return self._roll_up(df, "row", by, [day_bitmap, *period_range])

    def digest_summary(self, digest: DataFrame) -> DataFrame:
        """Compute the quick ``summary`` of a table from its digest."""
        n_keys = "coalesce(bit_count(bit_or(days)), 1) AS n_keys"
        blocks = self._roll_up(
            digest.repartition(self.series),
            "block",
            [self.series, "block"],
            [n_keys, *_PERIOD_RANGE_AGGS],
        )
        return self._summary(blocks)

    @property
    def tolerant_checks(self) -> list[Check]:
        """The non-blocking row-level checks whose failing rows are retained in a digest."""
        return [
            check
            for check in self.checks
            if self.period and check.level == "row" and not check.blocking
        ]

    def _summary(self, groups: DataFrame) -> DataFrame:
        totals = (
            self._roll_up(self._series(groups), "series")
            if self.period
            else self._roll_up(groups, "key")
        )
        counts = ", ".join(
            f"{literal(check.name)}, coalesce(n_{check.name}, 0)"
            for check in self.checks
        )
        return totals.selectExpr(
            "n_rows", f"explode(map({counts})) AS (check_name, n_violations)"
        ).selectExpr(
            f"{literal(self.table_name)} AS table_name",
            "check_name",
            "coalesce(n_rows, 0) AS n_rows",
            "n_violations",
            "n_violations = 0 AS passed",
        )

    def _keys(self, df: DataFrame) -> DataFrame:
        if not self.period:
            return self._roll_up(df, "row", [self.series], ["1 AS n_keys"])
        period_range = [
            f"{self.period} AS first_period",
            f"{self.period} AS last_period",
        ]
        return self._roll_up(
            df, "row", [self.series, self.period], ["1 AS n_keys", *period_range]
        )

    def _series(self, groups: DataFrame) -> DataFrame:
        return self._roll_up(groups, "key", [self.series], _PERIOD_RANGE_AGGS)

    def _roll_up(
        self,
        df: DataFrame,
        level: str,
        by: Iterable[str] = (),
        extra_aggs: Iterable[str] = (),
    ) -> DataFrame:
        """Aggregate one level, counting its violations and summing the counts from lower levels."""
        aggregates = [
            "count(*) AS n_rows" if level == "row" else "sum(n_rows) AS n_rows",
            *extra_aggs,
        ]
        for check in self.checks:
            count_column = f"n_{check.name}"
            if check.level == level:
                aggregates.append(f"count_if({check.fails}) AS {count_column}")
            elif count_column in df.columns:
                aggregates.append(f"sum({count_column}) AS {count_column}")
        return df.groupBy(*map(expr, by)).agg(*map(expr, aggregates))


LABEL_CHECKS = CheckSuite("sku_labels", (not_null("sku"), unique()))
LOW_STOCK_CHECKS = CheckSuite("low_stock_days", (unique(),), period="inventory_date")
DAILY_CHECKS = CheckSuite(
    "daily_demand",
    (
        not_null("sku", "sales_date"),
        unique(),
        no_gaps(1),
        non_negative("net_qty_unconstrained"),
    ),
    period="sales_date",
)
WEEKLY_CHECKS = CheckSuite(
    "weekly_demand",
    (
        not_null("sku", "week_start"),
        unique(),
        no_gaps(7),
        non_negative("net_qty_unconstrained"),
        monday_start("week_start"),
    ),
    period="week_start",
)
WINNER_CHECKS = CheckSuite(
    "model_winners",
    (not_null("sku"), unique(), accepted_values("sales_category", SALES_CATEGORIES)),
)
BASE_DEMAND_CHECKS = CheckSuite("base_demand", (not_null("sku"), unique()))

# Column-level checks for the raw tables, as (table, column, check).
SOURCE_CHECKS = (
    ("order_lines", "sku", not_null("sku")),
    ("order_lines", "order_date", not_null("order_date")),
    ("order_lines", "net_qty", not_null("net_qty")),
    ("order_lines", "line_id", unique()),
    ("product_categories", "sku", not_null("sku")),
    ("product_categories", "sku", unique()),
    (
        "stock_history",
        "sku_status",
        accepted_values("sku_status", ("active", "draft", "archived")),
    ),
    ("forecast_vintages", "sku", not_null("sku")),
)


def check_column(
    df: DataFrame, table_name: str, column: str, check: Check
) -> DataFrame:
    """Return one summary row counting the rows and distinct column values that fail the check."""
    if check.level == "row":
        # All valid rows collapse into one group, so only invalid values are shuffled.
        by = [
            expr(f"CASE WHEN {check.fails} THEN {column} END AS value"),
            expr(f"{check.fails} AS is_bad"),
        ]
        value_counts = df.groupBy(*by).agg(expr("count(*) AS n_rows"))
    else:
        value_counts = (
            df.groupBy(expr(f"{column} AS value"))
            .agg(expr("count(*) AS n_rows"), expr("1 AS n_keys"))
            .withColumn("is_bad", expr(f"value IS NOT NULL AND {check.fails}"))
        )
    return value_counts.selectExpr(
        f"{literal(table_name)} AS table_name",
        f"{literal(column)} AS column_name",
        f"{literal(check.name)} AS check_name",
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(n_rows) FILTER (WHERE is_bad), 0) AS n_bad_rows",
        "count(value) FILTER (WHERE is_bad) AS n_bad_values",
    )
