"""Weekly demand aggregation, spike capping, and forecast eligibility.

Every step groups by SKU, so it reuses the partitioning of the daily rows without a shuffle. All series end
on the same day, so a SKU's last week is also the last week overall, which avoids a global aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.functions.dates import week_start
from cartoncast.functions.forecasts import is_well_stocked
from cartoncast.functions.literals import literal
from cartoncast.functions.numbers import round_half_away
from cartoncast.operators.joins import broadcast_if_small
from cartoncast.settings import Settings

IS_COMPLETE = "n_days = 7"
# Accuracy for percentile_approx: the rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 1000


def calendar_weeks(daily: DataFrame) -> DataFrame:
    """Aggregate daily demand by SKU and week, including the partial weeks at both ends of a series."""
    return daily.groupBy("sku", expr(f"{week_start('sales_date')} AS week_start")).agg(
        expr("sum(net_qty_raw) AS net_qty_raw"),
        expr("sum(net_qty_unconstrained) AS net_qty_unconstrained"),
        expr("count_if(is_low_stock) AS low_stock_days"),
        expr("count(*) AS n_days"),
        expr("min(sales_date) AS first_day"),
        expr("max(sales_date) FILTER (WHERE net_qty_raw > 0) AS last_sale_date"),
    )


def complete_weeks(weeks: DataFrame) -> DataFrame:
    """Filter to calendar weeks with all seven days, so that weekly totals are comparable."""
    return weeks.filter(IS_COMPLETE).select(
        "sku", "week_start", "net_qty_raw", "net_qty_unconstrained", "low_stock_days"
    )


def compute_calendar_row_counts(weeks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Derive row counts (``n_rows``) for daily demand by day and weekly demand by week from ``calendar_weeks``."""
    span_counts = broadcast_if_small(
        weeks.groupBy("first_day", "n_days").agg(expr("count(*) AS n_rows"))
    )
    return (
        span_counts.selectExpr(
            "explode(sequence(first_day, first_day + int(n_days - 1))) AS sales_date",
            "n_rows",
        ),
        span_counts.filter(IS_COMPLETE).selectExpr("first_day AS week_start", "n_rows"),
    )


def with_reference_qty(full_weeks: DataFrame, settings: Settings) -> DataFrame:
    """Add ``reference_qty``: demand for weeks eligible for the ceiling calculation, otherwise null."""
    sku_window = "OVER (PARTITION BY sku ORDER BY week_start)"
    is_eligible = f"row_number() {sku_window} > {settings.channel_fill_weeks} AND {is_well_stocked(settings)}"
    if settings.ceiling_blind_weeks:
        is_eligible += f" AND lead(week_start, {settings.ceiling_blind_weeks}) {sku_window} IS NOT NULL"
    return full_weeks.selectExpr(
        "*", f"CASE WHEN {is_eligible} THEN net_qty_unconstrained END AS reference_qty"
    )


def reference_quantile_expr(quantile: float, *, exact: bool = True) -> str:
    """Return a SQL aggregate for a discrete (non-interpolated) quantile of ``reference_qty``."""
    if exact:
        return f"percentile_disc({literal(quantile)}) WITHIN GROUP (ORDER BY reference_qty)"
    return f"percentile_approx(reference_qty, {literal(quantile)}, {QUANTILE_ACCURACY})"


def compute_spike_ceilings(full_weeks: DataFrame, settings: Settings) -> DataFrame:
    """Compute each SKU's reference demand quantile and the spike ceiling derived from it."""
    quantile_expr = reference_quantile_expr(
        settings.ceiling_quantile, exact=settings.exact_ceilings
    )
    sku_quantiles = (
        with_reference_qty(full_weeks, settings)
        .groupBy("sku")
        .agg(
            expr("count(reference_qty) AS n_reference_weeks"),
            expr(f"{quantile_expr} AS typical_qty"),
        )
    )
    return _with_ceiling(sku_quantiles, settings)


def weekly_demand(full_weeks: DataFrame, settings: Settings) -> DataFrame:
    """Build the training table for all models, with spikes capped at the ceiling and eligibility flags."""
    sku_window = "OVER (PARTITION BY sku)"
    quantile_expr = reference_quantile_expr(
        settings.ceiling_quantile, exact=settings.exact_ceilings
    )
    weeks_with_stats = with_reference_qty(full_weeks, settings).selectExpr(
        "*",
        f"{quantile_expr} {sku_window} AS typical_qty",
        f"count(*) {sku_window} AS n_complete_weeks",
        f"max(week_start) {sku_window} AS last_week",
        f"max(CASE WHEN net_qty_raw > 0 THEN week_start END) {sku_window} AS last_selling_week",
    )
    return _with_ceiling(weeks_with_stats, settings).selectExpr(
        "sku",
        "week_start",
        "net_qty_raw",
        f"{round_half_away('cap_qty', 1)} AS winsor_cap_qty",
        f"{round_half_away('ref_p75', 1)} AS winsor_ref_p75",
        "least(net_qty_unconstrained, cap_qty) AS net_qty_unconstrained",
        "low_stock_days",
        f"{_has_min_history(settings)} AS has_min_history",
        f"{_is_active(settings)} AS is_active",
    )


def sku_histories(weeks: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate ``calendar_weeks`` to one row per SKU with its age, stock-outs, run rate and lifecycle stage.

    A SKU is evaluable once its history spans two forecast horizons: one for training and one for the holdout.
    """
    stage_expr = f"""CASE
        WHEN NOT {_has_min_history(settings)} THEN 'bootstrap'
        WHEN NOT {_is_active(settings)} THEN 'inactive'
        WHEN n_complete_weeks < {2 * settings.horizon_weeks} THEN 'fallback'
        ELSE 'evaluable'
    END"""
    return (
        weeks.groupBy("sku")
        .agg(
            expr("min(first_day) AS first_sale_date"),
            expr("max(last_sale_date) AS last_sale_date"),
            expr("sum(low_stock_days) AS n_oos_days_total"),
            expr(f"count_if({IS_COMPLETE}) AS n_complete_weeks"),
            expr("avg(net_qty_unconstrained) AS weekly_run_rate"),
            expr(f"max(week_start) FILTER (WHERE {IS_COMPLETE}) AS last_week"),
            expr(
                f"max(week_start) FILTER (WHERE {IS_COMPLETE} AND net_qty_raw > 0) AS last_selling_week"
            ),
        )
        .withColumn("stage", expr(stage_expr))
        .drop("last_week", "last_selling_week")
    )


def _with_ceiling(df: DataFrame, settings: Settings) -> DataFrame:
    """Derive the ceiling from ``typical_qty``. Zero yields null to avoid zeroing out a sparse SKU's history."""
    return df.selectExpr(
        "* EXCEPT (typical_qty)",
        "nullif(typical_qty, 0) AS ref_p75",
        f"{literal(settings.input_cap_multiple)} * nullif(typical_qty, 0) AS cap_qty",
    )


def _has_min_history(settings: Settings) -> str:
    return f"(n_complete_weeks >= {settings.min_history_weeks})"


def _is_active(settings: Settings) -> str:
    return f"coalesce(datediff(last_week, last_selling_week) < {7 * settings.activity_window_weeks}, false)"
