"""Evaluate forecasts against actual weekly demand.

``by`` lists extra grouping columns, such as the holdout in a sweep, so that many model comparisons run as one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cartoncast.functions.forecasts import (
    capped,
    in_order_window,
    is_extreme_miss,
    is_well_stocked,
)
from cartoncast.functions.literals import literal
from cartoncast.functions.numbers import round_to_nine_decimals
from cartoncast.operators.ranking import with_row_number
from cartoncast.settings import Settings
from cartoncast.sources.scratch import materialize

WAPE = "try_divide(sum(abs_err), sum(actual))"


def filter_holdout_weeks(weekly: DataFrame, holdout_weeks: int) -> DataFrame:
    """Filter a stored weekly table to its last ``holdout_weeks`` weeks, keeping history out of the scoring join."""
    train_end_week = weekly.selectExpr(
        f"max(week_start) - {7 * holdout_weeks}"
    ).scalar()
    return weekly.filter(col("week_start") > train_end_week)


def get_first_forecast_week(forecasts: DataFrame) -> date:
    """Return the earliest forecast week, or ``date.max`` if there are no forecasts."""
    return forecasts.selectExpr("min(forecast_week_start)").first()[0] or date.max


def filter_weeks_from(weekly: DataFrame, first_week: date) -> DataFrame:
    """Keep weeks from ``first_week`` on. A literal bound allows predicate pushdown, shrinking the scoring join."""
    return weekly.filter(f"week_start >= {literal(first_week)}")


def score_weeks(
    forecasts: DataFrame,
    weekly: DataFrame,
    settings: Settings,
    by: Sequence[str] = (),
    *,
    partitioned: bool = False,
) -> DataFrame:
    """Join each forecast to its week's actual demand, cap it and compute its errors.

    Mostly out-of-stock weeks are excluded: their demand is imputed from a trailing mean, which would bias
    scores toward the naive model. The cap comes from the weekly rows, so forecasts need not be capped beforehand.

    Set ``partitioned`` if both sides are co-partitioned by SKU, to join without a shuffle. Each forecast is then
    compared with all weeks of its SKU, so pass only the holdout weeks.
    """
    actuals = weekly.filter(is_well_stocked(settings)).selectExpr(
        "sku",
        "week_start",
        "net_qty_unconstrained AS actual",
        "net_qty_raw AS actual_raw",
        "low_stock_days",
        "winsor_ref_p75",
    )
    in_interval = f"{round_to_nine_decimals('actual')} BETWEEN {round_to_nine_decimals('lower_bound')} AND {round_to_nine_decimals('upper_bound')}"
    if partitioned:
        # With the week as a second join key, Spark would shuffle both sides again.
        joined = forecasts.join(actuals.hint("shuffle_hash"), "sku")
        joined = joined.filter("datediff(forecast_week_start, week_start) = 0")
    else:
        joined = forecasts.withColumnRenamed("forecast_week_start", "week_start").join(
            actuals, ["sku", "week_start"]
        )
    return joined.withColumn(
        "predicted",
        expr(capped("forecast_value", literal(settings.output_cap_multiple))),
    ).selectExpr(
        *by,
        "model_name",
        "sku",
        "week_start",
        "actual",
        "actual_raw",
        "low_stock_days",
        "predicted",
        f"{in_order_window('week_start', settings)} AS in_order_window",
        "predicted - actual AS err",
        "abs(predicted - actual) AS abs_err",
        "try_divide(abs(predicted - actual), actual) AS ape",
        f"{in_interval} AS in_interval",
        "try_divide(upper_bound - lower_bound, predicted) AS rel_interval_width",
        f"{is_extreme_miss('predicted', 'actual', settings)} AS is_extreme_week",
    )


def model_metrics(
    scored: DataFrame, by: Sequence[str] = (), *, partitioned: bool = False
) -> DataFrame:
    """Compute accuracy and prediction interval metrics per model and SKU.

    A SKU has at most one scored row per ``by`` group, model and week. One shuffle by SKU therefore serves both
    this step and model selection, and it is skipped if the input is already ``partitioned`` by SKU.
    """
    total_actual = "sum(if(in_order_window, actual, 0))"
    total_forecast = "sum(if(in_order_window, predicted, 0))"
    # Each group has only a few weeks, so indexing a sorted array is much cheaper than Spark's percentile aggregate.
    widths = "sort_array(collect_list(rel_interval_width))"
    # Spark uses sort-based aggregation here, which is fastest with a high-cardinality key first.
    metrics = (
        (scored if partitioned else scored.repartition("sku"))
        .groupBy("sku", *by, "model_name")
        .agg(
            expr("count(*) AS n_weeks_scored"),
            expr("count_if(is_extreme_week) AS n_extreme_weeks"),
            expr("count_if(is_extreme_week) / count(*) AS extreme_week_rate"),
            expr(f"{total_actual} AS total_actual"),
            expr(f"{total_forecast} AS total_forecast"),
            expr(
                f"try_divide(abs({total_forecast} - {total_actual}), {total_actual}) AS total_abs_pct_err"
            ),
            expr("count_if(in_interval) / count(*) AS coverage_rate"),
            expr(
                f"get({widths}, int((count(rel_interval_width) - 1) DIV 2)) AS median_rel_interval_width"
            ),
            expr(f"{WAPE} AS wape"),
            expr("avg(abs_err) AS mae"),
            expr("sqrt(avg(err * err)) AS rmse"),
            expr("avg(ape) FILTER (WHERE actual > 0) AS mape"),
        )
    )
    key_columns = [*by, "model_name", "sku"]
    return metrics.select(*key_columns, *metrics.columns[len(key_columns) :])


def compute_accuracy_by_lead(
    forecasts: DataFrame, weekly: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each model's error and bias by forecast lead time in weeks."""
    return (
        score_weeks(forecasts, weekly, settings, by=["train_end_week"])
        .groupBy(
            "model_name",
            expr("datediff(week_start, train_end_week) DIV 7 AS lead_weeks"),
        )
        .agg(
            expr("count(*) AS n_weeks"),
            expr("count_if(is_extreme_week) / count(*) AS extreme_week_rate"),
            expr(f"{WAPE} AS wape"),
            expr("try_divide(sum(err), sum(actual)) AS bias"),
        )
    )


def compute_interval_calibration(
    forecasts: DataFrame, weekly: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the empirical coverage and median relative width of each model's prediction intervals.

    A model has too many rows for one task, so the exact median is computed with a distributed ranking.
    """
    scored = materialize(
        score_weeks(forecasts, weekly, settings, by=["upper_bound"]).selectExpr(
            "model_name",
            "sku",
            "week_start",
            "in_interval",
            "actual > upper_bound AS is_above",
            "rel_interval_width",
        ),
        "scored",
    )
    coverage = (
        scored.groupBy("model_name", "sku")
        .agg(
            expr("count(*) AS n_scored"),
            expr("count_if(in_interval) AS n_inside"),
            expr("count_if(is_above) AS n_above"),
        )
        .groupBy("model_name")
        .agg(
            expr("sum(n_scored) AS n_weeks"),
            expr("sum(n_inside) / sum(n_scored) AS coverage_rate"),
            expr("sum(n_above) / sum(n_scored) AS above_rate"),
            expr("count(*) AS n_skus"),
            expr(
                f"count_if(n_inside / n_scored < {literal(settings.min_coverage_rate)}) AS n_undercovered_skus"
            ),
        )
    )
    sort_columns = ["rel_interval_width", "sku", "week_start"]
    widths = scored.filter("rel_interval_width IS NOT NULL").select(
        "model_name", *sort_columns
    )
    medians = (
        with_row_number(widths, sort_columns, by=["model_name"])
        .filter("position = (group_size + 1) DIV 2")
        .selectExpr("model_name", "rel_interval_width AS median_rel_interval_width")
    )
    return coverage.join(medians, "model_name", "left").select(
        "model_name",
        "n_weeks",
        "coverage_rate",
        "above_rate",
        "median_rel_interval_width",
        "n_skus",
        "n_undercovered_skus",
    )
