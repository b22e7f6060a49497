"""Sensitivity analyses and backtests for imputation, input ceilings, output caps and model selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cartoncast.forecasters.baselines import BASELINES, NAIVE
from cartoncast.functions.forecasts import capped, is_extreme_miss, is_well_stocked
from cartoncast.functions.literals import literal, literal_list
from cartoncast.functions.numbers import round_to_nine_decimals
from cartoncast.operators.daily import in_stock_sales_rate_expr
from cartoncast.operators.evaluation import WAPE
from cartoncast.operators.ranking import with_quartile
from cartoncast.operators.vintages import with_winsor_reference
from cartoncast.operators.weekly import reference_quantile_expr, with_reference_qty
from cartoncast.operators.winners import best_models
from cartoncast.settings import Settings

# Candidate reference quantiles for the winsorization ceiling.
CEILING_QUANTILES = {"median": 0.5, "p75": 0.75, "max": 1.0}
# The legacy stock-out imputation used only the same weekday of the previous four weeks.
_SAME_WEEKDAY_LAGS = (7, 14, 21, 28)
# A forecast counts as lowered when the cap reduces it by more than this.
_CAP_TOLERANCE = 1e-6
# Cutoffs for the average demand interval (ADI) and the squared coefficient of variation of nonzero demand
# (Syntetos, Boylan and Croston, On the Categorization of Demand Patterns, 2005).
_SPORADIC_INTERVAL, _UNEVEN_VARIATION = 1.32, 0.49


def compare_ceiling_quantiles(
    complete_weeks: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the demand that winsorization would remove for each reference quantile, by SKU sales quartile."""
    multiple = literal(settings.input_cap_multiple)
    cap_exprs = [
        f"{multiple} * nullif({reference_quantile_expr(quantile)} OVER (PARTITION BY sku), 0) AS {kind}_cap"
        for kind, quantile in CEILING_QUANTILES.items()
    ]
    effect_structs = ", ".join(f"""named_struct(
            'reference_kind', {literal(kind)},
            'has_ceiling', count({kind}_cap) > 0,
            'removed_qty', sum(greatest(net_qty_unconstrained - {kind}_cap, 0))
        )""" for kind in CEILING_QUANTILES)
    sku_totals = (
        with_reference_qty(complete_weeks, settings)
        .selectExpr("*", *cap_exprs)
        .groupBy("sku")
        .agg(
            expr("sum(net_qty_raw) AS sold_qty"),
            expr("sum(net_qty_unconstrained) AS total_qty"),
            expr(f"array({effect_structs}) AS effects"),
        )
    )
    return (
        with_quartile(sku_totals, [desc("sold_qty"), "sku"])
        .selectExpr("quartile AS size_quartile", "total_qty", "inline(effects)")
        .groupBy("reference_kind", "size_quartile")
        .agg(
            expr("count(*) AS n_skus"),
            expr("count_if(NOT has_ceiling) AS n_without_ceiling"),
            expr("sum(total_qty) AS total_qty"),
            expr("sum(removed_qty) AS removed_qty"),
            expr("try_divide(sum(removed_qty), sum(total_qty)) AS removed_share"),
        )
    )


def compare_low_stock_rules(
    strict_daily: DataFrame, wide_daily: DataFrame
) -> DataFrame:
    """Compare low-stock days and demand per SKU under two definitions of a stock-out."""

    def aggregate_by_sku(daily: DataFrame) -> DataFrame:
        return daily.groupBy("sku").agg(
            expr("sum(net_qty_raw) AS raw_qty"),
            expr("count_if(is_low_stock) AS low_days"),
            expr("sum(net_qty_unconstrained) AS demand"),
        )

    return (
        aggregate_by_sku(strict_daily)
        .alias("strict")
        .join(aggregate_by_sku(wide_daily).alias("wide"), "sku")
        .selectExpr(
            "sku",
            "strict.raw_qty",
            "strict.low_days AS strict_low_days",
            "wide.low_days AS wide_low_days",
            "strict.demand AS strict_demand",
            "wide.demand AS wide_demand",
        )
    )


def compare_weekly_builds(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare stock-out days, demand and the winsorization reference per SKU between two weekly demand builds."""
    measures = {
        "low_days": "sum(low_stock_days)",
        "demand": "sum(net_qty_unconstrained)",
        "ref_p75": "max(winsor_ref_p75)",
    }
    builds = {"before": before, "after": after}
    before_agg, after_agg = (
        weekly.groupBy("sku").agg(
            *(
                expr(f"{agg_expr} AS {name}_{build}")
                for name, agg_expr in measures.items()
            )
        )
        for build, weekly in builds.items()
    )
    return before_agg.join(after_agg, "sku").select(
        "sku", *(f"{name}_{build}" for name in measures for build in builds)
    )


def imputation_backtest(spine: DataFrame) -> DataFrame:
    """Backtest all-days and same-weekday imputation on in-stock days, where actual demand is known."""
    over_clause = "OVER (PARTITION BY sku ORDER BY sales_date)"
    weekday_lag_exprs = [
        f"lag(stocked_qty, {lag}) {over_clause}" for lag in _SAME_WEEKDAY_LAGS
    ]
    weekday_sum = " + ".join(f"coalesce({qty}, 0)" for qty in weekday_lag_exprs)
    weekday_count = " + ".join(f"int({qty} IS NOT NULL)" for qty in weekday_lag_exprs)
    return (
        spine.selectExpr(
            "*",
            f"min(sales_date) {over_clause} AS first_sale_date",
            "CASE WHEN NOT is_low_stock THEN net_qty_raw END AS stocked_qty",
        )
        .selectExpr(
            "*",
            f"{in_stock_sales_rate_expr()} AS all_days",
            f"coalesce(try_divide({weekday_sum}, {weekday_count}), 0) AS same_weekday",
        )
        .filter("NOT is_low_stock AND NOT in_launch_window")
        .groupBy("sku")
        .agg(
            expr("count(*) AS n_test_days"),
            expr("sum(net_qty_raw) AS actual_qty"),
            expr("sum(all_days) AS all_days_qty"),
            expr("sum(same_weekday) AS weekday_qty"),
            expr("sqrt(avg(pow(all_days - net_qty_raw, 2))) AS all_days_rmse"),
            expr("sqrt(avg(pow(same_weekday - net_qty_raw, 2))) AS weekday_rmse"),
        )
    )


def run_rolling_backtest(weekly: DataFrame, settings: Settings) -> DataFrame:
    """Run a rolling-origin backtest of the naive baseline. Actuals come from ``lead`` to avoid a self-join."""
    lookback_weeks = BASELINES[NAIVE]
    window_spec = "PARTITION BY sku ORDER BY week_start"
    scoreable_qty_expr = (
        f"CASE WHEN {is_well_stocked(settings)} THEN net_qty_unconstrained END"
    )
    lead_exprs = ", ".join(
        f"lead(scoreable, {step + 1}) OVER ({window_spec})"
        for step in range(settings.horizon_weeks)
    )
    moving_avg_expr = f"avg(net_qty_unconstrained) OVER ({window_spec} ROWS {lookback_weeks - 1} PRECEDING)"
    return (
        weekly.withColumn("scoreable", expr(scoreable_qty_expr))
        .selectExpr(
            "sku",
            "week_start AS origin_week",
            f"row_number() OVER ({window_spec}) AS n_known",
            f"{capped(moving_avg_expr, literal(settings.output_cap_multiple))} AS predicted",
            f"array({lead_exprs}) AS next_weeks",
        )
        .filter(f"n_known >= {lookback_weeks}")
        .selectExpr("sku", "origin_week", "predicted", "explode(next_weeks) AS actual")
        .filter("actual IS NOT NULL")
        .groupBy("sku", "origin_week")
        .agg(
            expr("count(*) AS n_scored"),
            expr(
                f"count_if({is_extreme_miss('predicted', 'actual', settings)}) AS n_extreme"
            ),
            expr("sum(abs(predicted - actual)) AS abs_err"),
            expr("sum(actual) AS actual"),
        )
        .groupBy("origin_week")
        .agg(
            expr("count(*) AS n_skus"),
            expr("sum(n_scored) AS n_weeks_scored"),
            expr("sum(n_extreme) AS n_extreme_weeks"),
            expr(f"{WAPE} AS wape"),
        )
    )


def compare_output_caps(
    uncapped_forecasts: DataFrame, weekly: DataFrame, multiples: Sequence[int]
) -> DataFrame:
    """Measure how much each cap multiple would reduce each model's forecasts, without rerunning the models."""
    is_lowered = (
        f"forecast_value - cap_multiple * winsor_ref_p75 > {literal(_CAP_TOLERANCE)}"
    )
    return (
        with_winsor_reference(uncapped_forecasts, weekly)
        .selectExpr(
            "*",
            f"explode(CAST(array({literal_list(multiples)}) AS ARRAY<BIGINT>)) AS cap_multiple",
        )
        .groupBy("cap_multiple", "model_name", "sku")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"count_if({is_lowered}) AS n_lowered"),
            expr("sum(greatest(forecast_value, 0)) AS total_before"),
            expr(f"sum({capped('forecast_value', 'cap_multiple')}) AS total_after"),
        )
        .groupBy("cap_multiple", "model_name")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_lowered) AS n_lowered"),
            expr("count_if(n_lowered > 0) AS n_skus_lowered"),
            expr("sum(total_before) AS total_before"),
            expr("sum(total_after) AS total_after"),
        )
    )


def evaluate_calibration_gate(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Compare model selection with and without a minimum interval coverage rate. The naive baseline is exempt."""
    is_eligible = f"coverage_rate >= {literal(settings.min_coverage_rate)} OR model_name = {literal(NAIVE)}"
    candidates = metrics.selectExpr(
        "*", "explode(array(false, true)) AS is_gated"
    ).filter(f"NOT is_gated OR {is_eligible}")
    return (
        best_models(candidates, settings, by=["is_gated"])
        .groupBy("sku")
        .agg(
            expr("max(selected_model) FILTER (WHERE NOT is_gated) AS selected_model"),
            expr(
                f"coalesce(max(selected_model) FILTER (WHERE is_gated), {literal(NAIVE)}) AS gated_model"
            ),
            expr("max(total_actual) FILTER (WHERE NOT is_gated) AS total_actual"),
        )
        .groupBy("selected_model", "gated_model")
        .agg(expr("count(*) AS n_skus"), expr("sum(total_actual) AS total_actual"))
    )


def compare_winners_to_baselines(
    scored_weeks: DataFrame, winner_history: DataFrame, settings: Settings
) -> DataFrame:
    """Compare the accuracy of the stored winners with always using the fallback model or the naive baseline.

    A point-in-time join matches each week to the winners of the last evaluation before it, preventing leakage.
    Only SKU weeks forecast by all three strategies are counted, so the rows are comparable. ``n_skus_left_out``
    counts the scored SKUs with no such week.
    """
    evaluation_dates = winner_history.selectExpr(
        "collect_set(evaluation_run_date)"
    ).scalar()
    next_evaluation_expr = (
        "array_min(filter(cycles, cycle -> cycle > evaluation_run_date))"
    )
    winner_periods = winner_history.withColumn("cycles", evaluation_dates).selectExpr(
        "sku AS winner_for",
        "selected_model",
        "evaluation_run_date AS since",
        f"{next_evaluation_expr} AS until",
    )
    join_condition = expr(
        "sku = winner_for AND week_start > since AND (until IS NULL OR week_start <= until)"
    )
    strategies = {
        "winner": "selected_model",
        "fallback": literal(settings.fallback_model),
        "naive": literal(NAIVE),
    }
    outcome_structs = ", ".join(
        f"""struct({literal(strategy)} AS strategy,
            min(struct(abs_err, actual, is_extreme_week)) FILTER (WHERE model_name = {model}) AS outcome)"""
        for strategy, model in strategies.items()
    )
    return (
        scored_weeks.join(winner_periods, join_condition, "left")
        .groupBy("sku", "week_start")
        .agg(expr(f"array({outcome_structs}) AS outcomes"))
        .selectExpr(
            "sku",
            "forall(outcomes, each -> each.outcome IS NOT NULL) AS is_compared",
            "inline(outcomes)",
        )
        .groupBy("sku", "strategy")
        .agg(
            expr("count_if(is_compared) AS n_compared"),
            expr("count_if(is_compared AND outcome.is_extreme_week) AS n_extreme"),
            expr("sum(outcome.abs_err) FILTER (WHERE is_compared) AS abs_err"),
            expr("sum(outcome.actual) FILTER (WHERE is_compared) AS actual"),
        )
        .groupBy("strategy")
        .agg(
            expr("count_if(n_compared > 0) AS n_skus"),
            expr("count_if(n_compared = 0) AS n_skus_left_out"),
            expr("sum(n_compared) AS n_weeks"),
            expr("try_divide(sum(n_extreme), sum(n_compared)) AS extreme_week_rate"),
            expr(f"{WAPE} AS wape"),
        )
    )


def classify_demand_patterns(weekly: DataFrame) -> DataFrame:
    """Classify each SKU as smooth, erratic, intermittent or lumpy by its demand interval and variability."""
    demand_filter = "FILTER (WHERE net_qty_unconstrained > 0)"
    has_high_variation = (
        f"{round_to_nine_decimals('squared_variation')} >= {literal(_UNEVEN_VARIATION)}"
    )
    pattern_expr = f"""CASE
        WHEN n_selling_weeks = 0 THEN 'no demand'
        WHEN demand_interval >= {literal(_SPORADIC_INTERVAL)} THEN if({has_high_variation}, 'lumpy', 'intermittent')
        ELSE if({has_high_variation}, 'erratic', 'smooth')
    END"""
    cv_squared = f"var_pop(net_qty_unconstrained) {demand_filter} / pow(avg(net_qty_unconstrained) {demand_filter}, 2)"
    return (
        weekly.groupBy("sku")
        .agg(
            expr("count(*) AS n_weeks"),
            expr(f"count(*) {demand_filter} AS n_selling_weeks"),
            expr(f"try_divide(count(*), count(*) {demand_filter}) AS demand_interval"),
            expr(f"{cv_squared} AS squared_variation"),
        )
        .withColumn("pattern", expr(pattern_expr))
    )
