"""Aggregate weekly forecasts into base demand per SKU over the order window, for use by buyers.

Forecasts are aggregated once, to one total per SKU and model. A second aggregation by SKU produces the
chosen model, its total and the divergence between models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cartoncast.functions.forecasts import in_order_window
from cartoncast.functions.literals import literal
from cartoncast.functions.numbers import round_to_nine_decimals, round_half_away
from cartoncast.functions.products import business_sku, current_sku
from cartoncast.operators.winners import WINNER_EXTREME_RATE
from cartoncast.settings import Settings

# Placeholder model name for SKUs whose total is estimated from their run rate.
BOOTSTRAP = "bootstrap_weekly_avg"
# Labels for the divergence between model totals.
AGREE = "1 - models agree"
MEDIUM = "2 - medium"
DISAGREE = "3 - models disagree"
NOT_COMPARABLE = "n/a (single model)"


def compute_model_totals(current_forecasts: DataFrame, settings: Settings) -> DataFrame:
    """Sum forecasts over the order window by SKU and model. The total is null if no week is in the window."""
    window_filter = f"FILTER (WHERE {in_order_window('forecast_week_start', settings)})"
    return current_forecasts.groupBy("sku", "model_name").agg(
        expr("max(forecast_run_date) AS forecast_run_date"),
        expr(f"min(forecast_week_start) {window_filter} AS window_start_week"),
        expr(f"max(forecast_week_start) {window_filter} AS window_end_week"),
        expr(f"count(*) {window_filter} AS n_forecast_weeks"),
        expr(f"sum(forecast_value) {window_filter} AS model_total"),
    )


def choose_models(
    model_totals: DataFrame, winners: DataFrame, settings: Settings
) -> DataFrame:
    """Select the winning or fallback model for each forecast SKU, with its total and the model divergence.

    A model stays selected even if it has no forecast; ``forecast_total_qty`` is then null.
    """
    chosen_model_filter = "FILTER (WHERE model_name = chosen_model)"
    window_columns = (
        "forecast_run_date",
        "window_start_week",
        "window_end_week",
        "n_forecast_weeks",
    )
    choices = (
        model_totals.join(winners.select("sku", "selected_model"), "sku", "left")
        .selectExpr(
            "*",
            f"coalesce(selected_model, {literal(settings.fallback_model)}) AS chosen_model",
            "selected_model IS NULL AS is_fallback_model",
        )
        .groupBy("sku", "chosen_model", "is_fallback_model")
        .agg(
            *(
                expr(f"max({column}) {chosen_model_filter} AS {column}")
                for column in window_columns
            ),
            expr(
                f"{round_half_away(f'max(model_total) {chosen_model_filter}', 1)} AS forecast_total_qty"
            ),
            expr(
                "listagg(model_name, ',') WITHIN GROUP (ORDER BY model_name) AS available_models"
            ),
            *_model_spread_aggregates(),
        )
    )
    return _label_divergence(choices, settings)


def get_chosen_model_totals(choices: DataFrame) -> DataFrame:
    """Return the chosen model's order-window total per SKU, excluding null totals."""
    return choices.filter("forecast_total_qty IS NOT NULL").selectExpr(
        "sku",
        "chosen_model AS selected_model",
        "is_fallback_model",
        "forecast_run_date",
        "window_start_week",
        "window_end_week",
        "n_forecast_weeks",
        "forecast_total_qty",
    )


def dropped_skus(choices: DataFrame) -> DataFrame:
    """Return SKUs that are dropped because their chosen model has no forecast in the order window."""
    return choices.filter("forecast_total_qty IS NULL").select(
        "sku", "chosen_model", "is_fallback_model", "available_models"
    )


def model_divergence(model_totals: DataFrame, settings: Settings) -> DataFrame:
    """Measure the divergence between model totals per SKU, a warning signal that requires no actuals."""
    spread = (
        model_totals.filter("model_total IS NOT NULL")
        .groupBy("sku")
        .agg(*_model_spread_aggregates())
    )
    return _label_divergence(spread, settings)


def _model_spread_aggregates() -> list[Column]:
    return [
        expr("count(model_total) AS n_models_comparable"),
        expr("min(model_total) AS min_model_total"),
        expr("max(model_total) AS max_model_total"),
        expr(
            "try_divide(max(model_total) - min(model_total), avg(model_total)) AS divergence_ratio"
        ),
    ]


def _label_divergence(spread: DataFrame, settings: Settings) -> DataFrame:
    ratio = round_to_nine_decimals("divergence_ratio")
    label_expr = f"""CASE
        WHEN divergence_ratio IS NULL OR n_models_comparable < 2 THEN {literal(NOT_COMPARABLE)}
        WHEN {ratio} <= {literal(settings.divergence_low)} THEN {literal(AGREE)}
        WHEN {ratio} <= {literal(settings.divergence_high)} THEN {literal(MEDIUM)}
        ELSE {literal(DISAGREE)}
    END"""
    return spread.withColumn("model_divergence", expr(label_expr))


def compute_bootstrap_totals(
    histories: DataFrame, forecasts: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate totals from the weekly run rate for SKUs with recent sales but no forecasts."""
    return (
        histories.filter(_has_recent_sales(settings))
        .join(forecasts.select("sku").distinct(), "sku", "left_anti")
        .selectExpr(
            "sku",
            *(
                f"{value} AS {column}"
                for column, value in _bootstrap_columns(settings).items()
            ),
        )
    )


def _has_recent_sales(settings: Settings) -> str:
    return f"datediff({literal(settings.run_date)}, last_sale_date) < {7 * settings.activity_window_weeks}"


def _bootstrap_columns(settings: Settings) -> dict[str, str]:
    return {
        "selected_model": literal(BOOTSTRAP),
        "is_fallback_model": "true",
        "forecast_run_date": literal(settings.run_date),
        "n_forecast_weeks": f"bigint({settings.horizon_weeks})",
        "forecast_total_qty": round_half_away(
            f"weekly_run_rate * {settings.horizon_weeks}", 1
        ),
    }


def build_sku_demand_totals(
    choices: DataFrame, histories: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Combine chosen-model and bootstrap totals, in cartons and units, with SKU labels, age and model divergence.

    A single full outer join distinguishes forecast SKUs from bootstrap SKUs, so each input is read once.
    """
    has_forecast = "chosen_model IS NOT NULL"
    forecast_columns = {
        column: expr(f"if({has_forecast}, {column}, {bootstrap_value})")
        for column, bootstrap_value in _bootstrap_columns(settings).items()
    }
    age_weeks = f"datediff(coalesce(window_start_week, {literal(settings.run_date)}), first_sale_date) / 7"
    return (
        choices.selectExpr("*", "chosen_model AS selected_model")
        .join(histories, "sku", "full")
        .filter(
            f"if({has_forecast}, forecast_total_qty IS NOT NULL, {_has_recent_sales(settings)})"
        )
        .withColumns(forecast_columns)
        .join(labels, "sku", "left")
        .selectExpr(
            "sku",
            "sku_description",
            "brand_category_key",
            "selected_model",
            "is_fallback_model",
            "forecast_run_date",
            "window_start_week",
            "window_end_week",
            "n_forecast_weeks",
            "forecast_total_qty",
            "unit_conversion",
            f"{round_half_away('forecast_total_qty * unit_conversion', 1)} AS forecast_total_unit",
            "first_sale_date",
            f"{round_half_away(age_weeks, 1)} AS sku_age_weeks",
            "n_oos_days_total",
            "n_models_comparable",
            f"{round_half_away('divergence_ratio', 2)} AS model_divergence_ratio",
            f"coalesce(model_divergence, {literal(NOT_COMPARABLE)}) AS model_divergence",
        )
    )


def merge_listings(totals: DataFrame) -> DataFrame:
    """Compute base demand per business SKU by merging secondary listings into their base SKU.

    Columns that cannot be aggregated are taken from the listing with the highest demand.
    """
    aggregations = {
        "is_fallback_model": "bool_or(is_fallback_model)",
        "forecast_total_qty": round_half_away("sum(forecast_total_qty)", 1),
        "forecast_total_unit": round_half_away("sum(forecast_total_unit)", 1),
        "first_sale_date": "min(first_sale_date)",
        "sku_age_weeks": "max(sku_age_weeks)",
        "n_oos_days_total": "max(n_oos_days_total)",
    }
    columns = [column for column in totals.columns if column != "sku"]
    copied_columns = [column for column in columns if column not in aggregations]
    return (
        totals.withColumnRenamed("sku", "listed_sku")
        .groupBy(expr(f"{business_sku('listed_sku')} AS sku"))
        .agg(
            expr(
                "listagg(listed_sku, ' + ') WITHIN GROUP (ORDER BY listed_sku) AS sku_raw"
            ),
            expr("count(*) AS n_merged_skus"),
            expr(
                f"min_by(struct({', '.join(copied_columns)}), struct(-forecast_total_qty, listed_sku)) AS main"
            ),
            *(
                expr(f"{agg_expr} AS {column}")
                for column, agg_expr in aggregations.items()
            ),
        )
        .selectExpr(
            "sku",
            "sku_raw",
            "n_merged_skus",
            *(f"main.{c}" if c in copied_columns else c for c in columns),
        )
    )


def build_buyer_review_list(
    totals: DataFrame, winners: DataFrame, settings: Settings
) -> DataFrame:
    """List SKUs for review because their models diverge or their winning model has a high extreme-miss rate."""
    extreme_rates = winners.selectExpr(
        "sku", f"{WINNER_EXTREME_RATE} AS winner_extreme_rate"
    )
    has_high_miss_rate = f"winner_extreme_rate >= {literal(settings.hard_extreme_rate)}"
    has_high_divergence = f"model_divergence = {literal(DISAGREE)}"
    return (
        totals.join(extreme_rates, "sku", "left")
        .filter(f"{has_high_miss_rate} OR {has_high_divergence}")
        .selectExpr(
            "sku",
            "sku_description",
            "selected_model",
            "forecast_total_qty",
            "model_divergence",
            "winner_extreme_rate",
            f"if({has_high_miss_rate}, if({has_high_divergence}, 'both', 'hard'), 'disputed') AS reason",
        )
    )


def compare_demand_to_stock(
    base_demand: DataFrame, snapshot: DataFrame, settings: Settings
) -> DataFrame:
    """Join base demand to on-hand stock by business SKU and compute weeks of cover and the shortfall."""
    on_hand = snapshot.groupBy(expr(f"{business_sku(current_sku('sku'))} AS sku")).agg(
        expr("sum(inventory_qty) AS on_hand_qty")
    )
    weeks_of_cover = f"{settings.horizon_weeks}D * on_hand_qty / forecast_total_qty"
    return base_demand.join(on_hand, "sku", "left").selectExpr(
        "sku",
        "forecast_total_qty",
        "on_hand_qty",
        f"CASE WHEN forecast_total_qty > 0 THEN {weeks_of_cover} END AS weeks_of_cover",
        "if(on_hand_qty > forecast_total_qty, 0, forecast_total_qty - on_hand_qty) AS uncovered_qty",
    )
