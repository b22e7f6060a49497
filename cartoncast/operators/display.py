"""The dashboard view: actuals and every model's forecasts on one time axis.

The query is built as a SQL string so that a run can publish it as a view definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartoncast.functions.products import business_sku

DISPLAY_COLUMNS = {
    "model_name": "model_name",
    "sku": "sku",
    "sku_description": "sku_description",
    "selected_model": "selected_model",
    "ds": "week_start",
    "actual": "try_multiply(net_qty_raw, units)",
    "actual_unconstrained": "net_qty_unconstrained * units",
    "low_stock_days": "low_stock_days",
    "winsor_cap_qty": "winsor_cap_qty * units",
    "forecast_value": "forecast.forecast_value * units",
    "lower_bound": "forecast.lower_bound * units",
    "upper_bound": "forecast.upper_bound * units",
    "unit_conversion": "unit_conversion",
    "confidence_level": "forecast.confidence_level",
    "forecast_run_date": "forecast.forecast_run_date",
    "train_end_week": "forecast.train_end_week",
    "period": "if(net_qty_raw IS NULL, 'forecast only', if(forecast IS NULL, 'train (history)', 'test (holdout)'))",
}


def forecast_display(
    forecasts: DataFrame,
    weekly: DataFrame,
    labels: DataFrame,
    base_demand: DataFrame,
    *,
    match_business_sku: bool = False,
) -> DataFrame:
    """Return one row per model, SKU and week, in individual units. Actuals are repeated for every model.

    A secondary listing has no row of its own in base demand; with ``match_business_sku`` it uses the selected
    model of its base SKU.
    """
    query = build_display_query(
        "{current}",
        "{weekly}",
        "{labels}",
        "{base_demand}",
        match_business_sku=match_business_sku,
    )
    return forecasts.sparkSession.sql(
        query, current=forecasts, weekly=weekly, labels=labels, base_demand=base_demand
    )


def build_display_query(
    forecasts: str,
    weekly: str,
    labels: str,
    base_demand: str,
    *,
    match_business_sku: bool = False,
) -> str:
    """Build the ``forecast_display`` SQL query for the given table names.

    Each week's forecasts are collected into a map keyed by model, so the joins process one row per SKU and
    week. Rows are exploded by model only after the joins.
    """
    columns = ",\n    ".join(
        f"{expr} AS {name}" for name, expr in DISPLAY_COLUMNS.items()
    )
    return f"""WITH forecasts AS (
    SELECT sku, forecast_week_start AS week_start, map_from_entries(collect_list(struct(model_name, struct(
        forecast_value, lower_bound, upper_bound, confidence_level, forecast_run_date, train_end_week
    )))) AS by_model
    FROM {forecasts}
    GROUP BY sku, forecast_week_start
), weeks AS (
    SELECT *, coalesce(unit_conversion, 1) AS units, (SELECT collect_set(model_name) FROM {forecasts}) AS all_models
    FROM {weekly}
    FULL JOIN forecasts USING (sku, week_start)
    LEFT JOIN {labels} USING (sku)
    LEFT JOIN (SELECT sku AS selected_for, selected_model FROM {base_demand})
        ON selected_for = {business_sku("sku") if match_business_sku else "sku"}
), model_weeks AS (
    SELECT *, try_element_at(by_model, model_name) AS forecast
    FROM weeks LATERAL VIEW explode(if(net_qty_raw IS NULL, map_keys(by_model), all_models)) AS model_name
)
SELECT
    {columns}
FROM model_weeks"""
