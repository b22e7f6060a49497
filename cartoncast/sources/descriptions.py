"""Column descriptions, stored as column comments. A column name has the same meaning in every table."""

COLUMN_DESCRIPTIONS = {
    "sku": "Stock keeping unit, the identity of a demand series.",
    "sku_description": "Title and variant of the SKU's latest order line; for display only.",
    "unit_conversion": "Single units per carton.",
    "brand_category_key": "Product range, BRAND_category, or 'unknown'.",
    "last_updated_at": "Last change, in UTC, of the order line that the label comes from.",
    "latest": "Age, title and variant of the SKU's latest order line, in the order in which lines compete.",
    "sales_date": "Order day.",
    "week_start": "Monday of the week.",
    "net_qty": "Cartons ordered, net of returns.",
    "n_lines": "Order lines counted.",
    "net_qty_raw": "Cartons ordered, net of returns; never estimated or capped.",
    "net_qty_unconstrained": "Demand in cartons with stock-outs estimated and, per week, spikes lowered.",
    "is_low_stock": "A stock reading of that day was 0 or less.",
    "in_launch_window": "The day is too soon after the first sale to be estimated.",
    "low_stock_days": "Days of the week that were out of stock, 0 to 7.",
    "winsor_ref_p75": "The SKU's typical strong week in cartons; null without a usable one.",
    "winsor_cap_qty": "The ceiling to which the SKU's weekly demand is lowered.",
    "has_min_history": "The SKU has enough complete weeks to be forecast.",
    "is_active": "The SKU sold within the activity window.",
    "check_name": "The rule that was broken.",
    "violation": "The offending row, key or series, as JSON.",
    "model_name": "The model that made the forecast.",
    "forecast_week_start": "Monday of the week forecast.",
    "forecast_value": "Expected demand of the week.",
    "lower_bound": "Lower end of the prediction interval; never capped.",
    "upper_bound": "Upper end of the prediction interval; never capped.",
    "confidence_level": "Share of actuals that the interval is meant to hold.",
    "forecast_run_date": "Day of the run; with the model it names a vintage.",
    "train_end_week": "The last week that the model saw.",
    "n_copies": "How often exactly this row was delivered.",
    "verdict": "accepted, incomplete, off_grid or conflict.",
    "holdout_weeks": "Complete weeks hidden from the models.",
    "n_weeks": "Training weeks.",
    "is_fitted": "The fit gave finite numbers; other SKUs get no forecast from this model.",
    "is_straight": "The series is a straight line, which leaves no variance to estimate.",
    "noise_variance": "Variance of a week's demand that the model cannot foresee.",
    "level_variance": "Variance of the weekly drift of the demand level.",
    "slope_variance": "Variance of the weekly drift of the trend.",
    "log_likelihood": "Log density of the third and later weeks given the first two.",
    "trend_level": "Underlying weekly demand at the end of training.",
    "trend_slope": "Weekly change of that level.",
    "level_uncertainty": "Variance of the estimate of the level.",
    "slope_uncertainty": "Variance of the estimate of the slope.",
    "joint_uncertainty": "Covariance of those two estimates.",
    "p": "Autoregressive terms.",
    "d": "Times the series was differenced.",
    "q": "Moving-average terms.",
    "mean": "The level to which an undifferenced series returns, else 0.",
    "ar": "Autoregressive coefficients by lag.",
    "ma": "Moving-average coefficients by lag.",
    "aicc": "Corrected Akaike information criterion of the chosen order.",
    "last_values": "The latest training weeks, newest first.",
    "last_shocks": "The latest one-week forecast errors, newest first.",
    "actual": "What happened in the week: demand in scoring, sales in the display.",
    "actual_raw": "Cartons ordered in the week.",
    "actual_unconstrained": "Demand of the week in single units.",
    "predicted": "The capped forecast.",
    "in_order_window": "The week lies within the order window after training.",
    "err": "Predicted minus actual.",
    "abs_err": "Size of the error.",
    "ape": "Size of the error relative to the actual.",
    "in_interval": "The actual lies within the bounds.",
    "rel_interval_width": "Width of the interval relative to the forecast.",
    "is_extreme_week": "The forecast missed badly.",
    "n_weeks_scored": "Held-out weeks that could be scored.",
    "n_extreme_weeks": "Scored weeks missed badly; the first criterion for a winner.",
    "extreme_week_rate": "Share of the scored weeks missed badly.",
    "total_actual": "Demand over the scored weeks of the order window.",
    "total_forecast": "Forecast over the scored weeks of the order window.",
    "total_abs_pct_err": "Relative error of the order window's total; the second criterion.",
    "coverage_rate": "Share of the scored weeks within the bounds.",
    "median_rel_interval_width": "Median width of the interval relative to the forecast.",
    "wape": "Summed absolute errors over summed actuals; the third criterion.",
    "mae": "Mean absolute error.",
    "rmse": "Root of the mean squared error.",
    "mape": "Mean relative error of the weeks with demand.",
    "selected_model": "The model that supplies the SKU's demand figure.",
    "sales_category": "The SKU's quartile by demand, largest first.",
    "winner_extreme_weeks": "Extreme misses of the leading model.",
    "naive_extreme_weeks": "Extreme misses of the naive benchmark.",
    "winner_total_err": "Relative error of the leading model's total.",
    "naive_total_err": "Relative error of the naive benchmark's total.",
    "evaluation_run_date": "Day of the evaluation.",
    "sweep_run_date": "Day of the sweep.",
    "sku_raw": "The listed SKUs merged into this business SKU.",
    "n_merged_skus": "Number of those listings.",
    "is_fallback_model": "No evaluation chose the model.",
    "chosen_model": "The SKU's winner, or else the fallback.",
    "available_models": "The models that do have forecasts for the SKU.",
    "window_start_week": "First week of the order window.",
    "window_end_week": "Last week of the order window.",
    "n_forecast_weeks": "Weeks summed into the total.",
    "forecast_total_qty": "Base demand over the order window, in cartons.",
    "forecast_total_unit": "Base demand over the order window, in single units.",
    "first_sale_date": "The SKU's first order day.",
    "sku_age_weeks": "Weeks from the first sale to the order window.",
    "n_oos_days_total": "Days out of stock since the first sale.",
    "n_models_comparable": "Models with a total for the order window.",
    "model_divergence_ratio": "Range of the model totals over their mean.",
    "model_divergence": "Whether the models agree; says nothing about whether they are right.",
    "ds": "Monday of the week shown.",
    "period": "Whether the week has an actual, a forecast or both.",
    "snapshot_date": "Day of the stock reading, in the shop's time zone.",
    "product_title": "Title of the product in the shop.",
    "sku_status": "Status of the listing.",
    "inventory_qty": "Cartons in stock over all locations.",
    "avg_daily_sales_14d": "Cartons sold per day over the sales window before the reading.",
    "stock_in_days": "Days that the stock lasts at that rate; null without sales.",
    "source": "The raw table that the payload came from.",
    "payload_id": "Position in the fetch.",
    "body": "The payload as fetched.",
    "origin": "Where the reading is from: the given history, the backfill or the daily job.",
    "run_date": "Day of the run that published the row.",
    "month": "First day of the month.",
    "n_rows": "Number of rows, repeats included.",
    "checksum": "Sum of the rows' hashes, which does not depend on their order.",
    "batch_id": "The streaming batch that brought the change.",
    "last_reading_date": "Day of the SKU's latest stock reading.",
    "last_qty": "Smallest reading of that day.",
    "n_low_days": "Days on which the SKU was out of stock.",
    "out_since": "First day of the current stock-out; null while in stock.",
    "sold_qty": "Cartons sold in the week so far.",
    "above_band": "Sales have broken through the forecast's upper bound.",
}
