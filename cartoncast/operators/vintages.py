"""Forecast vintages: delivery validation, latest-vintage selection, and the output cap shared by all models.

A vintage is the set of forecasts produced by one model on one run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.functions.dates import is_monday
from cartoncast.functions.forecasts import capped
from cartoncast.functions.literals import literal
from cartoncast.functions.numbers import is_finite
from cartoncast.operators.joins import broadcast_if_small
from cartoncast.operators.weekly import QUANTILE_ACCURACY
from cartoncast.settings import Settings
from cartoncast.sources.schemas import VINTAGE_COLUMNS
from cartoncast.sources.scratch import materialize

VINTAGE_KEY = ["model_name", "forecast_run_date"]
FORECAST_KEY = [*VINTAGE_KEY, "sku", "forecast_week_start"]
IS_ACCEPTED = "verdict = 'accepted'"

_VALUE_COLUMNS = [name for name in VINTAGE_COLUMNS if name not in FORECAST_KEY]
_IS_COMPLETE = " AND ".join(
    [f"{name} IS NOT NULL" for name in VINTAGE_COLUMNS]
    + [is_finite(name) for name, dtype in VINTAGE_COLUMNS.items() if dtype == "double"]
)
_IS_WEEK_ALIGNED = f"{is_monday('forecast_week_start')} AND {is_monday('train_end_week')} AND forecast_week_start > train_end_week"
_IS_VALID = f"{_IS_COMPLETE} AND {_IS_WEEK_ALIGNED}"
_WINSOR_REF_AGG = "max(winsor_ref_p75) AS winsor_ref_p75"


def deduplicate_valid_forecasts(
    deliveries: DataFrame, copies_per_row: str = "1"
) -> DataFrame:
    """Deduplicate complete, Monday-aligned rows by forecast key, adding ``n_copies`` and ``verdict``.

    The verdict is 'conflict' if the duplicates differ, otherwise 'accepted'. Comparing min and max detects
    conflicts in one aggregation, whereas a window would send all rows of a hot key to a single task.
    """
    has_conflict = " OR ".join(f"min({name}) != max({name})" for name in _VALUE_COLUMNS)
    return (
        deliveries.filter(_IS_VALID)
        .groupBy(*FORECAST_KEY)
        .agg(
            *(expr(f"min({name}) AS {name}") for name in _VALUE_COLUMNS),
            expr(f"sum({copies_per_row}) AS n_copies"),
            expr(f"if({has_conflict}, 'conflict', 'accepted') AS verdict"),
        )
    )


def get_accepted_forecasts(deliveries: DataFrame) -> DataFrame:
    """Return deduplicated forecasts that are complete, Monday-aligned and free of conflicts."""
    return (
        deduplicate_valid_forecasts(deliveries)
        .filter(IS_ACCEPTED)
        .select(*VINTAGE_COLUMNS)
    )


def rejected_forecasts(
    deliveries: DataFrame, deduplicated: DataFrame, copies_per_row: str = "1"
) -> DataFrame:
    """Return distinct rejected rows with ``n_copies`` and ``verdict``, given ``deduplicate_valid_forecasts`` output."""
    conflicts = deduplicated.filter(f"NOT {IS_ACCEPTED}").selectExpr(
        *FORECAST_KEY, "true AS is_contradicted"
    )
    verdict_expr = f"""CASE
        WHEN NOT ({_IS_COMPLETE}) THEN 'incomplete'
        WHEN NOT ({_IS_WEEK_ALIGNED}) THEN 'off_grid'
        ELSE 'conflict'
    END"""
    rejected = deliveries.join(
        broadcast_if_small(conflicts), FORECAST_KEY, "left"
    ).filter(f"is_contradicted OR NOT ({_IS_VALID})")
    return count_copies(rejected, copies_per_row).withColumn(
        "verdict", expr(verdict_expr)
    )


def count_copies(deliveries: DataFrame, copies_per_row: str = "1") -> DataFrame:
    """Return the distinct delivered rows with their occurrence count as ``n_copies``."""
    return deliveries.groupBy(*VINTAGE_COLUMNS).agg(
        expr(f"sum({copies_per_row}) AS n_copies")
    )


def get_latest_vintages(forecasts: DataFrame) -> DataFrame:
    """Return each model's latest vintage. Missing forecasts are not filled from older vintages."""
    return forecasts.join(
        _get_latest_run_dates(forecasts), VINTAGE_KEY, "left_semi"
    ).select(*VINTAGE_COLUMNS)


def get_latest_accepted_vintages(deliveries: DataFrame) -> DataFrame:
    """Return ``get_latest_vintages`` of the accepted rows without shuffling the growing vintage history.

    Older vintages are validated only if every valid row in a model's latest vintage has a conflict.
    """
    latest_runs = _get_latest_run_dates(deliveries.filter(_IS_VALID))
    deduplicated = materialize(
        deduplicate_valid_forecasts(
            deliveries.join(latest_runs, VINTAGE_KEY, "left_semi")
        ),
        "latest",
    )
    accepted_counts = deduplicated.groupBy("model_name").agg(
        expr(f"count_if({IS_ACCEPTED}) AS n_accepted")
    )
    if accepted_counts.filter("n_accepted = 0").isEmpty():
        return deduplicated.filter(IS_ACCEPTED).select(*VINTAGE_COLUMNS)
    return get_latest_vintages(get_accepted_forecasts(deliveries))


def _get_latest_run_dates(forecasts: DataFrame) -> DataFrame:
    latest_run_date = expr("max(forecast_run_date) AS forecast_run_date")
    return broadcast_if_small(forecasts.groupBy("model_name").agg(latest_run_date))


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecast with the latest training cutoff for each model, SKU and week."""
    return (
        forecasts.groupBy(
            "model_name", "sku", expr("forecast_week_start AS week_start")
        )
        .agg(
            expr(
                "max(struct(train_end_week, forecast_run_date, forecast_value, upper_bound)) AS freshest"
            )
        )
        .select(
            "model_name",
            "sku",
            "week_start",
            "freshest.forecast_value",
            "freshest.upper_bound",
        )
    )


def track_forecasts(latest_forecasts: DataFrame, weekly_sales: DataFrame) -> DataFrame:
    """Inner-join ``get_latest_forecasts`` output to weekly sales and flag sales above the upper bound."""
    return latest_forecasts.join(weekly_sales, ["sku", "week_start"]).selectExpr(
        "model_name",
        "sku",
        "week_start",
        "sold_qty",
        "forecast_value",
        "upper_bound",
        "sold_qty > upper_bound AS above_band",
    )


def with_winsor_reference(forecasts: DataFrame, weekly: DataFrame) -> DataFrame:
    """Add each SKU's ``winsor_ref_p75``, or null if it has none.

    A shuffle hash join holds one value per SKU on the build side and streams the forecasts, whereas a
    sort-merge join would sort all of them.
    """
    winsor_refs = weekly.groupBy("sku").agg(expr(_WINSOR_REF_AGG))
    return forecasts.join(winsor_refs.hint("shuffle_hash"), "sku", "left")


def cap_forecasts(
    forecasts: DataFrame, weekly: DataFrame, settings: Settings
) -> DataFrame:
    """Clip each forecast between 0 and a multiple of its SKU's winsorization reference.

    The cap is applied on read, so it covers every model and the multiple can change without a model rerun.
    Prediction interval bounds are left unchanged because they are used to measure calibration.
    """
    capped_expr = capped("forecast_value", literal(settings.output_cap_multiple))
    return (
        with_winsor_reference(forecasts, weekly)
        .withColumn("forecast_value", expr(capped_expr))
        .select(*forecasts.columns)
    )


def build_capped_forecast_query(
    forecasts_table: str, weekly_table: str, settings: Settings
) -> str:
    """Build the SQL equivalent of ``cap_forecasts`` over the named tables, for use in a published view."""
    capped_expr = capped("forecast_value", literal(settings.output_cap_multiple))
    columns = ", ".join(
        f"{capped_expr} AS {name}" if name == "forecast_value" else name
        for name in VINTAGE_COLUMNS
    )
    ref_query = f"SELECT sku, {_WINSOR_REF_AGG} FROM {weekly_table} GROUP BY sku"
    return f"SELECT /*+ SHUFFLE_HASH(typical) */ {columns}\nFROM {forecasts_table} LEFT JOIN ({ref_query}) typical USING (sku)"


def summarize_vintages(forecasts: DataFrame) -> DataFrame:
    """Return the row count, SKU count, training cutoff and forecast total for each vintage."""
    return forecasts.groupBy(*VINTAGE_KEY).agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT sku) AS n_skus"),
        expr("max(train_end_week) AS train_end_week"),
        expr("sum(forecast_value) AS total_value"),
    )


def compute_forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Measure revisions per vintage and SKU against the same model's previous forecast for each week."""
    lag_expr = "lag(forecast_value) OVER (PARTITION BY model_name, sku, forecast_week_start ORDER BY forecast_run_date)"
    return (
        forecasts.repartition("model_name", "sku")
        .selectExpr("*", f"{lag_expr} AS previous_value")
        .filter("previous_value IS NOT NULL")
        .groupBy("model_name", "sku", "forecast_run_date")
        .agg(
            expr("count(*) AS n_weeks"),
            expr("sum(forecast_value) AS current_total"),
            expr("sum(previous_value) AS previous_total"),
            expr("sum(abs(forecast_value - previous_value)) AS abs_revision"),
        )
    )


def estimate_interval_widths(forecasts: DataFrame) -> DataFrame:
    """Estimate quartiles of relative prediction interval width per vintage using mergeable quantile sketches."""
    width_expr = "(upper_bound - lower_bound) / forecast_value"
    return (
        forecasts.filter("forecast_value > 0")
        .groupBy(*VINTAGE_KEY)
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                f"percentile_approx({width_expr}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS widths"
            ),
        )
        .selectExpr(
            *VINTAGE_KEY,
            "n_rows",
            "widths[0] AS width_p25",
            "widths[1] AS width_p50",
            "widths[2] AS width_p75",
        )
    )
