"""Training data preparation and the output schema shared by all forecasters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.functions.literals import literal, literal_list
from cartoncast.session import get_parallelism
from cartoncast.settings import Settings

_IS_ELIGIBLE = "has_min_history AND is_active"


def training_series(weekly: DataFrame, holdout_weeks: int) -> DataFrame:
    """Return one row per eligible SKU and week, up to and including ``train_end_week``."""
    train_end_week = f"max(week_start) OVER (PARTITION BY sku) - {7 * holdout_weeks}"
    return (
        weekly.filter(_IS_ELIGIBLE)
        .selectExpr(
            "sku",
            "week_start",
            "net_qty_unconstrained",
            f"{train_end_week} AS train_end_week",
        )
        .filter("week_start <= train_end_week")
    )


def training_histories(weekly: DataFrame, holdouts: Sequence[int]) -> DataFrame:
    """Collect the training weeks into one chronological ``history`` array per eligible SKU and holdout.

    Each array has one value per calendar week, so its size is independent of sales volume.
    It is collected once and sliced per holdout, so additional holdouts add no shuffle cost.
    """
    return (
        weekly.filter(_IS_ELIGIBLE)
        .groupBy("sku")
        .agg(
            expr("max(week_start) AS last_week"),
            expr(
                "sort_array(collect_list(struct(week_start, net_qty_unconstrained AS qty))).qty AS demand"
            ),
        )
        .selectExpr(
            "*", f"explode(array({literal_list(sorted(set(holdouts)))})) AS n_hidden"
        )
        .filter("size(demand) > n_hidden")
        .selectExpr(
            "bigint(n_hidden) AS holdout_weeks",
            "sku",
            "last_week - 7 * n_hidden AS train_end_week",
            "slice(demand, 1, greatest(size(demand) - n_hidden, 0)) AS history",
        )
    )


def repartition_histories(histories: DataFrame) -> DataFrame:
    """Repartition by SKU to use all cores, even when the data is small."""
    return histories.repartition(get_parallelism(histories.sparkSession), "sku")


def explode_horizon_steps(df: DataFrame, settings: Settings) -> DataFrame:
    """Explode each row into one row per ``step`` (weeks ahead) of the forecast horizon."""
    return df.selectExpr("*", f"explode(sequence(1, {settings.horizon_weeks})) AS step")


def to_forecasts(
    steps: DataFrame,
    settings: Settings,
    *,
    model: str,
    value: str,
    lower: str,
    upper: str,
) -> DataFrame:
    """Project rows with a ``step`` column to the forecast schema. The keyword arguments are SQL expressions."""
    return steps.selectExpr(
        f"{model} AS model_name",
        "sku",
        "train_end_week + 7 * step AS forecast_week_start",
        f"{value} AS forecast_value",
        f"{lower} AS lower_bound",
        f"{upper} AS upper_bound",
        f"{literal(settings.confidence_level)} AS confidence_level",
        f"{literal(settings.run_date)} AS forecast_run_date",
        "train_end_week",
        "holdout_weeks",
    )


def to_gaussian_forecasts(
    steps: DataFrame, model_name: str, settings: Settings
) -> DataFrame:
    """Build forecasts and Gaussian prediction intervals from ``expected`` and ``variance``, all floored at 0."""
    margin = f"{literal(settings.z_score)} * sqrt(variance)"
    return to_forecasts(
        steps,
        settings,
        model=literal(model_name),
        value="greatest(expected, 0D)",
        lower=f"greatest(expected - {margin}, 0D)",
        upper=f"greatest(expected + {margin}, 0D)",
    )
