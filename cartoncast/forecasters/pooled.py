"""Global model trained across all SKUs, so that SKUs with short histories benefit from the pooled data.

The forecast is the trailing 13-week mean plus a correction based on its gaps to shorter and longer means.
The corrections are ridge regressions, one per age band and horizon step, trained on every past week of every
SKU and scaled by that SKU's volatility. Prediction intervals are quantiles of the training errors, shrunk
towards the normal quantiles with the same formula for any sample size.

Training examples are aggregated by target week, and each error is computed with the weights as of that week.
Neither depends on the holdout, so a sweep builds each example once and only accumulates those aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from cartoncast.forecasters.training import (
    to_forecasts,
    repartition_histories,
    explode_horizon_steps,
)
from cartoncast.functions.literals import literal, literal_list
from cartoncast.settings import Settings
from cartoncast.sources.scratch import materialize

POOLED = "pooled_ar"

_BASE_WEEKS = 13
_FEATURE_WEEKS = (1, 4, 26, 52)
_FEATURES = tuple(f"gap_{n_weeks}" for n_weeks in _FEATURE_WEEKS)
# Weeks of history at which a SKU enters the next age band.
_AGE_BANDS = (4, 13)
_RIDGE_PENALTY = 10.0
# Error histogram bin width on the asinh scale: bins have this width near 0 and widen with the error's magnitude.
_BIN_WIDTH = 0.02
# Weight of the normal prior, as an equivalent number of training errors.
_PRIOR_ERROR_COUNT = 30

# The model has one row per holdout, age band and step, regardless of SKU count. Each example is assigned the
# longest holdout whose training window includes its target week.
_GROUP_KEYS = ["holdout_weeks", "age_band", "step"]
_CORRECTION_EXPR = " + ".join(
    f"weights[{index}] * {feature}" for index, feature in enumerate(_FEATURES)
)


def pooled_forecast(histories: DataFrame, settings: Settings) -> DataFrame:
    """Fit the pooled model and forecast with it. Reads ``histories`` three times."""
    return predict_pooled(histories, fit_pooled(histories, settings), settings, POOLED)


def fit_pooled(histories: DataFrame, settings: Settings) -> DataFrame:
    """Fit ``weights`` and ``error_quantiles`` for each holdout, age band and step."""
    holdouts = histories.selectExpr("collect_set(holdout_weeks)").first()[0] or [0]
    examples = build_training_examples(
        histories.filter(f"holdout_weeks = {min(holdouts)}"), settings
    )
    weights = _solve_regressions(examples, max(holdouts), settings)

    bin_width = literal(_BIN_WIDTH)
    quantile_levels = literal_list(
        [(1 - settings.confidence_level) / 2, (1 + settings.confidence_level) / 2]
    )
    error_stats = (
        examples.join(broadcast(weights), _GROUP_KEYS)
        .withColumn("holdout_weeks", F.expr(f"least(holdout_weeks, {max(holdouts)})"))
        .groupBy(
            *_GROUP_KEYS,
            F.expr(
                f"int(rint(asinh(outcome - ({_CORRECTION_EXPR})) / {bin_width})) AS error_bin"
            ),
        )
        .count()
        .withColumn(
            "holdout_weeks",
            F.expr(
                f"explode(filter(array({literal_list(holdouts)}), h -> h <= holdout_weeks))"
            ),
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.expr("sum(count) AS n"),
            F.expr(
                f"percentile(sinh(error_bin * {bin_width}), array({quantile_levels}), count) AS seen"
            ),
        )
    )
    shrunk_quantiles = (
        f"(coalesce(n * seen[{index}], 0) + {literal(_PRIOR_ERROR_COUNT * z_score)}) / (coalesce(n, 0) + {_PRIOR_ERROR_COUNT})"
        for index, z_score in enumerate([-settings.z_score, settings.z_score])
    )
    model = weights.filter(f"holdout_weeks IN ({literal_list(holdouts)})").join(
        error_stats, _GROUP_KEYS, "left"
    )
    return model.selectExpr(
        *_GROUP_KEYS,
        "weights",
        f"array({', '.join(shrunk_quantiles)}) AS error_quantiles",
    )


def predict_pooled(
    histories: DataFrame, model: DataFrame, settings: Settings, model_name: str
) -> DataFrame:
    """Forecast with a fitted model. A model without a ``holdout_weeks`` column applies to every holdout."""

    def trailing_sum(expr: str, n_weeks: int) -> str:
        window = f"slice(history, greatest(n_known - {n_weeks}, 0) + 1, {n_weeks})"
        return f"aggregate({window}, 0D, (total, qty) -> total + {expr})"

    join_keys = [column for column in _GROUP_KEYS if column in model.columns]
    missing_weights_error = f"raise_error(concat({literal(model_name)}, ' has no weights for age band ', age_band))"
    steps = (
        explode_horizon_steps(
            _with_features(
                histories.selectExpr("*", "size(history) AS n_known"), trailing_sum
            ),
            settings,
        )
        .join(broadcast(model), join_keys, "left")
        .withColumn(
            "expected",
            F.expr(
                f"if(weights IS NULL, {missing_weights_error}, base + volatility * ({_CORRECTION_EXPR}))"
            ),
        )
    )
    return to_forecasts(
        steps,
        settings,
        model=literal(model_name),
        value="expected",
        lower="expected + volatility * least(error_quantiles[0], 0)",
        upper="expected + volatility * greatest(error_quantiles[1], 0)",
    )


def build_training_examples(histories: DataFrame, settings: Settings) -> DataFrame:
    """Build point-in-time features and the ``outcome`` target per past week and step. Expects one history per SKU."""
    window_spec = "PARTITION BY sku ORDER BY n_known"
    cumsum_cols = {"qty": "sums", "qty * qty": "squares"}

    def trailing_sum(expr: str, n_weeks: int) -> str:
        return f"({cumsum_cols[expr]} - lag({cumsum_cols[expr]}, {n_weeks}, 0D) OVER ({window_spec}))"

    lead_exprs = ", ".join(
        f"lead(qty, {step + 1}) OVER ({window_spec})"
        for step in range(settings.horizon_weeks)
    )
    weekly_rows = (
        repartition_histories(histories)
        .selectExpr(
            "sku",
            "holdout_weeks + size(history) AS n_weeks",
            "posexplode(history) AS (week, qty)",
        )
        .selectExpr("*", "week + 1 AS n_known")
        .selectExpr(
            "*",
            *(
                f"sum({expr}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
                for expr, name in cumsum_cols.items()
            ),
            f"array({lead_exprs}) AS next_weeks",
        )
    )
    weekly_rows = _with_features(weekly_rows, trailing_sum).selectExpr(
        "n_weeks - n_known AS n_later",
        "age_band",
        "base",
        "volatility",
        *_FEATURES,
        "next_weeks",
    )
    return (
        materialize(weekly_rows, "pooled-weeks")
        .selectExpr("*", "posexplode(next_weeks) AS (ahead, qty)")
        .filter("qty IS NOT NULL")
        .selectExpr("*", "n_later - ahead - 1 AS holdout_weeks", "ahead + 1 AS step")
        .selectExpr(*_GROUP_KEYS, *_FEATURES, "(qty - base) / volatility AS outcome")
    )


def _with_features(df: DataFrame, trailing_sum: Callable[[str, int], str]) -> DataFrame:
    """Add ``base``, ``volatility`` and the gap features as of week ``n_known``.

    The shorter a SKU's history, the more its volatility depends on its mean demand.
    ``trailing_sum`` returns SQL that sums an expression of ``qty`` over the given number of trailing weeks.
    """
    means = [
        f"{trailing_sum('qty', n)} / least(n_known, {n}) AS mean_{n}"
        for n in (_BASE_WEEKS, *_FEATURE_WEEKS)
    ]
    n_base = f"least(n_known, {_BASE_WEEKS})"
    base = f"mean_{_BASE_WEEKS}"
    variance = f"greatest(mean_square - {base} * {base}, 0) * {n_base} / greatest({n_base} - 1, 1)"
    age_band = " + ".join(f"int(n_known >= {n_weeks})" for n_weeks in _AGE_BANDS)
    return (
        df.selectExpr(
            "*",
            *means,
            f"{trailing_sum('qty * qty', _BASE_WEEKS)} / {n_base} AS mean_square",
        )
        .selectExpr(
            "*",
            f"{base} AS base",
            f"sqrt({variance} + {base} * {base} / (4 * {n_base}) + 1) AS volatility",
        )
        .selectExpr("*", f"{age_band} AS age_band")
        .selectExpr(
            "*", *(f"(mean_{n} - base) / volatility AS gap_{n}" for n in _FEATURE_WEEKS)
        )
    )


def _solve_regressions(
    examples: DataFrame, longest_holdout: int, settings: Settings
) -> DataFrame:
    """Solve for the ridge weights as of each week, collecting only each group's normal-equation sums to the driver."""
    limit = literal(settings.pooled_outcome_limit)
    terms = (*_FEATURES, f"greatest(least(outcome, {limit}), -{limit})")
    sum_exprs = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    group_sums = (
        examples.groupBy(*_GROUP_KEYS)
        .agg(F.expr(f"array({sum_exprs}) AS sums"))
        .collect()
    )

    n_weeks = max([longest_holdout, *(row.holdout_weeks for row in group_sums)]) + 1
    moments = np.zeros(
        (n_weeks, len(_AGE_BANDS) + 1, settings.horizon_weeks, len(terms), len(terms))
    )
    upper_idx = np.triu_indices(len(terms))
    for holdout, age_band, step, values in group_sums:
        matrix = moments[holdout, age_band, step - 1]
        matrix[upper_idx] = matrix.T[upper_idx] = values
    moments = moments[::-1].cumsum(axis=0)[::-1]
    weights = np.linalg.solve(
        moments[..., :-1, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)),
        moments[..., :-1, -1:],
    )
    holdouts, age_bands, steps = np.indices(moments.shape[:3]).reshape(3, -1)
    # Round away floating-point differences caused by nondeterministic summation order across tasks.
    columns = [
        holdouts,
        age_bands,
        steps + 1,
        weights.reshape(-1, len(_FEATURES)).round(6).tolist(),
    ]
    return examples.sparkSession.createDataFrame(
        pa.table(columns, names=[*_GROUP_KEYS, "weights"])
    )
