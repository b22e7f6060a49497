"""Forecasting with frozen weights. Requires no fitting and only one week of history.

The packaged model is the pooled regression, trained only on ``generate_synthetic_histories`` output. It uses no
real SKU data and is not a large foundation model. A foundation model can replace it as an ONNX file or, if
hosted externally, take part in model selection through imported forecast vintages.
"""

from __future__ import annotations

import json
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartoncast.errors import SettingsError
from cartoncast.forecasters.exported import exported_forecast
from cartoncast.forecasters.pooled import predict_pooled, fit_pooled
from cartoncast.functions.literals import literal
from cartoncast.settings import Settings
from cartoncast.sources.files import Location

PRETRAINED = "pretrained_ar"
PACKAGED_MODEL = resources.files(__package__) / "pretrained_model.json"

# Interval bounds (``band``) are stored as multiples of the z-score so they scale to any confidence level.
_MODEL_SCHEMA = pa.schema(
    {
        "age_band": pa.int32(),
        "step": pa.int32(),
        "weights": pa.list_(pa.float64()),
        "band": pa.list_(pa.float64()),
    }
)


def pretrained_forecast(histories: DataFrame, settings: Settings) -> DataFrame:
    """Forecast with the configured model file, defaulting to the packaged one. The model must cover the horizon."""
    spark = histories.sparkSession
    path = settings.pretrained_model_path
    if path.endswith(".onnx"):
        return exported_forecast(histories, settings, path)
    rows = json.loads((Location(spark, path) if path else PACKAGED_MODEL).read_text())
    keys = {(row["age_band"], row["step"]) for row in rows}
    if not keys or any(
        (age_band, step + 1) not in keys
        for age_band, _ in keys
        for step in range(settings.horizon_weeks)
    ):
        raise SettingsError(
            f"the pretrained model has no weights for a horizon of {settings.horizon_weeks} weeks"
        )
    model = spark.createDataFrame(pa.Table.from_pylist(rows, _MODEL_SCHEMA)).selectExpr(
        "*",
        f"transform(band, side -> side * {literal(settings.z_score)}) AS error_quantiles",
    )
    return predict_pooled(histories, model, settings, PRETRAINED)


def pretrain(histories: DataFrame, settings: Settings) -> str:
    """Train on a single holdout's histories and return the model as JSON, with one line per age band and step."""
    model = fit_pooled(histories, settings).selectExpr(
        "age_band",
        "step",
        "transform(weights, weight -> round(weight, 3)) AS weights",
        f"transform(error_quantiles, side -> round(side / {literal(settings.z_score)}, 3)) AS band",
    )
    return (
        "[\n"
        + ",\n".join(f"  {json.dumps(row.asDict())}" for row in sorted(model.collect()))
        + "\n]\n"
    )


def generate_synthetic_histories(
    spark: SparkSession, n_series: int = 4000, n_weeks: int = 80
) -> DataFrame:
    """Generate demand series for pretraining, each with its own scale, trend, slow cycle, launch peak and noise."""

    def uniform(*seeds: str) -> str:
        return f"(pmod(xxhash64(id, {', '.join(seeds)}), 1000003) + 0.5D) / 1000003"

    scale, trend, amplitude, period, launch_peak, noise = (
        uniform(str(seed)) for seed in range(6)
    )
    normal = f"sqrt(-2 * ln({uniform('week', '6')})) * cos(2 * pi() * {uniform('week', '7')})"
    log_mean = f"6 * {scale} + 0.03 * ({trend} - 0.5) * week + 0.3 * {amplitude} * sin(id + week / (2 + 8 * {period}))"
    mean = f"exp({log_mean}) * (1 + {launch_peak} * exp(-week / 2))"
    demand = f"greatest(rint({mean} + ({mean} * 0.5 * {noise} + 2 * sqrt({mean})) * {normal}), 0D)"
    return spark.range(n_series).selectExpr(
        "0L AS holdout_weeks",
        "string(id) AS sku",
        "date(NULL) AS train_end_week",
        f"transform(sequence(0, {n_weeks - 1}), week -> {demand}) AS history",
    )
