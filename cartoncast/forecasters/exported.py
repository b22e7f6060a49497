"""Batch inference with a pretrained forecaster, such as a foundation model, exported to ONNX.

The graph takes ``history`` and ``observed``: float matrices of shape (SKU, week) covering full histories,
left-padded with zeros. It returns shape (SKU, horizon step, 3): lower bound, forecast and upper bound, in cartons
and at the run's confidence level. Executors need the ``onnxruntime`` package.
"""

from __future__ import annotations

from pathlib import PurePosixPath

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from cartoncast.forecasters.batches import map_histories
from cartoncast.forecasters.training import to_forecasts, explode_horizon_steps
from cartoncast.functions.literals import literal
from cartoncast.settings import Settings

_OUTPUT_NAMES = ("lower", "value", "upper")


def exported_forecast(
    histories: DataFrame, settings: Settings, model_path: str
) -> DataFrame:
    """Forecast with an ONNX model, named after its file stem. It is fetched once per executor and loaded per task."""
    model_file, horizon = PurePosixPath(model_path), settings.horizon_weeks
    histories.sparkSession.sparkContext.addFile(model_path)
    session = None

    def predict_batch(
        demand: np.ndarray, observed: np.ndarray
    ) -> dict[str, np.ndarray]:
        nonlocal session
        session = session or _load(SparkFiles.get(model_file.name))
        (predictions,) = session.run(
            None, {"history": np.float32(demand.T), "observed": np.float32(observed.T)}
        )
        if predictions.shape[1] < horizon or not np.isfinite(predictions).all():
            raise ValueError(
                f"{model_file.name} must give finite forecasts for {horizon} weeks"
            )
        return {
            name: np.float64(predictions[:, :horizon, index])
            for index, name in enumerate(_OUTPUT_NAMES)
        }

    forecasts = map_histories(
        histories,
        predict_batch,
        ", ".join(f"{name} array<double>" for name in _OUTPUT_NAMES),
    )
    step_exprs = {name: f"{name}[step - 1]" for name in _OUTPUT_NAMES}
    return to_forecasts(
        explode_horizon_steps(forecasts, settings),
        settings,
        model=literal(model_file.stem),
        **step_exprs,
    )


def _load(path: str):
    import onnxruntime

    # Use a single thread because Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        path, options, providers=["CPUExecutionProvider"]
    )
