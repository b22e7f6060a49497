"""Tests for ONNX inference, using a synthetic model encoded directly as protobuf."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException

from cartoncast.forecasters.pretrained import pretrained_forecast
from tests.support import SETTINGS, make_df, collect_tuples, week

pytest.importorskip("onnxruntime")

FLOAT, INT64 = 1, 7


def encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(8 * field_number) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(8 * field_number + 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def encode_tensor(name: str, data_type: int, values: np.ndarray) -> bytes:
    return encode_message(
        *((1, size) for size in values.shape),
        (2, data_type),
        (8, name),
        (9, values.tobytes()),
    )


def build_rising_mean_model() -> bytes:
    """Build an ONNX model that forecasts the history mean, then the mean plus 10, each with a +/-1 interval."""
    nodes = [
        ("ReduceSum", "history", "axis", "total"),
        ("ReduceSum", "observed", "axis", "count"),
        ("Div", "total", "count", "mean"),
        ("Unsqueeze", "mean", "axis", "level"),
        ("Add", "level", "offsets", "bands"),
    ]
    float_tensor_type = encode_message((1, encode_message((1, FLOAT))))
    graph = encode_message(
        *(
            (1, encode_message((1, left), (1, right), (2, output), (4, op_type)))
            for op_type, left, right, output in nodes
        ),
        (5, encode_tensor("axis", INT64, np.int64([1]))),
        (5, encode_tensor("offsets", FLOAT, np.float32([[-1, 0, 1], [9, 10, 11]]))),
        *(
            (11, encode_message((1, name), (2, float_tensor_type)))
            for name in ("history", "observed")
        ),
        (12, encode_message((1, "bands"), (2, float_tensor_type))),
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


@pytest.fixture(scope="module")
def forecast_weeks(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("models") / "rising_mean.onnx"
    path.write_bytes(build_rising_mean_model())
    histories = make_df(
        spark,
        "holdout_weeks bigint, sku string, train_end_week date, history array<double>",
        [(0, str(n), week(0), [2.0 * qty for qty in range(n + 1)]) for n in range(40)],
    )
    return lambda n: pretrained_forecast(
        histories, replace(SETTINGS, pretrained_model_path=str(path), horizon_weeks=n)
    )


def test_model_receives_full_history_for_each_sku(forecast_weeks):
    offsets = (
        "forecast_value - int(sku)",
        "forecast_value - lower_bound",
        "upper_bound - forecast_value",
    )
    expected = [("rising_mean", week(1), 0, 1, 1)] * 40 + [
        ("rising_mean", week(2), 10, 1, 1)
    ] * 40
    assert (
        collect_tuples(forecast_weeks(2), "model_name", "forecast_week_start", *offsets)
        == expected
    )


def test_insufficient_model_horizon_raises(forecast_weeks):
    with pytest.raises(PythonException, match="3 weeks"):
        forecast_weeks(3).collect()
