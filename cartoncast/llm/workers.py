"""Apply per-document functions to Arrow batches, in small slices to limit memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Maximum number of rows materialized as Python objects at a time.
_SLICE_ROWS = 128

Batches = Iterator[pa.RecordBatch]


def make_document_udf(
    func: Callable[..., Any], result_type: DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that evaluates ``func(*values)`` for each row."""
    arrow_type = to_arrow_type(result_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        parts = [
            pa.array(
                [func(*values) for values in _iter_slice_rows(columns, start)],
                arrow_type,
            )
            for start in range(0, max(len(columns[0]), 1), _SLICE_ROWS)
        ]
        return pa.concat_arrays(parts)

    return arrow_udf(process_batch, result_type)


def map_documents(
    df: DataFrame,
    func: Callable[..., tuple],
    input_columns: Sequence[str],
    result_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each row's ``input_columns``, emitting the results in small batches.

    The output contains the ``keep`` columns followed by the columns defined in ``result_ddl``.
    """
    result_schema = DataType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE_ROWS):
                results = zip(
                    *(
                        func(*values)
                        for values in _iter_slice_rows(
                            [batch[name] for name in input_columns], start
                        )
                    )
                )
                passthrough_columns = {
                    name: batch[name].slice(start, _SLICE_ROWS) for name in keep
                }
                result_columns = {
                    field.name: pa.array(values, field.type)
                    for field, values in zip(arrow_schema, results)
                }
                yield pa.record_batch(passthrough_columns | result_columns)

    schema = StructType([*(df.schema[name] for name in keep), *result_schema])
    return df.select(*dict.fromkeys([*keep, *input_columns])).mapInArrow(
        process_batches, schema
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Broadcast ``args`` and return a getter that evaluates and caches ``factory(*args)`` once per Python worker.

    The arguments must be plain values of a fixed size, such as a vocabulary or a model's weights.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def rebatch_by_bytes(
    batches: Batches, target_bytes: int, column: str = "data"
) -> Batches:
    """Rebatch rows in order, emitting a batch as soon as the binary ``column`` reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            offsets = to_byte_buffers(batch[column])[1]
            n_rows = min(int(offsets.searchsorted(remaining_bytes)), batch.num_rows)
            pending.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - offsets[n_rows]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a binary array, which must not contain nulls."""
    _, offsets, data = values.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets, offset_type, values.offset + len(values) + 1)[
        values.offset :
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data buffer. This is the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _iter_slice_rows(columns: Sequence[pa.Array], start: int) -> Iterator[tuple]:
    return zip(*(column.slice(start, _SLICE_ROWS).to_pylist() for column in columns))
