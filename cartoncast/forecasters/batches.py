"""Apply vectorized NumPy kernels to SKU histories in batches of a few hundred SKUs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cartoncast.forecasters.training import repartition_histories

# Takes a (week, SKU) demand matrix, aligned on the last week and zero-padded before each SKU's start, and
# a mask of observed entries. Returns result columns by name, each with one value or vector per SKU.
Kernel = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]

_KEY_SCHEMA = "holdout_weeks bigint, sku string, train_end_week date"
# Large enough to amortize interpreter overhead, small enough to fit in the CPU cache.
_SKUS_PER_BATCH = 512


def map_histories(
    histories: DataFrame, kernel: Kernel, result_schema: str
) -> DataFrame:
    """Replace each row's ``history`` with the kernel's output columns."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SKUS_PER_BATCH):
                chunk = batch.slice(start, _SKUS_PER_BATCH)
                # An overflow in one SKU must not fail the batch; it yields a non-finite result instead.
                with np.errstate(all="ignore"):
                    results = kernel(*_to_padded_matrix(chunk["history"]))
                keys = {
                    name: chunk[name]
                    for name in chunk.schema.names
                    if name != "history"
                }
                yield pa.record_batch(
                    keys
                    | {
                        name: _to_arrow_array(values)
                        for name, values in results.items()
                    }
                )

    # Pickle the kernels by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    repartitioned = repartition_histories(
        histories.select("holdout_weeks", "sku", "train_end_week", "history")
    )
    return repartitioned.mapInArrow(apply_kernel, f"{_KEY_SCHEMA}, {result_schema}")


def _to_padded_matrix(histories: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(histories.offsets.to_numpy())
    observed = np.arange(lengths.max(), 0, -1)[:, None] <= lengths
    demand = np.zeros(observed.shape)
    demand.T[observed.T] = histories.flatten().to_numpy(zero_copy_only=False)
    return demand, observed


def _to_arrow_array(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())
