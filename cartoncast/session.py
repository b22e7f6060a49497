"""Spark session setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cartoncast.sources.files import get_input_bytes

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE uses runtime statistics to size shuffle partitions, split skewed joins and broadcast small tables.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A weekly run compiles more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB so that per-SKU streaming state does not have to fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library works on any other session too."""
    builder = SparkSession.builder.appName("cartoncast").config(
        map={**DEFAULT_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM. False for ``local-cluster``, which has separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages, where Spark's size-based coalescing leaves too few partitions."""
    n_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return n_cores
    # The cluster may still be scaling up, and shorter tasks mean less recomputation when an executor is lost.
    return max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def estimate_partition_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return the smallest multiple of ``get_parallelism`` giving each task at most ``bytes_per_task`` of file input."""
    n_tasks = get_parallelism(df.sparkSession)
    return n_tasks * max(math.ceil(get_input_bytes(df) / (n_tasks * bytes_per_task)), 1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run an action in a background thread and yield its future. Exiting the context waits for it to finish."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))
