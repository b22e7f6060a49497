"""Materialize intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cartoncast.errors import StorageError
from cartoncast.session import is_local_mode
from cartoncast.sources.files import TempFolder, escape_glob


def create_scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    """A new folder below ``spark.checkpoint.dir`` that lasts as long as the application."""
    return TempFolder(spark, _get_checkpoint_dir(spark), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it can be reused without recomputation.

    Parquet preserves column pruning and gives the planner accurate size statistics for choosing a join strategy.
    """
    return _write_and_read(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession, label)
    )


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame, label: str
) -> Iterator[DataFrame]:
    """Like ``materialize``, but read back through the given session and delete the files on exit."""
    folder = create_scratch_folder(spark, label)
    try:
        yield _write_and_read(spark, rows, folder)
    finally:
        folder.discard()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame on executor disks for the duration of the block, preserving its partitioning.

    If an executor is lost, its partitions are recomputed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: TempFolder
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise StorageError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartoncast-"))
    return sc.getCheckpointDir()
