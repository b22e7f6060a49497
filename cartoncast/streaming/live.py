"""Read file streams and apply each micro-batch to a target table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartoncast.errors import StorageError
from cartoncast.settings import Settings
from cartoncast.sources.files import Location, escape_glob
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.schemas import RAW_TABLE_SCHEMAS
from cartoncast.sources.scratch import materialized
from cartoncast.sources.tables import Table
from cartoncast.sources.warehouse import Warehouse
from cartoncast.streaming.buffer import BufferedTable, last_batch


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the raw table's schema."""
    reader = spark.readStream.schema(RAW_TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pattern = escape_glob(str(path))
    if Location(spark, str(path)).is_file():
        # The file source only accepts directories and globs, so express a single file as a glob.
        folder, separator, filename = pattern.rpartition("/")
        pattern = f"{folder}{separator}{{{filename}}}"
    return reader.parquet(pattern)


@dataclass(frozen=True)
class StreamContext:
    """A stream's dependencies: static input tables, the output warehouse and settings."""

    inputs: Inputs
    warehouse: Warehouse
    settings: Settings

    def buffered(self, name: str, *, additive: bool = False) -> BufferedTable:
        """Return the named warehouse table together with its pending changes."""
        return BufferedTable(self.warehouse, self.warehouse[name], additive=additive)


@dataclass(frozen=True)
class LiveTable:
    """A stream, its target table and the callbacks that apply each micro-batch."""

    table: Table | BufferedTable
    stream: DataFrame
    # Atomically commits a batch's changes and its ID, which is recorded as the table's progress.
    merge: Callable[[DataFrame, str | None], object]
    # Aggregates a raw batch into the changes to merge.
    summarise: Callable[[DataFrame], DataFrame] | None = None
    # Runs before each start to pick up changes to static tables since the last run.
    prepare: Callable[[], None] | None = None
    # Runs after each batch, e.g. to delete folders that the stream has superseded.
    after_batch: Callable[[], None] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. Without one, process available files and stop."""
        if self.prepare:
            self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/_stream")
            .foreachBatch(self._apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> Table | BufferedTable:
        """Process all files that arrived since the last run, compact pending changes and return the table."""
        self.start().awaitTermination()
        if not self.table.exists():
            self.merge(
                self._changes(self.table.spark.createDataFrame([], self.stream.schema)),
                None,
            )
        if isinstance(self.table, BufferedTable):
            self.table.fold()
        return self.table

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = last_batch(self.table.last_commit())
        if batch_id - last_committed_id not in (0, 1):
            raise StorageError(
                f"{self.table.path} is at batch {last_committed_id}, but its checkpoint at {batch_id}"
            )
        # Materialize even a replayed batch, because computing it is what advances the state store.
        # Read it back through the table's session, where adaptive query execution (AQE) is available.
        with materialized(
            self.table.spark, self._changes(batch_df), "batch"
        ) as changes_df:
            if batch_id > last_committed_id:
                self.merge(changes_df, str(batch_id))
        if self.after_batch:
            self.after_batch()

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        return self.summarise(batch_df) if self.summarise else batch_df
