"""Merge-on-read buffering, so the cost of a micro-batch scales with batch size rather than table size.

Each batch only appends to a table of pending changes. Periodic compaction (``fold``) merges them into the affected
month partitions. Other partitions are neither re-aggregated nor rewritten during reads or compaction.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from cartoncast.sources.tables import Commit, Partition, Table
from cartoncast.sources.warehouse import Warehouse

BATCHES_PER_FOLD = 30


class BufferedTable:
    """A base table plus its pending changes. Values are summed per key if ``additive``, and upserted otherwise."""

    def __init__(
        self, warehouse: Warehouse, base_table: Table, *, additive: bool = False
    ) -> None:
        self.folded = base_table
        self.pending = warehouse.pending(base_table)
        self.spark = base_table.spark
        self.path = base_table.path
        self._additive = additive

    def exists(self) -> bool:
        return self.folded.exists()

    def last_commit(self) -> Commit:
        """Return the commit that contains the latest batch."""
        return max(
            self.folded.last_commit(), self.pending.last_commit(), key=last_batch
        )

    def upsert(self, df: DataFrame, *, progress: str | None) -> None:
        """Buffer the changes for batch ID ``progress``. The first batch is written directly to the base table."""
        if not self.exists():
            self.folded.replace(df, progress=progress)
            return
        compacted_partitions = set(self.pending.partitions()) - set(self._waiting())
        changes_df = df.withColumn("batch_id", lit(int(progress)))
        self.pending.replace_partitions(
            changes_df, clear=compacted_partitions, progress=progress
        )
        if int(progress) - last_batch(self.folded.last_commit()) >= BATCHES_PER_FOLD:
            self.fold()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, or the given partitions, as of the latest batch."""
        pending_partitions = self._waiting()
        affected = {partition[1:] for partition in pending_partitions}
        requested = (
            {*self.folded.partitions(), *affected}
            if partitions is None
            else set(partitions)
        )
        unchanged_df = self.folded.read(requested - affected)
        pending_partitions = [
            partition for partition in pending_partitions if partition[1:] in requested
        ]
        return (
            unchanged_df.unionByName(self._merged(pending_partitions))
            if pending_partitions
            else unchanged_df
        )

    def fold(self) -> None:
        """Compact pending changes into the affected base partitions. The same commit marks them as applied."""
        if partitions := self._waiting():
            self.folded.replace_partitions(
                self._merged(partitions), progress=self.pending.last_commit().progress
            )

    def _waiting(self) -> list[Partition]:
        last_compacted_id = last_batch(self.folded.last_commit())
        return [
            partition
            for partition in self.pending.partitions()
            if int(partition[0]) > last_compacted_id
        ]

    def _merged(self, partitions: list[Partition]) -> DataFrame:
        base_df = self.folded.read(partition[1:] for partition in partitions)
        keys = self.folded.spec.key
        value_cols = [name for name in base_df.columns if name not in keys]
        grouped = (
            base_df.withColumn("batch_id", lit(-1))
            .unionByName(self.pending.read(partitions))
            .groupBy(*keys)
        )
        merge_expr = struct(*(F.sum(name).alias(name) for name in value_cols))
        merge_expr = (
            merge_expr if self._additive else max_by(struct(*value_cols), "batch_id")
        )
        return (
            grouped.agg(merge_expr.alias("merged"))
            .select(*keys, "merged.*")
            .select(*base_df.columns)
        )


def last_batch(commit: Commit) -> int:
    """Return the last batch ID recorded in the commit, or -1 if there is none."""
    return int(commit.progress or -1)
