"""Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old data before the new data is durable. Instead, each write goes to a
new folder and is then committed by a small numbered file that lists the table's folders. A job that fails
midway therefore leaves the table unchanged, and a table can be overwritten by a query that reads from it.
Concurrent writers are not supported. Data from earlier runs is never deleted; ``unused_folders`` lists what can be.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartoncast.errors import StorageError
from cartoncast.functions.literals import literal_list
from cartoncast.sources.descriptions import COLUMN_DESCRIPTIONS
from cartoncast.sources.files import Location, UniqueFolder, escape_glob
from cartoncast.sources.scratch import materialize

log = logging.getLogger(__name__)

Partition = tuple[str, ...]
# Validates the written rows before they become visible, and raises to abort the commit.
Audit = Callable[[DataFrame], object]

# Each write task sorts its rows; this many take up less than 100 MB.
ROWS_PER_TASK = 500_000

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, description, primary key and partitioning."""

    name: str
    description: str
    # Primary key. Partitioned files are sorted by it, so readers can skip pages using Parquet statistics.
    key: tuple[str, ...]
    # Maps each partition column to the SQL expression that computes its value.
    partition_by: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Number 0 means the table does not exist yet."""

    number: int = 0
    description: str = ""
    columns: list[dict] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    # The writer's position in its input, so a restart can tell what has already been processed.
    progress: str | None = None

    def folders_of(self, partitions: Iterable[Partition] | None) -> list[str]:
        """Return the folders of the given partitions, or all folders if ``partitions`` is None."""
        requested = None if partitions is None else set(partitions)
        return [
            folder
            for folder in self.folders
            if requested is None or _parse_partition(folder) in requested
        ]


class Table:
    """A table stored at ``<root>/<name>``. Each folder it writes is appended to ``written_folders``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        written_folders: list[UniqueFolder],
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._written = written_folders

    def last_commit(self) -> Commit:
        """Return the latest commit. Commit numbers are contiguous, so exponential search finds it in a few lookups."""
        upper = 1
        while self._commit_file(upper).exists():
            upper *= 2
        version = bisect(
            range(1, upper),
            False,
            lo=upper // 2,
            key=lambda n: not self._commit_file(n).exists(),
        )
        return (
            Commit(**json.loads(self._commit_file(version).read_text()))
            if version
            else Commit()
        )

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def partitions(self) -> list[Partition]:
        """List the non-empty partitions from commit metadata, without scanning any data."""
        return sorted(
            {_parse_partition(folder) for folder in self.last_commit().folders}
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partitions of ``df``. Collects one small tuple per partition, not per row."""
        return [
            tuple(row)
            for row in df.selectExpr(*self._partition_names()).distinct().collect()
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later writes do not affect the result."""
        commit = self.last_commit()
        if not commit.number:
            raise StorageError(f"there is no table at {self.path}")
        return self._load(commit.folders_of(partitions), commit.columns)

    def read_months(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read only the month partitions that overlap the inclusive date range."""
        month_idx = list(self.spec.partition_by).index("month")
        first_month = start_date.replace(day=1)
        return self.read(
            p
            for p in self.partitions()
            if str(first_month) <= p[month_idx] <= str(end_date)
        )

    def create_if_missing(self, df: DataFrame) -> Table:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self._commit(Commit(), *self._write(df), progress=None)
        return self

    def replace(
        self,
        df: DataFrame,
        *,
        audit: Audit | None = None,
        progress: str | None = None,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the rows read back from storage.

        ``sizes`` limits task size in large writes. It is a small DataFrame of row counts (``n_rows``) grouped by the
        columns that determine a row's partition. Inaccurate counts affect only task and file sizes.
        """
        folders, columns = self._write(df, sizes)
        staged_df = self._load(folders, columns)
        if audit:
            audit(staged_df)
        self._commit(self.last_commit(), folders, columns, progress)
        return staged_df

    def replace_partitions(
        self,
        df: DataFrame,
        *,
        clear: Iterable[Partition] = (),
        progress: str | None = None,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and return the new rows read back from storage.

        Other partitions are not rewritten and return null for newly added columns. Partitions in ``clear`` are
        truncated even if ``df`` has no rows for them. See ``replace`` for ``sizes``.
        """
        previous = self.last_commit()
        folders, columns = self._write(df, sizes)
        replaced = {*clear, *map(_parse_partition, folders)}
        retained_folders = [
            folder
            for folder in previous.folders
            if _parse_partition(folder) not in replaced
        ]
        self._commit(
            previous, retained_folders + folders, previous.columns + columns, progress
        )
        return self._load(folders, columns)

    def replace_where(
        self, df: DataFrame, condition: str, within: Iterable[Partition]
    ) -> DataFrame:
        """Replace rows matching ``condition`` in the ``within`` partitions and return the new rows as stored.

        Only folders with matching rows are rewritten, so the first write of a day just adds a folder.
        """
        previous = self.last_commit()
        matched = self._folders_holding(self.read(within).filter(condition), previous)
        retained_folders = [
            folder for folder in previous.folders if folder not in matched
        ]
        if matched:
            retained_folders += self._write(
                self._load(matched, previous.columns).filter(
                    f"({condition}) IS NOT TRUE"
                )
            )[0]
        return self._add(df, previous, retained_folders)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing data and return the new rows read back from storage."""
        previous = self.last_commit()
        return self._add(df, previous, previous.folders)

    def upsert(
        self, df: DataFrame, *, audit: Audit | None = None, progress: str | None = None
    ) -> DataFrame:
        """Upsert ``df`` by primary key and return the whole table."""
        if self.exists():
            df = materialize(df, "upsert")
            df = df.unionByName(self.read().join(df, list(self.spec.key), "left_anti"))
        return self.replace(df, audit=audit, progress=progress)

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or aborted writes, for cleanup by the storage retention policy."""
        unused = set(self._folders_of("write-*")) - set(self.last_commit().folders)
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def release_superseded(self, is_needed: Callable[[str], bool]) -> None:
        """Delete this run's unreferenced write folders, unless ``is_needed(name)`` reports that a reader needs one."""
        active_ids = set(map(_get_write_id, self.last_commit().folders))
        for folder in list(self._written):
            if (
                folder.path == f"{self.path}/{folder.name}"
                and folder.name not in active_ids
                and not is_needed(folder.name)
            ):
                folder.discard()
                self._written.remove(folder)

    def _add(
        self, df: DataFrame, previous: Commit, retained_folders: list[str]
    ) -> DataFrame:
        folders, columns = self._write(df)
        self._commit(
            previous,
            retained_folders + folders,
            previous.columns + columns,
            progress=None,
        )
        return self._load(folders, columns)

    def _write(
        self, df: DataFrame, sizes: DataFrame | None = None
    ) -> tuple[list[str], list[dict]]:
        """Stage ``df`` in a new folder without committing it."""
        df = _with_column_comments(df)
        folder = UniqueFolder(self.spark, self.path, "write")
        self._arranged(df, sizes).write.partitionBy(*self.spec.partition_by).parquet(
            folder.path
        )
        self._written.append(folder)
        return (
            self._folders_of(folder.name),
            df.schema.toNullable().jsonValue()["fields"],
        )

    def _arranged(self, df: DataFrame, sizes: DataFrame | None) -> DataFrame:
        """Cluster rows by partition and sort by key. Rebalancing splits large partitions across tasks to avoid skew."""
        partition_cols = list(self.spec.partition_by)
        if not partition_cols:
            return df
        df = self._with_levels(df)
        repartitioned_df = (
            df.hint("rebalance", *partition_cols)
            if sizes is None
            else self._dealt_by_size(df, sizes)
        )
        return repartitioned_df.sortWithinPartitions(*partition_cols, *self.spec.key)

    def _dealt_by_size(self, df: DataFrame, sizes: DataFrame) -> DataFrame:
        """Allocate dedicated tasks to each table partition by row count, and distribute its rows by SKU hash.

        Rebalancing uses compressed size, but narrow rows can take up to ten times as much space in a sort.
        """
        partition_hash = f"hash({', '.join(self.spec.partition_by)})"
        n_tasks_expr = F.expr(f"greatest(ceil(sum(n_rows) / {ROWS_PER_TASK}), 1)")
        n_tasks = dict(
            self._with_levels(sizes)
            .coalesce(1)
            .groupBy(F.expr(partition_hash))
            .agg(n_tasks_expr)
            .collect()
        )
        if not n_tasks:
            return df

        def build_lookup(values: Iterable[int]) -> str:
            return f"map_from_arrays(array({literal_list(n_tasks)}), array({literal_list(values)}))[{partition_hash}]"

        task_id = f"{build_lookup(accumulate(n_tasks.values()))} - pmod(hash(sku), {build_lookup(n_tasks.values())})"
        return df.repartitionById(sum(n_tasks.values()), F.expr(task_id))

    def _with_levels(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {column: F.expr(expr) for column, expr in self.spec.partition_by.items()}
        )

    def _partition_names(self) -> list[str]:
        return [
            f"coalesce(string({expr}), '')" for expr in self.spec.partition_by.values()
        ]

    def _folders_holding(self, stored_df: DataFrame, commit: Commit) -> list[str]:
        if not stored_df.inputFiles():
            return []
        write_id_expr = "regexp_extract(_metadata.file_path, '.*/(write-[0-9a-f]+)/')"
        matches = set(
            stored_df.selectExpr(write_id_expr, *self._partition_names())
            .distinct()
            .collect()
        )
        return [
            folder
            for folder in commit.folders
            if (_get_write_id(folder), *_parse_partition(folder)) in matches
        ]

    def _folders_of(self, write_pattern: str) -> list[str]:
        pattern = "/".join(
            [write_pattern, *(f"{column}=*" for column in self.spec.partition_by)]
        )
        return Location(self.spark, self.path).glob(pattern)

    def _load(self, folders: list[str], columns: list[dict]) -> DataFrame:
        schema = StructType.fromJson({"fields": columns})
        if not folders:
            return self.spark.createDataFrame([], schema).filter("false")
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _commit(
        self,
        previous: Commit,
        folders: list[str],
        columns: list[dict],
        progress: str | None,
    ) -> None:
        columns = list({column["name"]: column for column in columns}.values())
        commit = Commit(
            previous.number + 1,
            self.spec.description,
            columns,
            folders,
            progress or previous.progress,
        )
        self._commit_file(commit.number).create_text(json.dumps(asdict(commit)))
        log.info("%s is now at version %d", self.path, commit.number)

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{version:012d}.json")


def _parse_partition(folder: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple("" if value == _HIVE_DEFAULT_PARTITION else value for value in values)


def _get_write_id(folder: str) -> str:
    return folder.split("/")[0]


def _with_column_comments(df: DataFrame) -> DataFrame:
    """Attach each column's description as comment metadata, which is also persisted in the Parquet files."""
    return df.select(
        [
            df[name].alias(
                name, metadata={"comment": COLUMN_DESCRIPTIONS.get(name, "")}
            )
            for name in df.columns
        ]
    )
