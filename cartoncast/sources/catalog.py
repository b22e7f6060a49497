"""Publish a run's catalog as a plain Spark SQL script stored next to the tables.

The script pins the exact directories of that run's tables and defines the views with that run's settings. Any
Spark session that runs the latest script gets the same rows, without this library or a metastore.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cartoncast.functions.literals import literal
from cartoncast.sources.descriptions import COLUMN_DESCRIPTIONS
from cartoncast.sources.files import Location, escape_glob
from cartoncast.sources.tables import Partition, Table

_STATEMENT_TERMINATOR = ";\n\n"
_HEADER_PATTERN = re.compile(r"-- (table|view) (\w+):")


class Catalog:
    """A directory of versioned SQL scripts. The highest version is the current one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def publish(self, statements: Iterable[str]) -> None:
        """Atomically publish a new version of the script."""
        self._file(self._last_number() + 1).create_text(
            "".join(statement + _STATEMENT_TERMINATOR for statement in statements)
        )

    def script(self) -> str:
        """Return the current script, or an empty string if none has been published."""
        version = self._last_number()
        return self._file(version).read_text() if version else ""

    def register(self) -> dict[str, str]:
        """Run the script in this session and return a mapping of each name to its type, 'table' or 'view'."""
        object_types = {}
        for statement in self.script().split(_STATEMENT_TERMINATOR)[:-1]:
            self._spark.sql(statement)
            object_type, name = _HEADER_PATTERN.match(statement).groups()
            object_types[name] = object_type
        return object_types

    def _last_number(self) -> int:
        file_names = Location(self._spark, self.path).glob("[0-9]*.sql")
        return max((int(name.removesuffix(".sql")) for name in file_names), default=0)

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self.path}/{version:08d}.sql")


def build_table_ddl(
    table: Table, name: str | None = None, partitions: Iterable[Partition] | None = None
) -> str:
    """Build DDL for a temporary view over the table's current Parquet directories, or only the given partitions."""
    name = name or table.spec.name
    commit = table.last_commit()
    schema = StructType.fromJson({"fields": commit.columns})
    data_dirs = commit.folders_of(partitions)
    header = f"-- table {name}: {table.spec.description}\nCREATE OR REPLACE TEMPORARY VIEW {name}"
    if not data_dirs:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return f"{header} {_format_column_list(dict.fromkeys(schema.names, ''))} AS SELECT {null_columns} WHERE false"
    root = escape_glob(Location(table.spark, table.path).qualified())
    path = literal(root + "/{" + ",".join(data_dirs) + "}")
    columns = _format_column_list(
        {field.name: f" {field.dataType.simpleString()}" for field in schema}
    )
    return f"{header} {columns} USING parquet OPTIONS (path {path}, recursiveFileLookup 'true')"


def build_view_ddl(
    name: str, description: str, columns: Iterable[str], query: str
) -> str:
    """Build DDL for a temporary view over tables and views defined earlier in the script."""
    header = f"-- view {name}: {description}\nCREATE OR REPLACE TEMPORARY VIEW {name}"
    return f"{header} {_format_column_list(dict.fromkeys(columns, ''))} COMMENT {literal(description)} AS\n{query}"


def _format_column_list(dtypes: dict[str, str]) -> str:
    lines = (
        f"    {name}{dtype} COMMENT {literal(COLUMN_DESCRIPTIONS.get(name, ''))}"
        for name, dtype in dtypes.items()
    )
    return "(\n" + ",\n".join(lines) + "\n)"
