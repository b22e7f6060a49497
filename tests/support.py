"""Test helpers for building small DataFrames, running the built-in queries, and comparing results."""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Iterable
from concurrent.futures import Executor, Future
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartoncast import Settings, Warehouse
from cartoncast.plans.directory import discover_queries
from cartoncast.plans.statements import SQL_FILES, statement
from cartoncast.sources.schemas import RAW_TABLE_SCHEMAS

MONDAY = date(2025, 1, 6)
SETTINGS = Settings(run_date=date(2025, 6, 4))


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def week(offset: int) -> date:
    return day(7 * offset)


def make_timestamp(offset: int, hour: int) -> datetime:
    """Return a naive datetime for the given day offset and UTC hour."""
    return datetime.combine(day(offset), time(hour))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame whose schema is given as a raw table name or DDL string. Omitted columns are null."""
    struct = StructType.fromDDL(RAW_TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_order_line(**overrides) -> dict:
    """Return a valid synthetic order line with the given field overrides."""
    defaults = {
        "line_id": 1,
        "order_date": MONDAY,
        "sku": "A",
        "product_title": "Pod",
        "customer_name": "Kiosk",
    }
    return {**defaults, "net_qty": 1, **overrides}


def forecast(**overrides) -> dict:
    """Return a valid forecast row with the given field overrides."""
    return {
        "model_name": "outside",
        "sku": "A",
        "forecast_week_start": week(1),
        "forecast_value": 10.0,
        "lower_bound": 5.0,
        "upper_bound": 15.0,
        "confidence_level": 0.9,
        "forecast_run_date": day(7),
        "train_end_week": week(0),
        **overrides,
    }


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given column expressions (all columns by default) as sorted tuples."""
    return sorted(
        (tuple(row) for row in df.selectExpr(*columns or "*").collect()), key=_sort_key
    )


def approx_rows(*rows: tuple) -> list:
    """Wrap expected rows in ``pytest.approx`` to allow for floating-point error."""
    return [pytest.approx(row) for row in rows]


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within the tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, (left, right) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _is_close(left, right, tolerance), (
                    name,
                    right,
                    actual.slice(index, 1).to_pylist(),
                )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def get_queries_with_sql() -> list[Callable]:
    """Return the built-in queries that have a reference SQL statement."""
    return [query for name, query in discover_queries().items() if name in SQL_FILES]


class SqlTables:
    """Exposes a directory of raw Parquet tables in DuckDB, with optional Arrow table overrides."""

    def __init__(self, data_dir: str | Path, **tables: pa.Table) -> None:
        self._connection = duckdb.connect()
        for name in RAW_TABLE_SCHEMAS.keys() - tables.keys():
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self._connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
            )
        for name, table in tables.items():
            self._connection.register(name, table)

    def __getitem__(self, name: str) -> pa.Table:
        """Return the named raw table or the result of the named SQL statement."""
        return pa.table(
            self._connection.sql(
                f"FROM {name}" if name in RAW_TABLE_SCHEMAS else statement(name)
            )
        )


class SampleRuns:
    """Runs each query once and caches its result. Queries run concurrently because planning dominates small runs."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | Path,
        output_root: Path,
        pool: Executor,
    ) -> None:
        self._spark = spark
        self._data_dir = str(data_dir)
        self._output_root = output_root
        self.pool = pool
        self._results: dict[Callable, Future] = {}

    def start(self, *queries: Callable) -> None:
        for query in queries:
            if query not in self._results:
                self._results[query] = self.pool.submit(self._run, query)

    def __getitem__(self, query: Callable) -> pa.Table:
        self.start(query)
        return self._results[query].result()

    def warehouse(self, query: Callable) -> Warehouse:
        """Return the warehouse that the query writes its tables to."""
        return Warehouse(self._spark, self._output_root / query.__name__)

    def _run(self, query: Callable) -> pa.Table:
        writes_tables = "output_dir" in inspect.signature(query).parameters
        options = {"output_dir": self.warehouse(query).root} if writes_tables else {}
        return query(self._spark, self._data_dir, **options).toArrow()


def get_selected_queries(request) -> list[Callable]:
    """Return the ``query`` parameters of the requesting module's tests selected for this session."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return [
        test.callspec.params["query"]
        for test in tests
        if "query" in test.callspec.params
    ]
