"""Raw input tables for the jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartoncast.errors import SchemaMismatchError
from cartoncast.functions.literals import literal
from cartoncast.sources.files import Location, escape_glob
from cartoncast.sources.schemas import RAW_TABLE_SCHEMAS, VINTAGE_COLUMNS


def enforce_vintage_schema(forecasts: DataFrame) -> DataFrame:
    """Validate column names and types against the vintage schema, and return the columns in standard order."""
    if sorted(forecasts.dtypes) != sorted(VINTAGE_COLUMNS.items()):
        raise SchemaMismatchError(
            f"forecasts must have the columns {VINTAGE_COLUMNS}, not {forecasts.dtypes}"
        )
    return forecasts.select(*VINTAGE_COLUMNS)


class Inputs:
    """Raw tables by name, read from ``<data_dir>/<name>.parquet`` unless a DataFrame is passed under that name."""

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **tables: DataFrame
    ) -> None:
        unknown_tables = tables.keys() - RAW_TABLE_SCHEMAS.keys()
        if unknown_tables:
            raise ValueError(f"unknown input tables: {sorted(unknown_tables)}")
        self.spark = spark
        self._data_dir = data_dir
        self._tables = tables

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self._data_dir, **{**self._tables, **tables})

    def as_known_at(self, as_of: datetime) -> Inputs:
        """Return point-in-time inputs: order lines last updated before ``as_of``, and dated rows through its date."""
        cutoff_ts = literal(as_of.astimezone(UTC).replace(tzinfo=None))
        cutoff_date = literal(as_of.date())
        return self.replacing(
            order_lines=self["order_lines"].filter(f"last_updated_at < {cutoff_ts}"),
            stock_history=self.or_empty("stock_history").filter(
                f"snapshot_date <= {cutoff_date}"
            ),
            forecast_vintages=self.or_empty("forecast_vintages").filter(
                f"forecast_run_date <= {cutoff_date}"
            ),
            winner_history=self.or_empty("winner_history").filter(
                f"evaluation_run_date <= {cutoff_date}"
            ),
        )

    def path(self, name: str) -> str:
        if self._data_dir is None:
            raise ValueError(f"there is no data folder to read {name} from")
        return f"{self._data_dir}/{name}.parquet"

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame if it does not exist yet, as in a new installation."""
        if name in self._tables or (
            self._data_dir and Location(self.spark, self.path(name)).exists()
        ):
            return self[name]
        return self.spark.createDataFrame([], RAW_TABLE_SCHEMAS[name]).filter("false")

    def __getitem__(self, name: str) -> DataFrame:
        df = self._tables[name] if name in self._tables else self._read(name)
        return enforce_vintage_schema(df) if name == "forecast_vintages" else df

    def _read(self, name: str) -> DataFrame:
        # Infer the schema of delivered forecasts, because an explicit schema would mask a missing column.
        reader = (
            self.spark.read
            if name == "forecast_vintages"
            else self.spark.read.schema(RAW_TABLE_SCHEMAS[name])
        )
        return reader.parquet(escape_glob(self.path(name)))
