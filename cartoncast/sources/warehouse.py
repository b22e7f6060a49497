"""Output table definitions and the warehouse directory that stores them."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from cartoncast.functions.dates import month_start
from cartoncast.sources.catalog import Catalog
from cartoncast.sources.files import Location, UniqueFolder
from cartoncast.sources.scratch import create_scratch_folder
from cartoncast.sources.tables import Table, TableSpec

# Delivered model names are arbitrary, so hash any that are not simple identifiers to keep partition paths safe.
_MODEL_PARTITION_EXPR = "if(model_name RLIKE '^[a-z][a-z0-9_]{0,59}\\\\z', model_name, sha2(model_name, 256))"
_VINTAGE_PARTITIONING = {"model": _MODEL_PARTITION_EXPR, "run": "forecast_run_date"}
_FORECAST_KEY = ("model_name", "forecast_run_date", "sku", "forecast_week_start")

_SPECS = (
    TableSpec(
        "sku_labels",
        "Description, units per carton and product range of each SKU.",
        ("sku",),
    ),
    TableSpec(
        "daily_demand",
        "Gap-free daily demand per SKU in scope; stock-out days carry an estimate of what would have sold.",
        ("sku", "sales_date"),
        {"month": month_start("sales_date")},
    ),
    TableSpec(
        "weekly_demand",
        "Demand per SKU and complete week, with spikes lowered to the ceiling; all models train on it.",
        ("sku", "week_start"),
        {"month": month_start("week_start")},
    ),
    TableSpec(
        "rejected_forecasts",
        "Delivered forecast rows that were refused, and why.",
        _FORECAST_KEY,
        _VINTAGE_PARTITIONING,
    ),
    TableSpec(
        "forecast_vintages",
        "The uncapped forecasts of every model and run date.",
        _FORECAST_KEY,
        _VINTAGE_PARTITIONING,
    ),
    TableSpec(
        "vetted_deliveries",
        "Size and checksum of each delivered vintage when last vetted.",
        _FORECAST_KEY[:2],
    ),
    TableSpec(
        "scored_weeks",
        "Forecasts beside their held-out weeks.",
        ("model_name", "sku", "week_start"),
    ),
    TableSpec(
        "model_metrics",
        "Accuracy and interval quality per model and SKU.",
        ("model_name", "sku"),
    ),
    TableSpec(
        "model_winners",
        "The model that each SKU was given by the latest evaluation.",
        ("sku",),
    ),
    TableSpec(
        "winner_history",
        "The winners of every evaluation cycle.",
        ("evaluation_run_date", "sku"),
        {"run": "evaluation_run_date"},
    ),
    TableSpec(
        "base_demand",
        "Normal demand per business SKU over the order window; not a purchase order.",
        ("sku",),
    ),
    TableSpec(
        "replayed_demand",
        "The base demand of each replayed run.",
        ("run_date", "sku"),
        {"run": "run_date"},
    ),
    TableSpec(
        "dropped_skus",
        "SKUs missing from base demand because their model has no forecast.",
        ("sku",),
    ),
    TableSpec(
        "forecast_display",
        "Weekly actuals beside every model's current forecasts, in single units, for dashboards.",
        ("model_name", "sku", "ds"),
    ),
    TableSpec(
        "sweep_winners",
        "Each SKU's winner at each holdout of the latest sweep.",
        ("holdout_weeks", "sku"),
    ),
    TableSpec(
        "sweep_metrics",
        "Accuracy per model and SKU at each holdout of the latest sweep.",
        ("holdout_weeks", "model_name", "sku"),
    ),
    TableSpec("daily_stock", "The latest day's stock per SKU.", ("sku",)),
    TableSpec(
        "stock_history",
        "Stock, sales rate and days of cover per SKU and day: the history given at the start, and what the jobs added.",
        ("snapshot_date", "sku"),
        {"source": "origin", "month": month_start("snapshot_date")},
    ),
    TableSpec(
        "unreadable_payloads",
        "Bodies of the latest fetch that could not be read.",
        ("source", "payload_id"),
    ),
    TableSpec(
        "live_sku_labels", "SKU labels, kept current from the order stream.", ("sku",)
    ),
    TableSpec(
        "live_latest_lines",
        "Each SKU's latest valid order line, behind the streamed labels.",
        ("sku",),
    ),
    TableSpec(
        "live_daily_sales",
        "Daily sales per SKU in scope, kept current from the order stream.",
        ("sku", "sales_date"),
        {"month": month_start("sales_date")},
    ),
    TableSpec(
        "live_weekly_sales",
        "Weekly sales per SKU, in scope or not, behind the forecast tracking.",
        ("sku", "week_start"),
        {"month": month_start("week_start")},
    ),
    TableSpec(
        "live_forecast_tracking",
        "Weekly sales so far beside the delivered forecasts for that week.",
        ("model_name", "sku", "week_start"),
        {"month": month_start("week_start")},
    ),
    TableSpec(
        "tracked_months",
        "Size and checksum of each month's forecasts when last tracked.",
        ("month",),
    ),
    TableSpec(
        "live_stock_cover",
        "Today's days of cover, kept current from the order stream.",
        ("sku",),
    ),
    TableSpec(
        "live_stockout_state", "Whether and since when each SKU is sold out.", ("sku",)
    ),
    TableSpec(
        "live_deliveries",
        "Each distinct forecast row that has arrived, by vintage, with rejected rows kept apart.",
        _FORECAST_KEY,
        {
            "outcome": "if(verdict = 'accepted', 'accepted', 'rejected')",
            **_VINTAGE_PARTITIONING,
        },
    ),
)
TABLES = {spec.name: spec for spec in _SPECS}


class Warehouse:
    """Named tables under a root directory. Without a root, tables are temporary and last until the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root) if root else create_scratch_folder(spark, "warehouse").path
        )
        self.catalog = Catalog(spark, f"{self.root}/catalog")
        self._written: list[UniqueFolder] = []
        self._opened: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        return self._table(TABLES[name])

    def for_day(self, name: str, day: date) -> Table:
        """Return the given day's instance of a table that is recreated daily."""
        return self._table(replace(TABLES[name], name=f"{name}/{day}"))

    def pending(self, table: Table) -> Table:
        """Return the table of streaming changes that have not yet been compacted into ``table``."""
        spec = table.spec
        description = f"Changes that wait to be folded into {table.spec.name}."
        partition_by = {"batch": "batch_id", **spec.partition_by}
        return self._table(
            TableSpec(f"pending/{spec.name}", description, spec.key, partition_by)
        )

    def models(self, model_name: str) -> Table:
        """Return the table of per-SKU models from the named forecaster's latest fit."""
        description = (
            f"Parameters and final state of each SKU's latest {model_name} model."
        )
        return self._table(TableSpec(f"models/{model_name}", description, ("sku",)))

    def report(self, query_name: str) -> Table:
        """Return the table that holds the latest saved result of a predefined query."""
        return self._table(
            TableSpec(f"reports/{query_name}", f"The result of {query_name}.", ())
        )

    def violations(self, table_name: str) -> Table:
        """Return the table of data quality violations from the named table's last build."""
        description = (
            f"The rows, keys or series of {table_name} that broke a data check."
        )
        return self._table(
            TableSpec(f"violations/{table_name}", description, ("check_name",))
        )

    def register_views(self) -> list[str]:
        """Register every stored table and published view for use in ``spark.sql``, and return their names.

        Anything the last weekly run published is pinned to that run's snapshot, so its tables and views are consistent.
        """
        names = [name for name in TABLES if self[name].exists()]
        for name in names:
            self[name].read().createOrReplaceTempView(name)
        return list(dict.fromkeys([*names, *self.catalog.register()]))

    def unused_folders(self) -> list[str]:
        """List folders from any run that neither a table nor the last publication references, for retention cleanup."""
        catalog_script = self.catalog.script()
        return [
            folder
            for table in self._all_tables()
            for folder in table.unused_folders()
            if folder.removeprefix(f"{table.path}/") not in catalog_script
        ]

    def release_superseded(self) -> None:
        """Delete superseded folders that were written through this instance. Call only between writes."""
        catalog_script = self.catalog.script()
        for table in list(self._opened.values()):
            table.release_superseded(
                is_needed=lambda write_id: write_id in catalog_script
            )

    def _all_tables(self) -> list[Table]:
        """List the predefined tables, plus the per-day, pending, model, report and violation tables of any run."""

        def list_names(folder: str, pattern: str = "*") -> list[str]:
            return Location(self.spark, f"{self.root}/{folder}").glob(pattern)

        tables = [self[name] for name in TABLES]
        tables += [
            self.for_day(name, date.fromisoformat(day))
            for name in TABLES
            for day in list_names(name, "????-??-??")
        ]
        factories = {
            "models": self.models,
            "reports": self.report,
            "violations": self.violations,
        }
        dynamic_tables = [
            open_table(name)
            for folder, open_table in factories.items()
            for name in list_names(folder)
        ]
        return [*tables, *map(self.pending, tables), *dynamic_tables]

    def _table(self, spec: TableSpec) -> Table:
        return self._opened.setdefault(
            spec.name, Table(self.spark, self.root, spec, self._written)
        )
