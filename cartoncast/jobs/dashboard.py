"""Publish a run's tables and forecast views under stable catalog names, and profile the dashboard objects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cartoncast.functions.literals import literal
from cartoncast.jobs.forecasts import competing_vintages, get_latest_vintages
from cartoncast.operators.audits import profile_columns
from cartoncast.operators.display import DISPLAY_COLUMNS, build_display_query
from cartoncast.operators.vintages import build_capped_forecast_query
from cartoncast.settings import Settings
from cartoncast.sources.catalog import build_table_ddl, build_view_ddl
from cartoncast.sources.schemas import VINTAGE_COLUMNS
from cartoncast.sources.warehouse import TABLES, Warehouse

DASHBOARD_TABLES = ("sku_labels", "daily_demand", "weekly_demand", "base_demand")
DASHBOARD_VIEWS = ("capped_forecasts", "forecast_display")


def publish_catalog(warehouse: Warehouse, settings: Settings) -> None:
    """Publish the current table snapshots, plus views that cap the stored forecasts according to ``settings``."""
    vintage_table = warehouse["forecast_vintages"]
    vintages = competing_vintages(warehouse, settings)

    def build_capped_view(name: str, description: str, source: str) -> str:
        return build_view_ddl(
            name,
            description,
            VINTAGE_COLUMNS,
            build_capped_forecast_query(source, "weekly_demand", settings),
        )

    display_query = build_display_query(
        "current_forecasts", "weekly_demand", "sku_labels", "base_demand"
    )
    warehouse.catalog.publish(
        [
            *(build_table_ddl(warehouse[name]) for name in DASHBOARD_TABLES),
            build_table_ddl(vintage_table, "competing_vintages", vintages),
            build_table_ddl(
                vintage_table, "current_vintages", get_latest_vintages(vintages)
            ),
            build_capped_view(
                "capped_forecasts",
                f"All vintages up to {settings.run_date}, capped.",
                "competing_vintages",
            ),
            build_capped_view(
                "current_forecasts",
                "Each model's latest vintage, capped.",
                "current_vintages",
            ),
            build_view_ddl(
                "forecast_display",
                TABLES["forecast_display"].description,
                DISPLAY_COLUMNS,
                display_query,
            ),
        ]
    )


def describe_dashboard(warehouse: Warehouse) -> DataFrame:
    """Profile each column of each dashboard object, querying by name in a new session given only the warehouse root."""
    reader_session = warehouse.spark.newSession()
    object_kinds = Warehouse(reader_session, warehouse.root).catalog.register()
    profiles = (
        profile_columns(reader_session.sql(f"SELECT * FROM {name}")).selectExpr(
            f"{literal(name)} AS object_name",
            "column_name",
            f"{literal(object_kinds[name])} AS object_kind",
            "* EXCEPT (column_name)",
        )
        for name in (*DASHBOARD_TABLES, *DASHBOARD_VIEWS)
    )
    combined_profiles = reduce(DataFrame.unionByName, profiles)
    return warehouse.spark.createDataFrame(
        combined_profiles.toArrow(), combined_profiles.schema
    )
