"""Load internally generated and externally delivered forecasts into the vintage table."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from cartoncast.errors import EmptyResultError, SettingsError
from cartoncast.forecasters.registry import get_forecaster
from cartoncast.forecasters.training import training_histories
from cartoncast.functions.literals import literal, literal_list
from cartoncast.operators.checksums import checksums
from cartoncast.operators.joins import broadcast_if_small
from cartoncast.operators.vintages import (
    IS_ACCEPTED,
    VINTAGE_KEY,
    rejected_forecasts,
    deduplicate_valid_forecasts,
)
from cartoncast.session import run_concurrently
from cartoncast.settings import Settings
from cartoncast.sources.inputs import enforce_vintage_schema
from cartoncast.sources.schemas import VINTAGE_COLUMNS
from cartoncast.sources.scratch import materialize
from cartoncast.sources.tables import Partition
from cartoncast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_models(
    weekly: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Retrain the configured models, then store and return their forecast vintages."""
    return store_vintages(train_models(weekly, warehouse, settings), warehouse)


def collect_training_histories(weekly: DataFrame, *run_settings: Settings) -> DataFrame:
    """Materialize the training histories for all given runs in a single scan of weekly demand."""
    return materialize(
        training_histories(
            weekly, [settings.holdout_weeks for settings in run_settings]
        ),
        "histories",
    )


def train_models(
    weekly: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    precomputed_histories: DataFrame | None = None,
) -> DataFrame:
    """Retrain the configured models, overwrite their stored per-SKU fits, and return their forecasts.

    ``weekly`` is read only if ``precomputed_histories`` is not supplied.
    Backdated runs are rejected because they would leak future data and overwrite that date's original vintage.
    """
    if precomputed_histories is None:
        histories = collect_training_histories(weekly, settings)
    else:
        histories = precomputed_histories.filter(
            f"holdout_weeks = {settings.holdout_weeks}"
        )
    if (
        future_row := histories.filter(f"train_end_week > {literal(settings.run_date)}")
        .select("train_end_week")
        .first()
    ):
        raise SettingsError(
            f"a run dated {settings.run_date} may not train on the week of {future_row.train_end_week}"
        )
    training_tasks = [
        partial(_train_model, name, histories, warehouse, settings)
        for name in settings.models
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(warehouse.spark, *training_tasks)
    )


def _train_model(
    name: str, histories: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    forecaster = get_forecaster(name)
    if not forecaster.fit:
        return enforce_vintage_schema(
            forecaster(histories, settings).drop("holdout_weeks")
        )
    table = warehouse.models(name)
    models = materialize(forecaster.fit(histories, settings), "models")
    n_fitted, n_failed = models.selectExpr(
        "count_if(is_fitted)", "count_if(NOT is_fitted)"
    ).first()
    if forecaster.must_fit and not n_fitted:
        raise EmptyResultError(
            f"{name} could not be fitted to any SKU; {n_failed} fits failed"
        )
    if n_failed:
        log.warning(
            "%s skips %d SKUs whose fit failed; see is_fitted in %s",
            name,
            n_failed,
            table.path,
        )
    table.replace(models)
    return enforce_vintage_schema(
        forecaster.forecast(models, settings).drop("holdout_weeks")
    )


def store_vintages(forecasts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write uncapped forecasts, overwriting only their own vintage partitions, and return the stored rows."""
    return warehouse["forecast_vintages"].replace_partitions(
        enforce_vintage_schema(forecasts)
    )


def validate_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate external forecasts and return the accepted and rejected rows."""
    deliveries = enforce_vintage_schema(deliveries)
    valid_forecasts = materialize(deduplicate_valid_forecasts(deliveries), "deliveries")
    return valid_forecasts.filter(IS_ACCEPTED), rejected_forecasts(
        deliveries, valid_forecasts
    )


class ForecastIngestion:
    """External forecast deliveries up to a run date, validated but not yet stored.

    New and changed vintages are validated regardless of age. Unchanged vintages are only checksummed.
    """

    def __init__(
        self, deliveries: DataFrame, warehouse: Warehouse, run_date: date
    ) -> None:
        self._warehouse = warehouse
        table = warehouse["forecast_vintages"]
        checksum_table = warehouse["vetted_deliveries"]
        deliveries = enforce_vintage_schema(deliveries).filter(
            f"forecast_run_date <= {literal(run_date)}"
        )
        current = checksums(deliveries, *VINTAGE_KEY)
        self._changed = broadcast_if_small(
            current.exceptAll(checksum_table.read())
            if checksum_table.exists()
            else current
        )
        self._vintages = table.partitions_of(self._changed)
        self._accepted, self._rejected = validate_deliveries(
            deliveries.join(self._changed, VINTAGE_KEY, "left_semi")
        )
        # A redelivery can conflict with every row of a stored vintage, in which case its partition must be cleared.
        self._contradicted = (
            table.partitions_of(self._rejected.filter("verdict = 'conflict'"))
            if table.exists()
            else []
        )

    def store(self) -> None:
        """Write accepted rows to the vintage table and quarantine rejected rows."""
        if not self._vintages:
            return
        warehouse = self._warehouse
        accepted = self._accepted.select(*VINTAGE_COLUMNS)
        table = warehouse["forecast_vintages"]
        run_concurrently(
            warehouse.spark,
            lambda: table.replace_partitions(
                accepted, clear=self._contradicted, sizes=self._changed
            ),
            lambda: warehouse["rejected_forecasts"].replace_partitions(
                self._rejected, clear=self._vintages
            ),
        )
        # Upsert the checksums last, so an interrupted run revalidates the same vintages on restart.
        warehouse["vetted_deliveries"].upsert(self._changed)


def get_latest_vintages(vintages: Iterable[Partition]) -> list[Partition]:
    """Return the latest (model, run date) pair for each model."""
    return list(dict(sorted(vintages)).items())


def competing_vintages(warehouse: Warehouse, settings: Settings) -> list[Partition]:
    """List the stored vintage partitions up to the run date, excluding retired models."""
    table, retired = warehouse["forecast_vintages"], set()
    if settings.retired_models:
        projection = f"explode(array({literal_list(settings.retired_models)})) AS model_name, NULL AS forecast_run_date"
        retired = {
            model
            for model, _ in table.partitions_of(
                warehouse.spark.sql(f"SELECT {projection}")
            )
        }
    return [
        (model, run_date)
        for model, run_date in table.partitions()
        if model not in retired and run_date <= str(settings.run_date)
    ]


def current_vintages(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Read each active model's latest uncapped vintage as of the run date, scanning only those partitions."""
    return warehouse["forecast_vintages"].read(
        get_latest_vintages(competing_vintages(warehouse, settings))
    )
