"""Streaming table derived from forecast deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartoncast.jobs.forecasts import get_latest_vintages
from cartoncast.operators.vintages import (
    IS_ACCEPTED,
    count_copies,
    rejected_forecasts,
    deduplicate_valid_forecasts,
)
from cartoncast.sources.inputs import enforce_vintage_schema
from cartoncast.sources.schemas import VINTAGE_COLUMNS
from cartoncast.sources.scratch import materialized
from cartoncast.sources.tables import Table
from cartoncast.streaming.live import LiveTable, StreamContext


def live_deliveries(deliveries: DataFrame, context: StreamContext) -> LiveTable:
    """Maintain all distinct delivered forecast rows with their validation results.

    A new row can conflict with an accepted one, so every vintage affected by a batch is revalidated.
    """
    table = context.warehouse["live_deliveries"]

    def merge_batch(df: DataFrame, progress: str | None) -> None:
        affected = []
        if table.exists():
            affected = table.partitions_of(
                df.selectExpr("*", "explode(array('accepted', 'conflict')) AS verdict")
            )
            df = df.unionByName(table.read(affected).drop("verdict"))
        with materialized(
            table.spark, deduplicate_valid_forecasts(df, "n_copies"), "deliveries"
        ) as deduped_df:
            validated_df = rejected_forecasts(df, deduped_df, "n_copies").unionByName(
                deduped_df.filter(IS_ACCEPTED)
            )
            table.replace_partitions(validated_df, clear=affected, progress=progress)

    return LiveTable(
        table, enforce_vintage_schema(deliveries), merge_batch, summarise=count_copies
    )


def read_latest_accepted_vintages(table: Table) -> DataFrame:
    """Read each model's latest vintage that has accepted rows, scanning only those partitions."""
    accepted = [
        (model, run)
        for outcome, model, run in table.partitions()
        if outcome == "accepted"
    ]
    return table.read(
        ("accepted", *vintage) for vintage in get_latest_vintages(accepted)
    ).select(*VINTAGE_COLUMNS)
