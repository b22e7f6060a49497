"""Streaming table derived from stock readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartoncast.operators.stock import compute_stockout_state
from cartoncast.streaming.live import LiveTable, StreamContext


def live_stockout_state(readings: DataFrame, context: StreamContext) -> LiveTable:
    """Track whether each SKU is out of stock and since when. Each batch emits only the SKUs it has readings for."""
    table = context.buffered("live_stockout_state")
    return LiveTable(
        table,
        compute_stockout_state(readings),
        lambda states, progress: table.upsert(states, progress=progress),
    )
