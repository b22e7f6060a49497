"""Broadcast helpers for joining a large table to a small aggregate, such as one row per model or date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Assumes narrow rows, so a broadcast is a few megabytes at most.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate an aggregate of a large table, and mark it for broadcast if it has at most ``max_rows`` rows.

    Spark estimates an aggregate's size from its input, so it would start shuffling the other side, often on a few
    skewed keys, before runtime statistics are available. Larger aggregates fall back to a shuffle join.
    """
    broadcast_df = try_broadcast(df, max_rows)
    return df if broadcast_df is None else broadcast_df


def try_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Collect ``df`` and return it with a broadcast hint, or return None if it exceeds ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
