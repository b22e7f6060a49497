"""Checksums for detecting which parts of a table have changed since a job last read it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def checksums(df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_rows`` and an order-independent ``checksum`` of all columns, grouped by the key expressions."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = (
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in df.columns)})"
    )
    return df.groupBy(*map(expr, keys)).agg(
        expr("count(*) AS n_rows"),
        expr(f"sum(CAST({row_hash} AS DECIMAL(28))) AS checksum"),
    )
