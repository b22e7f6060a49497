"""Exact ranking within groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cartoncast.operators.joins import broadcast_if_small
from cartoncast.sources.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    A window function would process each group in a single task. Instead, rows are range-partitioned and
    numbered within each partition, and offsets come from a window over the row counts per partition and
    group. ``order_by`` should end in a unique key so that skewed values are also spread across partitions.
    Spark scans the input twice, first to sample the range boundaries.
    """
    sort_order = [*by, *order_by]
    numbered = materialize(
        df.repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .selectExpr(
            "*",
            f"struct({', '.join(by) or 'true'}) AS ranked_group",
            "spark_partition_id() AS range_id",
            "monotonically_increasing_id() AS row_id",
        ),
        "ranked",
    )
    offsets = (
        numbered.groupBy("ranked_group", "range_id")
        .agg(expr("count(*) AS n_rows"), expr("max(row_id) AS last_row_id"))
        .selectExpr(
            "ranked_group",
            "range_id",
            "sum(n_rows) OVER (PARTITION BY ranked_group ORDER BY range_id) - last_row_id AS row_offset",
            "sum(n_rows) OVER (PARTITION BY ranked_group) AS group_size",
        )
    )
    return (
        numbered.join(broadcast_if_small(offsets), ["ranked_group", "range_id"])
        .withColumn("position", expr("row_id + row_offset"))
        .drop("ranked_group", "range_id", "row_id", "row_offset")
    )


def with_quartile(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``quartile`` (1 to 4), matching ``ntile(4)``: bucket sizes differ by at most one, larger ones first."""
    quartile_ends = [
        f"{n} * (group_size DIV 4) + least({n}, group_size % 4)" for n in (1, 2, 3)
    ]
    quartile_expr = " + ".join(
        ["1L", *(f"int(position > {end})" for end in quartile_ends)]
    )
    ranked = with_row_number(materialize(df, "unranked"), order_by, by)
    return ranked.withColumn("quartile", expr(quartile_expr)).drop(
        "position", "group_size"
    )
