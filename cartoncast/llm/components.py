"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.llm.corpus import checkpoint_table


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), return each ``node`` with its component's minimum node as ``root``.

    Root nodes have no output row. Each step is an aggregation plus a join that Spark can split on skew, so the
    edges of a high-degree node do not end up in a single task. Each iteration is checkpointed.
    """
    edges = raw_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )
    edges = checkpoint_table(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = checkpoint_table(_small_star(_large_star(edges)).distinct(), "links")
    return edges.withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(parent) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return _join(edges, grandparents, "parent").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _join(edges, _get_min_parents(edges), "node")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _join(edges: DataFrame, min_parents: DataFrame, join_key: str) -> DataFrame:
    # Checkpoint the aggregate: AQE only splits a skewed join if both sides come directly from a shuffle.
    return edges.join(checkpoint_table(min_parents, "least-links"), join_key, "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_parent) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
