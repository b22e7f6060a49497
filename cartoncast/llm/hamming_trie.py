"""Self-join of 64-bit fingerprints by Hamming distance, traversing node pairs of a binary trie.

Fingerprints within distance d match in at least one of d + 1 bit blocks. Each block gets its own trie, with
that block as the key prefix. The prefix must match exactly, so its subtrees can be processed independently.
A *cell* is a node pair together with the fingerprints under it. Spark splits oversized cells until all are
within the size limit, and the tasks finish the traversal locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.errors import SettingsError
from cartoncast.llm.corpus import checkpoint_table
from cartoncast.session import get_parallelism

# The trie's bit rotation, the node depth, the XOR of the two node prefixes, and the smaller prefix.
_CELL_KEYS = ["turn", "depth", "flips", "lesser"]
_LEVELS_PER_SPLIT = 4
_ROWS_PER_TASK = 250_000
_PAIRS_PER_BATCH = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = 50_000
) -> DataFrame:
    """Return edges (``node``, ``other``) that transitively connect distinct fingerprints within ``max_distance``.

    Each task reduces its matches to a spanning forest with union-find, so the output size is linear in the input.
    """
    if not 0 <= max_distance < 64 or max_cell_rows < 2:
        raise SettingsError("max_distance must be 0 to 63, and cell_rows at least 2")
    block_bits = min(64 // (max_distance + 1), 32)
    members = fingerprints.selectExpr(
        "fingerprint",
        f"explode(sequence(0, {max_distance * block_bits}, {block_bits})) AS turn",
    )
    key_expr = "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS key"
    cells = _split_oversized_cells(
        members.selectExpr("*", key_expr, "0L AS flips"),
        block_bits,
        max_distance,
        max_cell_rows,
    )

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches).sort_by(
            [(name, "ascending") for name in (*_CELL_KEYS, "key")]
        )
        nodes, row_to_node = np.unique(
            table["fingerprint"].to_numpy(), return_inverse=True
        )
        parents = np.arange(len(nodes))
        for left, right in _traverse_node_pairs(
            table["key"].to_numpy().view(np.uint64),
            _build_node_pairs(table),
            63 - block_bits,
            max_distance,
        ):
            _union_sets(parents, row_to_node[left], row_to_node[right])
        non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "other": nodes[_find_roots(parents, non_roots)]}
        )

    n_partitions = max(
        get_parallelism(fingerprints.sparkSession), cells.count() // _ROWS_PER_TASK
    )
    return cells.repartition(n_partitions, *_CELL_KEYS).mapInArrow(
        build_spanning_forest, "node bigint, other bigint"
    )


def _split_oversized_cells(
    members: DataFrame, depth: int, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Split oversized cells into descendant node pairs within ``max_distance`` until none exceeds the row limit."""
    final_cells = []
    while True:
        prefix_expr = f"shiftrightunsigned(key, {64 - depth})"
        members = members.selectExpr(
            "fingerprint",
            "turn",
            "key",
            "flips",
            f"{depth} AS depth",
            f"least({prefix_expr}, {prefix_expr} ^ flips) AS lesser",
            f"{prefix_expr} > ({prefix_expr} ^ flips) AS in_greater",
        )
        sizes = members.groupBy(*_CELL_KEYS).agg(
            expr("count(*) AS n"), expr("count_if(in_greater) AS n_greater")
        )
        oversized = checkpoint_table(
            sizes.filter(f"n > {max_cell_rows}"), "crowded-cells"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, final_cells, members)
        final_cells.append(members.join(oversized, _CELL_KEYS, "left_anti"))
        members = members.join(
            oversized.filter("flips = 0 OR n_greater BETWEEN 1 AND n - 1"),
            _CELL_KEYS,
            "left_semi",
        )
        levels = min(_LEVELS_PER_SPLIT, 64 - depth)
        flips = expr(
            f"explode(sequence(shiftleft(flips, {levels}), shiftleft(flips + 1, {levels}) - 1))"
        )
        members = checkpoint_table(
            members.withColumn("flips", flips).filter(
                f"bit_count(flips) <= {max_distance}"
            ),
            "cells",
        )
        depth += levels


def _build_node_pairs(table: pa.Table) -> np.ndarray:
    """Return each cell's two row ranges in the sorted table. They are identical for a node paired with itself."""
    is_first = np.append(
        True,
        np.any([np.diff(table[name].to_numpy()) != 0 for name in _CELL_KEYS], axis=0),
    )
    starts = np.flatnonzero(is_first)
    ends = np.append(starts[1:], table.num_rows)
    splits = ends - np.add.reduceat(
        table["in_greater"].to_numpy().astype(np.int64), starts
    )
    is_self_pair = table["flips"].to_numpy()[starts] == 0
    return np.stack(
        [
            starts,
            splits,
            np.where(is_self_pair, starts, splits),
            ends,
            np.zeros_like(starts),
        ]
    )


def _traverse_node_pairs(
    keys: np.ndarray, pairs: np.ndarray, top_bit: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs and yield the row indices of leaf pairs within ``max_distance``.

    A node is a range of the sorted keys, and a pair is two ranges plus the Hamming distance of their prefixes.
    The traversal is depth-first and batched to bound memory usage.
    """
    cumulative_ones = {}
    stack = [(top_bit, pairs)]
    while stack:
        bit, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs
        # If both nodes hold a single key, compare the keys directly instead of descending further.
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        left = a_start[is_leaf_pair]
        right = b_start[is_leaf_pair]
        is_match = np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        if bit not in cumulative_ones:
            is_set = (keys & np.uint64(1 << bit)) != 0
            cumulative_ones[bit] = np.cumsum(np.append(False, is_set), dtype=np.int32)
        ones = cumulative_ones[bit]
        a_start, a_end, b_start, b_end, distances = pairs[:, ~is_leaf_pair]
        a_split = a_end - (ones[a_end] - ones[a_start])
        b_split = b_end - (ones[b_end] - ones[b_start])
        pairs = np.hstack(
            [
                [a_start, a_split, b_start, b_split, distances],
                [a_split, a_end, b_split, b_end, distances],
                [a_start, a_split, b_split, b_end, distances + 1],
                [a_split, a_end, b_start, b_split, distances + 1],
            ]
        )
        a_start, a_end, b_start, b_end, distances = pairs
        pairs = pairs[
            :,
            (distances <= max_distance)
            & (a_start < a_end)
            & (b_start < b_end)
            & (a_start <= b_start),
        ]
        stack += [
            (bit - 1, pairs[:, i : i + _PAIRS_PER_BATCH])
            for i in range(0, pairs.shape[1], _PAIRS_PER_BATCH)
        ]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes
