"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto 2024).

Each dimension of an integer vector is treated as a term. The index has one row per block, containing a range of
ids, their vectors (the block's forward index), and each term's maximum and minimum weight. The minimum gives the
score's upper bound when the query weight is negative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartoncast.errors import SettingsError
from cartoncast.llm.corpus import checkpoint_table
from cartoncast.session import get_parallelism

_INDEX_SCHEMA = "ids array<bigint>, vectors array<array<bigint>>, maxima array<bigint>, minima array<bigint>"
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_INT64_LIMITS = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and the integer ``weights``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_valid_expr = (
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    weights_expr = (
        f"transform(embedding, x -> floor({scale} * CAST(x AS DOUBLE))) AS weights"
    )
    return (
        embeddings.select("vec_id", "embedding")
        .filter(is_valid_expr)
        .selectExpr("CAST(vec_id AS BIGINT)", weights_expr)
    )


def build_block_index(vectors: DataFrame, block_size: int = 16) -> DataFrame:
    """Index the output of ``quantize`` in blocks of consecutive ids. Duplicate rows are indexed once."""
    if block_size < 1:
        raise SettingsError("block_size must be positive")

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = _to_matrix(batch["weights"])
            block_starts = np.arange(0, batch.num_rows, block_size)
            offsets = pa.array(np.append(block_starts, batch.num_rows), pa.int32())
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays(offsets, batch["vec_id"]),
                    "vectors": pa.ListArray.from_arrays(
                        offsets, _to_list_array(weights)
                    ),
                    "maxima": _to_list_array(
                        np.maximum.reduceat(weights, block_starts)
                    ),
                    "minima": _to_list_array(
                        np.minimum.reduceat(weights, block_starts)
                    ),
                }
            )

    sorted_df = vectors.select("vec_id", "weights").distinct().orderBy("vec_id")
    return checkpoint_table(
        sorted_df.mapInArrow(build_blocks, _INDEX_SCHEMA), "block-index"
    )


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    blocks_per_shard: int = 2048,
    queries_per_batch: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` hits by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries use the output schema of ``quantize``. Each task searches one index shard for one query batch, so neither
    side is broadcast or fully loaded into memory. Ties are broken by smaller id, shorter vectors are zero-padded, and
    scores are clipped to the int64 range. Different vectors with the same id are separate candidates, but share one
    ranking when used as queries. An empty index or query set returns no rows.
    """
    if min(k, blocks_per_shard, queries_per_batch) < 1:
        raise SettingsError(
            "k, blocks_per_shard and queries_per_batch must be positive"
        )
    queries = checkpoint_table(
        queries.select("vec_id", "weights").distinct(), "queries"
    )
    n_shards = max(math.ceil(index.count() / blocks_per_shard), 1)
    n_partitions = get_parallelism(index.sparkSession)
    n_batches = max(
        math.ceil(queries.count() / queries_per_batch),
        math.ceil(math.sqrt(n_partitions / n_shards)),
    )
    blocks = index.selectExpr(
        "*",
        f"pmod(xxhash64(ids), {n_shards}) AS shard",
        f"explode(sequence(0L, {n_batches - 1})) AS batch",
    )
    queries = queries.selectExpr(
        "*",
        f"explode(sequence(0L, {n_shards - 1})) AS shard",
        f"pmod(xxhash64(*), {n_batches}) AS batch",
    )

    def search_shard(shard: pa.Table, query_batch: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if shard.num_rows and query_batch.num_rows:
            weights = _to_matrix(query_batch["weights"])
            searcher = BlockSearcher(shard, weights)
            for query_id, query in zip(query_batch["vec_id"].to_pylist(), weights):
                ids, scores = searcher.search(
                    query, k, query_id if exclude_self else None
                )
                hits.append([np.full(len(ids), query_id), ids, scores])
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    # Repartition explicitly: search costs far more per byte than Spark assumes when it coalesces partitions.
    grouped_inputs = [
        df.repartition(n_partitions, "shard", "batch").groupBy("shard", "batch")
        for df in (blocks, queries)
    ]
    hits_df = (
        grouped_inputs[0]
        .cogroup(grouped_inputs[1])
        .applyInArrow(search_shard, _HITS_SCHEMA)
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits_df.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


class BlockSearcher:
    """In-memory searcher for one index shard. Queries must not exceed the length or magnitude of ``queries``."""

    def __init__(self, blocks: pa.Table, queries: np.ndarray) -> None:
        block_sizes = pc.list_value_length(blocks["ids"]).to_numpy()
        vectors = _to_matrix(pc.list_flatten(blocks["vectors"]))[:, : queries.shape[1]]
        self._n_terms = vectors.shape[1]
        # Use the fastest dtype that represents every inner product exactly.
        max_abs_score = (
            _max_magnitude(vectors) * _max_magnitude(queries) * self._n_terms
        )
        self._type = (
            np.float32
            if max_abs_score < 2**24
            else np.float64 if max_abs_score < 2**53 else object
        )

        self._filled = np.arange(block_sizes.max()) < block_sizes[:, None]
        self._ids = np.zeros(self._filled.shape, np.int64)
        self._ids[self._filled] = pc.list_flatten(blocks["ids"]).to_numpy()
        self._forward = np.zeros((*self._filled.shape, self._n_terms), self._type)
        self._forward[self._filled] = vectors
        self._maxima = _to_matrix(blocks["maxima"])[:, : self._n_terms].astype(
            self._type
        )
        self._minima = _to_matrix(blocks["minima"])[:, : self._n_terms].astype(
            self._type
        )
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score blocks in descending order of upper bound, stopping once the bound is below the k-th best score."""
        query = query[: self._n_terms].astype(self._type)
        upper_bounds = _clip_to_int64(
            self._maxima @ np.maximum(query, 0) + self._minima @ np.minimum(query, 0)
        )
        pending_blocks = np.argsort(upper_bounds)[::-1]
        top_ids, top_scores = np.empty((2, 0), np.int64)
        threshold, batch_size = _INT64_LIMITS.min, 1
        while len(pending_blocks):
            # Doubling the batch size limits the number of NumPy calls and at most doubles the blocks scored.
            current_blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            self.blocks_scored += len(current_blocks)
            ids = self._ids[current_blocks]
            scores = _clip_to_int64(self._forward[current_blocks] @ query)
            is_candidate = (scores >= threshold) & self._filled[current_blocks]
            if excluded_id is not None:
                is_candidate &= ids != excluded_id
            ids = np.append(top_ids, ids[is_candidate])
            scores = np.append(top_scores, scores[is_candidate])
            top_indices = np.lexsort((ids, ~scores))[:k]
            top_ids = ids[top_indices]
            top_scores = scores[top_indices]
            if len(top_indices) == k:
                threshold = top_scores[-1]
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= threshold
                ]
        return top_ids, top_scores


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _max_magnitude(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()), 1)


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    return (
        values.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
        if values.dtype == object
        else values
    ).astype(np.int64)
