"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho 1999).

Packing depends only on the histogram of chunk lengths, which has at most ``capacity`` entries. A single
packing plan therefore covers the whole corpus, and Spark assigns the chunks to its slots.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartoncast.errors import SettingsError
from cartoncast.llm.corpus import broadcast_if_small, checkpoint_table
from cartoncast.llm.tokenization import ID_BYTES

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
# Chunks of the same length are ranked within salt buckets ("lanes") to avoid skew on common lengths.
_MIN_LANES = 32
_PIECES_PER_LANE = 20_000


def chunk_documents(
    encoded: DataFrame, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each document's ``ids`` and split them into chunks of ``capacity``, remainder first.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``. A document with no tokens (null or
    empty text) yields one chunk of length 1. Duplicate rows and rows with a null ``doc_id`` are chunked too.
    """
    if capacity < 1:
        raise SettingsError("capacity must be positive")
    append_eos_expr = f"concat(coalesce(ids, X''), X'{eos_id.to_bytes(ID_BYTES, 'little').hex()}') AS ids"
    chunk_ends_expr = f"posexplode(sequence((total - 1) % {capacity} + 1, total, {capacity})) AS (piece, end)"
    return (
        encoded.selectExpr("doc_id", append_eos_expr)
        .selectExpr("*", f"length(ids) DIV {ID_BYTES} AS total")
        .selectExpr("*", chunk_ends_expr)
        .selectExpr(
            "*",
            f"greatest(end - {capacity}, 0) AS start",
            f"least(end, {capacity}) AS length",
        )
        .withColumn(
            "ids", expr(f"substring(ids, {ID_BYTES} * start + 1, {ID_BYTES} * length)")
        )
        .select("doc_id", "piece", "start", "length", "ids")
    )


def pack(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset`` within it, overwriting those columns if present.

    Every row, including duplicates, is assigned once and keeps its columns. The result is independent of partitioning.
    Empty input gives empty output. Raises ``SettingsError`` if a ``length`` is null or outside 1 to ``capacity``.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    df = chunks.selectExpr(
        "CAST(length AS BIGINT)", "xxhash64(*) AS draw", "struct(*) AS row"
    )
    df = checkpoint_table(df, "pieces")
    valid_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    counts = dict(df.groupBy(valid_length).count().collect())
    if None in counts:
        raise SettingsError(
            f"{counts[None]} pieces have a length outside 1 to {capacity}"
        )

    n_buckets = max(
        _MIN_LANES, math.ceil(max(counts.values(), default=0) / _PIECES_PER_LANE)
    )
    df = df.withColumn("lane", expr(f"pmod(draw, {n_buckets})"))
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS before"
    )
    bucket_offsets = (
        df.groupBy("length", "lane").count().selectExpr("length", "lane", offset_expr)
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY length, lane ORDER BY draw) - 1 AS in_lane"
    )
    ranked = (
        df.selectExpr("*", rank_expr)
        .join(bucket_offsets, ["length", "lane"])
        .selectExpr("*", "before + in_lane AS rank")
    )

    plan = [
        dict(zip(_PLACEMENT_COLUMNS, placement))
        for placement in _iter_placements(counts, capacity)
    ]
    plan = pa.Table.from_pylist(
        plan, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )
    return (
        ranked.join(
            broadcast_if_small(spark.createDataFrame(plan), plan.nbytes), "length"
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    parts = expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    ids_expr = "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def minimum_slack_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Repeatedly yield the minimum-slack pattern of the remaining chunks and the number of bins that use it.

    Each bin starts with the longest remaining chunk (Fleszar and Hindi 2002), saving short chunks for later gaps.
    """
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = find_best_fill(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        n_bins = min(
            remaining[length] // n_per_bin for length, n_per_bin in pattern.items()
        )
        yield pattern, n_bins
        for length, n_per_bin in pattern.items():
            remaining[length] -= n_per_bin * n_bins
            if not remaining[length]:
                del remaining[length]


def find_best_fill(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the chunk lengths that best fill ``capacity`` (bounded subset sum), preferring longer chunks on ties.

    ``counts`` must be ordered by descending length. Bit s of ``sums`` is set if some chunks seen so far sum to s.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in counts.items():
        for _ in range(min(count, capacity // length)):
            steps.append((length, sums))
            sums |= sums << length & capacity_mask
        if sums >> capacity:
            break
    remaining = sums.bit_length() - 1
    selected = Counter()
    for length, prev_sums in reversed(steps):
        if not prev_sums >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _iter_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield packing plan rows, each mapping a rank range of same-length chunks to the bins of one pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_bins in minimum_slack_patterns(counts, capacity):
        offset = 0
        for length, n_per_bin in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + n_per_bin * n_bins, n_per_bin, first_sequence, offset
            next_rank[length] += n_per_bin * n_bins
            offset += n_per_bin * length
        first_sequence += n_bins
