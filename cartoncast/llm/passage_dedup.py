"""Exact substring deduplication: remove passages that occur earlier in the corpus, using per-shard suffix arrays.

Duplicates are always confirmed by a suffix array over the raw bytes. Hashes (see ``anchors``) are only used to
select candidates and assign them to shards, so the result is exact regardless of how the corpus is partitioned.

1. Filter out text whose anchors are unique, since it cannot be a duplicate.
2. Shard the remaining candidate segments, co-locating similar documents. Each shard deduplicates locally and
   emits one copy of each window, which shrinks large duplicate groups before the next shuffle.
3. Repartition the surviving windows by anchor and deduplicate again.
4. Split anchors that span multiple shards (such as that of a very common line) by full-window hash and run a
   final deduplication pass.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from cartoncast.errors import SettingsError
from cartoncast.llm.anchors import find_anchor_runs, window_start_mask
from cartoncast.llm.corpus import (
    DOC_KEY_EXPR,
    ROW_KEY,
    TEXT_HASH_EXPR,
    checkpoint_table,
    to_keyed_rows,
    unpack_with_text,
)
from cartoncast.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from cartoncast.llm.workers import (
    Batches,
    to_byte_buffers,
    make_document_udf,
    map_documents,
    rebatch_by_bytes,
)
from cartoncast.session import get_parallelism

# Byte range [start, end) of a document. Rows with ``data`` are candidates; null ``data`` marks a range to remove.
_SEGMENT_SCHEMA = (
    "anchor bigint, doc bigint, variant bigint, start bigint, end bigint, data binary"
)
_LOCATION_COLUMNS = ("anchor", "doc", "variant", "start", "end")
_TEXT_BYTES_EXPR = "CAST(coalesce(text, '') AS BINARY) AS data"
_OUTPUT_BATCH_ROWS = 1 << 16


def find_repeated_passages(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_length`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if its document has a smaller id, or if it starts at a lower offset in the same
    document. Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (start, end
    exclusive) and the ``kept`` bytes.

    Null text is treated as empty, and text is never truncated. Null ids sort last, and different texts with the
    same id are ordered by hash. Duplicate rows count as one document and get the same result. Other columns are
    ignored, and empty input returns no rows. Each task needs about 100 times ``shard_bytes`` of memory.
    """
    removals_df = _with_removal_ranges(
        docs.select("doc_id", "text"), min_length, shard_bytes
    )
    removals_df = removals_df.select("row.*", "removals").selectExpr(
        "doc_id", _TEXT_BYTES_EXPR, "removals"
    )

    def apply_removals(data: bytes, removals: list[int] | None) -> tuple:
        spans = _merge_ranges(removals)
        return len(data), spans, b"".join(_slice_outside_spans(data, spans))

    result_schema = (
        "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return map_documents(
        removals_df,
        apply_removals,
        ["data", "removals"],
        result_schema,
        keep=["doc_id"],
    )


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_passages`` from each document, preserving all columns.

    A partially removed multi-byte character is removed entirely. Documents whose text is fully removed are
    dropped; those that were already null or empty are returned unchanged.
    """

    def apply_removals(data: bytes | None, removals: list[int] | None) -> str | None:
        return data and "".join(
            chunk.decode(errors="ignore")
            for chunk in _slice_outside_spans(data, _merge_ranges(removals))
        )

    # Texts without removals stay in the JVM. The UDF is marked nondeterministic so the filter does not run it twice.
    affected_bytes = expr("if(removals IS NULL, NULL, CAST(row.text AS BINARY))")
    remaining_text = make_document_udf(
        apply_removals, StringType()
    ).asNondeterministic()(affected_bytes, "removals")
    deduped_df = _with_removal_ranges(docs, min_length, shard_bytes).select(
        "row", remaining_text.alias("rest")
    )
    return unpack_with_text(
        deduped_df.filter("rest IS NULL OR rest != ''"),
        expr("coalesce(rest, row.text)"),
    )


def _with_removal_ranges(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return each ``row`` with its ``removals``: possibly overlapping byte ranges, packed as start * 2^32 + end."""
    if window < 2 or shard_bytes < 1:
        raise SettingsError("min_length must be at least 2, and shard_bytes positive")
    # Trade-off: longer anchors have fewer chance matches, while shorter ones produce longer runs.
    anchor_length = max(2 * window // 5, 1)
    n_partitions = get_parallelism(docs.sparkSession)

    def map_shards(segments: DataFrame, dedup_func) -> DataFrame:
        # Sort by a total order so that shard boundaries are deterministic across task retries.
        sorted_df = segments.sortWithinPartitions(
            "anchor", "variant", "doc", "start", "end"
        )
        return sorted_df.mapInArrow(
            partial(dedup_func, window=window, shard_bytes=shard_bytes), _SEGMENT_SCHEMA
        )

    def repartition_candidates(segments: DataFrame) -> DataFrame:
        # Range partitioning avoids skew by splitting a hot anchor across tasks; hashing would send it to one.
        return segments.filter("data IS NOT NULL").repartitionByRange(
            n_partitions, "anchor", "variant", "doc", "start"
        )

    candidates_df = checkpoint_table(
        _find_candidate_segments(docs, window, anchor_length, shard_bytes),
        "suspect-text",
    )
    pass1_df = map_shards(
        repartition_candidates(candidates_df),
        partial(_deduplicate_candidate_segments, anchor_length=anchor_length),
    )
    pass1_df = checkpoint_table(pass1_df, "repeats-by-document")
    pass2_df = checkpoint_table(
        map_shards(repartition_candidates(pass1_df), _deduplicate_anchor_groups),
        "repeats-by-anchor",
    )
    pass3_df = map_shards(
        pass2_df.filter("data IS NOT NULL").repartition(n_partitions, "anchor"),
        _deduplicate_window_groups,
    )
    duplicates_df = (
        pass1_df.unionByName(pass2_df).unionByName(pass3_df).filter("data IS NULL")
    )
    removals_df = duplicates_df.groupBy(*ROW_KEY).agg(
        expr("collect_set(shiftleft(start, 32) | end) AS removals")
    )
    return to_keyed_rows(docs).join(
        checkpoint_table(removals_df, "removals"), ROW_KEY, "left"
    )


def _find_candidate_segments(
    docs: DataFrame, window: int, anchor_length: int, max_windows: int
) -> DataFrame:
    """Return the text segments with non-unique anchors, keyed by the smallest such anchor in their document."""

    def extract_anchors(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = to_byte_buffers(batch["data"])
            runs = find_anchor_runs(
                data, window_start_mask(offsets, window), window, anchor_length
            )
            row_indices = offsets.searchsorted(runs.first, "right") - 1
            window_ranges = (
                runs.first - offsets[row_indices]
            ) << 32 | runs.end - offsets[row_indices]
            columns = {
                "anchor": runs.anchor,
                "doc": batch["doc"].to_numpy()[row_indices],
                "windows": window_ranges,
            }
            yield pa.record_batch(
                {
                    name: np.repeat(values, 1 + runs.recurs)
                    for name, values in columns.items()
                }
            )

    def extract_segments(data: bytes, window_ranges: list[int]) -> tuple:
        bounds = [
            (start, min(min(start + max_windows, range_end) + window - 1, len(data)))
            for range_start, range_end in _merge_ranges(window_ranges)
            for start in range(range_start, range_end, max_windows)
        ]
        return (
            [
                (start, end, data[start:end])
                for start, end in bounds
                if end - start >= window
            ],
        )

    texts_df = docs.selectExpr(DOC_KEY_EXPR, TEXT_HASH_EXPR, _TEXT_BYTES_EXPR).filter(
        f"length(data) >= {window}"
    )
    anchor_schema = "anchor bigint, doc bigint, windows bigint"
    candidates_df = (
        texts_df.select("doc", "data")
        .mapInArrow(extract_anchors, anchor_schema)
        .repartitionByRange(get_parallelism(docs.sparkSession), "anchor", "doc")
        .sortWithinPartitions("anchor", "doc", "windows")
        .mapInArrow(_drop_singleton_anchors, anchor_schema)
        .groupBy("doc")
        .agg(expr("min(anchor) AS anchor"), expr("collect_set(windows) AS windows"))
    )
    result_schema = "stretches array<struct<start: bigint, end: bigint, data: binary>>"
    segments_df = map_documents(
        texts_df.join(candidates_df, "doc"),
        extract_segments,
        ["data", "windows"],
        result_schema,
        ["anchor", *ROW_KEY],
    )
    return segments_df.selectExpr("anchor", *ROW_KEY, "inline(stretches)")


def _deduplicate_candidate_segments(
    batches: Batches, window: int, shard_bytes: int, anchor_length: int
) -> Batches:
    """Deduplicate each shard and emit one copy of every window, since any of them may also occur in another shard."""
    for segments in rebatch_by_bytes(batches, shard_bytes):
        shard = _Shard(segments, window)
        yield shard.removed()
        yield from shard.first_copies(np.ones(segments.num_rows, bool), anchor_length)


def _deduplicate_anchor_groups(
    batches: Batches, window: int, shard_bytes: int
) -> Batches:
    """Deduplicate each shard and emit single windows for its first and last anchors, which alone can span shards."""
    for segments in rebatch_by_bytes(_drop_singleton_anchors(batches), shard_bytes):
        shard = _Shard(segments, window)
        yield shard.removed()
        anchors = segments["anchor"].to_numpy()
        yield from shard.first_copies(
            (anchors == anchors[0]) | (anchors == anchors[-1]), window
        )


def _deduplicate_window_groups(
    batches: Batches, window: int, shard_bytes: int
) -> Batches:
    """Deduplicate windows whose copies are all in this partition, carrying the earliest one over between shards."""
    carryover = []
    for segments in rebatch_by_bytes(_drop_singleton_anchors(batches), shard_bytes):
        segments = pa.concat_batches(
            [*(batch.cast(segments.schema) for batch in carryover), segments]
        )
        shard = _Shard(segments, window)
        yield shard.removed()
        anchors = segments["anchor"].to_numpy()
        carryover = list(shard.first_copies(anchors == anchors[-1], window))


class _Shard:
    """Concatenated segments, with each window marked as a first occurrence or a duplicate using a suffix array."""

    def __init__(self, segments: pa.RecordBatch, window: int) -> None:
        self._window = window
        self._doc, self._variant, self._start = (
            segments[name].to_numpy() for name in (*ROW_KEY, "start")
        )
        self._data, self._offsets = to_byte_buffers(segments["data"])

        suffixes = build_suffix_array(self._data)
        group_ids = np.cumsum(
            (compute_permuted_lcp(self._data, suffixes) < window).take(suffixes),
            dtype=np.int32,
        )
        is_window_start = window_start_mask(self._offsets, window).take(suffixes)
        suffixes = suffixes[is_window_start]
        group_ids = group_ids[is_window_start]
        group_starts = np.flatnonzero(np.diff(group_ids, prepend=0))
        positions = self._corpus_order().take(suffixes)
        is_duplicate = positions > np.repeat(
            np.minimum.reduceat(positions, group_starts),
            np.diff(group_starts, append=len(positions)),
        )

        self._is_later, self._is_first = np.zeros((2, len(self._data)), bool)
        self._is_later[suffixes[is_duplicate]] = True
        self._is_first[
            np.maximum.reduceat(np.where(is_duplicate, -1, suffixes), group_starts)
        ] = True

    def removed(self) -> pa.RecordBatch:
        """Return the byte ranges of windows that have an earlier occurrence in this shard."""
        continues_run = np.concatenate(
            [[False], self._is_later[1:] & self._is_later[:-1], [False]]
        )
        starts = np.flatnonzero(self._is_later & ~continues_run[:-1])
        ends = np.flatnonzero(self._is_later & ~continues_run[1:]) + self._window
        return self._segments(
            np.zeros_like(starts), starts, ends, pa.nulls(len(starts), pa.binary())
        )

    def first_copies(self, segment_mask: np.ndarray, anchor_length: int) -> Batches:
        """Yield the first occurrence of each window in the selected segments, as new single-anchor segments."""
        window_mask = self._is_first & np.repeat(segment_mask, np.diff(self._offsets))
        runs = find_anchor_runs(self._data, window_mask, self._window, anchor_length)
        text = self._data.tobytes()
        for batch_start in range(0, len(runs.first), _OUTPUT_BATCH_ROWS):
            batch_slice = slice(batch_start, batch_start + _OUTPUT_BATCH_ROWS)
            starts, ends = (
                runs.first[batch_slice],
                runs.end[batch_slice] + self._window - 1,
            )
            data = pa.array(
                [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
                pa.binary(),
            )
            yield self._segments(runs.anchor[batch_slice], starts, ends, data)

    def _corpus_order(self) -> np.ndarray:
        """Return a sort key for each byte that orders by document, then by offset within the document."""
        order = np.lexsort((self._variant, self._doc))
        doc_rank = np.zeros(len(order), np.int64)
        doc_rank[order[1:]] = np.cumsum(
            (np.diff(self._doc[order]) != 0) | (np.diff(self._variant[order]) != 0)
        )
        shift = (doc_rank << 32) + self._start - self._offsets[:-1]
        return np.repeat(shift, np.diff(self._offsets)) + np.arange(len(self._data))

    def _segments(
        self, anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: pa.Array
    ) -> pa.RecordBatch:
        row_indices = self._offsets.searchsorted(starts, "right") - 1
        shift = self._start[row_indices] - self._offsets[row_indices]
        columns = [
            anchors,
            self._doc[row_indices],
            self._variant[row_indices],
            starts + shift,
            ends + shift,
            data,
        ]
        return pa.record_batch(columns, names=[*_LOCATION_COLUMNS, "data"])


def _drop_singleton_anchors(batches: Batches) -> Batches:
    """Drop rows with a unique anchor from sorted batches. Keep the first and last, whose anchors may span batches."""
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        matches_previous = np.concatenate([[True], anchors[1:] == anchors[:-1], [True]])
        yield batch.filter(matches_previous[1:] | matches_previous[:-1])


def _merge_ranges(packed_ranges: list[int] | None) -> list[tuple[int, int]]:
    """Unpack the ranges and merge overlapping or adjacent ones."""
    merged = []
    for packed in sorted(packed_ranges or ()):
        start, end = packed >> 32, packed & 0xFFFFFFFF
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def _slice_outside_spans(data: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
