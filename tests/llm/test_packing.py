"""Test the subset-sum solver against brute force, and packed sequences against the source documents' tokens."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartoncast.errors import SettingsError
from cartoncast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    find_best_fill,
    minimum_slack_patterns,
    pack,
)
from cartoncast.llm.queries import BYTE_TOKENIZER, packed_pieces
from cartoncast.llm.tokenization import encode_with_library, resolve_tokenizer_path


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 25), max_size=9), st.integers(0, 60))
def test_best_fill_matches_brute_force(lengths, capacity):
    selected = find_best_fill(Counter(sorted(lengths, reverse=True)), capacity)
    sums = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    }
    assert selected <= Counter(lengths) and sum(selected.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_minimum_slack_packs_tighter_than_first_fit_decreasing():
    assert list(minimum_slack_patterns({4: 2, 3: 4}, 10)) == [
        (Counter({4: 1, 3: 2}), 2)
    ]


def test_splits_only_oversized_documents_with_partial_chunk_first(spark):
    encoded = [(n, np.arange(1, n + 1, dtype="<u4").tobytes()) for n in (0, 3, 4, 7)]
    chunks = chunk_documents(
        spark.createDataFrame(encoded, "doc_id bigint, ids binary"), capacity=4
    )
    assert sorted(
        (*row[:4], np.frombuffer(row.ids, "<u4").tolist()) for row in chunks.collect()
    ) == [
        (0, 0, 0, 1, [0]),
        (3, 0, 0, 4, [1, 2, 3, 0]),
        (4, 0, 0, 1, [1]),
        (4, 1, 1, 4, [2, 3, 4, 0]),
        (7, 0, 0, 4, [1, 2, 3, 4]),
        (7, 1, 4, 4, [5, 6, 7, 0]),
    ]
    sequences = assemble_sequences(pack(chunks, 4)).collect()
    assert sorted(
        (len(row.ids) // 4, sorted(row.doc_ids), row.offsets) for row in sequences
    )[0] == (2, [0, 4], [0, 1])


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    lengths = [37] * 2000 + random.Random(0).choices(range(1, 101), k=3000)
    chunks = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id bigint, length int"
    ).selectExpr("*", "0 AS offset")
    rows = sorted(pack(chunks, 100).collect())
    assert [row.length for row in rows] == lengths and rows == sorted(
        pack(chunks.repartition(5), 100).collect()
    )
    assert count_gapless_sequences(rows, 100) == sum(
        n for _, n in minimum_slack_patterns(Counter(lengths), 100)
    )
    with pytest.raises(SettingsError):
        pack(chunks, 99)


def test_sample_documents_match_reference(spark, data_dir, sample_texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    expected = []
    for doc_id, text in sample_texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        ends = list(range(len(ids), 0, -2048))[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_gapless_sequences(rows, 2048) <= math.ceil(
        1.005 * sum(row.length for row in rows) / 2048
    )


def test_handles_edge_cases_and_empty_input(awkward, awkward_docs, no_docs):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    rows = pack(chunk_documents(encode_with_library(awkward_docs, path))).collect()
    assert count_gapless_sequences(rows, 2048) and {
        row.length for row in rows if row.doc_id in (2, 3)
    } == {1}
    assert Counter(row.doc_id for row in rows if row.piece == 0) == Counter(
        row[0] for row in awkward
    )
    assert pack(chunk_documents(encode_with_library(no_docs, path))).collect() == []
