"""Test suffix arrays against a naive sort, and passage deduplication against a brute-force sliding window."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartoncast.llm.anchors import find_anchor_runs
from cartoncast.llm.passage_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from cartoncast.llm.queries import repeated_passage_report
from cartoncast.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.texts import configured, documents, generate_text


def brute_force_dedup(texts: dict[int, str], window: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def collect_dedup_results(df) -> dict[int, tuple]:
    return {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    }


def assert_valid_suffix_array_and_lcp(data: bytes):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [data[start:] for start in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        compute_permuted_lcp(text, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(st.sampled_from(b"\0ab\xff"), max_size=60), st.integers(1, 4))
def test_suffix_array_of_short_strings(byte_values, n_repeats):
    assert_valid_suffix_array_and_lcp(bytes(byte_values) * n_repeats)


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"acgt", bytes(range(256))])
def test_suffix_array_blockwise_and_recursive_paths(alphabet):
    segment = bytes(random.Random(1).choices(alphabet, k=600 * min(len(alphabet), 8)))
    assert_valid_suffix_array_and_lcp(segment + segment[:700])


def test_duplicate_windows_share_anchor_and_repeats_within_run_are_flagged():
    data = bytes(random.Random(2).choices(b"ab", k=40_000)) + b"xyz" * 50
    runs = find_anchor_runs(
        np.frombuffer(data, np.uint8), np.ones(len(data), bool), 12, 9
    )
    anchor_by_window = {}
    for anchor, run_start, run_end, is_recurring in zip(*runs):
        windows = [data[start : start + 12] for start in range(run_start, run_end)]
        assert is_recurring or len(set(windows)) == len(windows)
        assert {anchor_by_window.setdefault(window, anchor) for window in windows} == {
            anchor
        }
    assert (runs.end - runs.first).sum() == len(data) - 11


def test_window_threshold_overlaps_and_document_boundaries(spark):
    text = generate_text(1, 100)
    texts = [
        text[:300],
        f"#{text[:99]}#",
        f"#{text[5:105]}%",
        text[:60],
        text[60:130],
        "a" * 250,
    ]
    docs = documents(spark, texts)
    spans = {
        doc_id: spans
        for doc_id, (spans, _) in collect_dedup_results(
            find_repeated_passages(docs)
        ).items()
    }
    assert spans == {0: [], 1: [], 2: [(1, 101)], 3: [], 4: [], 5: [(1, 250)]}


@pytest.mark.parametrize("window", [3, 30])
def test_matches_brute_force_with_small_shards_and_skewed_anchors(spark, window):
    rng = random.Random(window)
    parts = [generate_text(seed, rng.randint(2, 12)) for seed in range(6)] + [
        "to " * 30,
        "ü" * 20,
    ]
    texts = {
        3 * i - 50: "".join(rng.choices(parts, k=4)) + generate_text(i, 3)
        for i in range(90)
    }
    texts |= dict.fromkeys(range(1000, 1045), parts[0] * 2)
    with configured(spark, execution_arrow_maxRecordsPerBatch=7):
        result = find_repeated_passages(
            documents(spark, list(texts.items())), window, shard_bytes=5 * window
        )
        assert collect_dedup_results(result) == brute_force_dedup(texts, window)


def test_sample_documents_match_reference(spark, data_dir, sample_texts):
    expected = {}
    for doc_id, (spans, deduped_bytes) in brute_force_dedup(sample_texts, 100).items():
        n_bytes = len(sample_texts[doc_id].encode())
        n_removed = sum(end - start for start, end in spans)
        expected[doc_id] = (
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
    assert {
        row[0]: row[1:] for row in repeated_passage_report(spark, data_dir).collect()
    } == expected


def test_removal_respects_utf8_boundaries_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(1, 40)
    docs = documents(
        spark, [passage + "é", "new " + passage + "è end", passage, None, ""]
    )
    rows = {
        row.doc_id: (row.text, row.n_chars)
        for row in remove_repeated_passages(docs).collect()
    }
    assert rows == {
        0: (passage + "é", len(passage) + 1),
        1: ("new  end", 8),
        3: (None, None),
        4: ("", 0),
    }


def test_handles_edge_cases_and_empty_input(awkward, awkward_docs, no_docs):
    rows = find_repeated_passages(awkward_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in awkward)
    assert {row.doc_id: list(map(tuple, row.spans)) for row in rows if row.spans} == {
        10: [(6, 210_000)]
    }
    assert find_repeated_passages(no_docs).collect() == []
