"""Test SimHash fingerprints, the trie join and connected components against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cartoncast.llm import simhash
from cartoncast.llm.components import connected_components
from cartoncast.llm.hamming_trie import find_hamming_edges
from cartoncast.llm.queries import near_duplicate_components
from tests.llm.texts import documents, generate_text


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "One  TWO",
        "É a\xa0b\x0bc\x1cd e",
        "a b     ",
        generate_text(1, 300),
    ],
)
def test_fingerprint_matches_reference_with_small_chunks(text, monkeypatch):
    monkeypatch.setattr(simhash, "_STEP_BYTES", 2)
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("budget", "cell_rows"), [(0, 1000), (3, 1000), (6, 1000), (3, 150)]
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, budget, cell_rows):
    rng = random.Random(budget)
    # Most initial values share their upper 32 bits to skew the cells; the loop adds chains of near-duplicates.
    values = [0xFEDCBA98 << 32 | rng.getrandbits(32) for _ in range(250)] + [
        rng.getrandbits(64) for _ in range(50)
    ]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, budget + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {value - 2**63: value for value in values}
    edges = find_hamming_edges(
        spark.createDataFrame([(key,) for key in fingerprints], "fingerprint bigint"),
        budget,
        cell_rows,
    )
    assert reference_connected_components(
        fingerprints, edges.collect()
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, budget)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, node) for node in range(100, 200)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node bigint, other bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_sample_documents_match_reference(spark, data_dir, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(map(tuple, near_duplicate_components(spark, data_dir).collect()))
        == expected
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = generate_text(1, 4000)
    docs = documents(
        spark, [generate_text(2, 50), text + " more", text.upper(), *[text] * 200]
    )
    assert sorted(
        row.doc_id for row in simhash.drop_near_duplicates(docs).collect()
    ) == [0, 1]


def test_handles_edge_cases_and_empty_input(awkward_docs, no_docs):
    groups = Counter(
        (row.doc_id, row.component_id)
        for row in simhash.find_near_duplicate_groups(awkward_docs).collect()
    )
    root_pairs = [(doc_id, doc_id) for doc_id in (1, 2, None, 6, 6, 7, 7, -9, 10)]
    assert groups == Counter([*root_pairs, (3, 2), (4, 2)])
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []
