"""Near-duplicate detection with SimHash (Charikar 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import LongType

from cartoncast.errors import SettingsError
from cartoncast.llm.components import connected_components
from cartoncast.llm.corpus import (
    DOC_KEY_EXPR,
    ROW_KEY,
    TEXT_HASH_EXPR,
    checkpoint_table,
    to_keyed_rows,
)
from cartoncast.llm.hamming_trie import find_hamming_edges
from cartoncast.llm.workers import make_document_udf

_SEED = 42
_WORD_END_PATTERN = re.compile(rb"[\x20\x09-\x0D]|\Z")
_STEP_BYTES = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is identified by
    its smallest ``doc_id``, or null if it has none. Null, empty and blank texts have fingerprint 0 and are linked
    as usual. Texts are never truncated, duplicate rows are preserved, and other columns are ignored. Empty input
    produces empty output.
    """
    components_df = _assign_components(docs, shingle_words, max_distance)
    return components_df.selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, preserving all columns."""
    components_df = _assign_components(docs, shingle_words, max_distance)
    canonical_keys_df = (
        components_df.filter("doc = first.doc AND variant = first.variant")
        .groupBy(*ROW_KEY)
        .count()
    )
    canonical_keys_df = checkpoint_table(canonical_keys_df, "keepers")
    deduped_df = to_keyed_rows(docs).join(
        canonical_keys_df.filter("count = 1"), ROW_KEY, "left_semi"
    )
    duplicate_keys_df = canonical_keys_df.filter("count > 1")
    if not duplicate_keys_df.isEmpty():
        deduped_df = deduped_df.unionByName(
            to_keyed_rows(docs)
            .join(duplicate_keys_df, ROW_KEY, "left_semi")
            .dropDuplicates(ROW_KEY)
        )
    return deduped_df.select("row.*")


def fingerprint(data: bytes | None, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(data or b"", shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _iter_shingles(data: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield ASCII-lowercased shingles of ``size`` words, chunk by chunk. A text with fewer words forms one shingle."""
    start, words = 0, []
    while start < len(data):
        end = _WORD_END_PATTERN.search(data, start + _STEP_BYTES).start()
        overlap = words[max(len(words) - size + 1, 0) :]
        if chunk_words := data[start:end].lower().split():
            words = overlap + chunk_words
            yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
        start = end
    if 0 < len(words) < size:
        yield [b" ".join(words)]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the key of its component's canonical row in ``first``."""
    if shingle_words < 1:
        raise SettingsError("shingle_words must be positive")
    simhash = make_document_udf(
        partial(fingerprint, shingle_words=shingle_words), LongType()
    )(col("text").cast("binary"))
    fingerprints_df = docs.select(
        "doc_id", expr(DOC_KEY_EXPR), expr(TEXT_HASH_EXPR), simhash.alias("fingerprint")
    )
    fingerprints_df = checkpoint_table(fingerprints_df, "fingerprints")
    # Collapse any number of exact duplicates into a single graph node.
    nodes_df = fingerprints_df.groupBy("fingerprint").agg(
        expr("min(struct(doc, variant, doc_id)) AS first")
    )
    nodes_df = checkpoint_table(nodes_df, "distinct-fingerprints")
    roots_df = connected_components(
        find_hamming_edges(nodes_df.select("fingerprint"), max_distance)
    )
    nodes_df = nodes_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes_df = checkpoint_table(
        nodes_df.withColumn("root", coalesce("root", "fingerprint")), "components"
    )
    canonical_df = checkpoint_table(
        nodes_df.groupBy("root").agg(expr("min(first) AS first")), "component-firsts"
    )
    return fingerprints_df.join(
        nodes_df.drop("first").join(canonical_df, "root"), "fingerprint"
    )
