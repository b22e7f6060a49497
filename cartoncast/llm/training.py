"""Select and sample labelled documents for classifier training."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, make_valid_utf8

from cartoncast.llm.corpus import checkpoint_table

_MIN_TEXTS_THAT_FIT = 10


class TrainingSample(NamedTuple):
    """Untruncated texts with their binary labels and document ids, in sampling order."""

    texts: list[str]
    labels: np.ndarray
    doc_ids: list[int]


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a fold membership predicate based on the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return expr(f"crc32(CAST(doc_id AS STRING)) % {n_folds} <=> {fold}")


def known_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values are dropped, and conflicting labels resolve to 1."""
    int_labels_df = labels.select(
        "doc_id", col(label_column).cast("int").alias("label")
    )
    return (
        int_labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(label) AS label"))
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Sample untruncated texts and their labels by ``doc_id`` hash, limited to ``max_rows`` and ``max_bytes`` in total.

    The sample is independent of partitioning. Null and empty texts carry no training signal and are excluded.
    Texts larger than a tenth of ``max_bytes`` are also excluded so that they cannot dominate the byte budget.
    """
    sampled_labels_df = (
        known_labels(labels, label_column)
        .selectExpr("*", "xxhash64(doc_id) AS draw")
        .orderBy("draw")
        .limit(max_rows)
    )
    texts_df = docs.select("doc_id", "text").filter(
        f"octet_length(text) BETWEEN 1 AND {max_bytes // _MIN_TEXTS_THAT_FIT}"
    )
    sample = texts_df.join(broadcast(sampled_labels_df), "doc_id").groupBy(
        "draw", "doc_id", "label"
    )
    sample = checkpoint_table(sample.agg(expr("min(text) AS text")), "training-sample")
    sizes = sorted(sample.selectExpr("draw", "octet_length(text) AS size").collect())
    n_rows = bisect_right(list(accumulate(row.size for row in sizes)), max_bytes)
    is_within_budget = col("draw") <= sizes[n_rows - 1].draw if n_rows else lit(False)
    rows = sorted(
        sample.filter(is_within_budget)
        .withColumn("text", make_valid_utf8("text"))
        .collect()
    )
    return TrainingSample(
        [row.text for row in rows],
        np.array([row.label for row in rows], np.int32),
        [row.doc_id for row in rows],
    )
