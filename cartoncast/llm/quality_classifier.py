"""A fastText-style quality classifier based on averaged subword embeddings (Joulin et al. 2017).

Each document is represented by the mean embedding of its hashed words and character n-grams, which a softmax
layer maps to a probability. Case and punctuation are preserved because they often signal low-quality text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import DoubleType

from cartoncast.llm.features import (
    SpanHasher,
    hashes_to_buckets,
    iter_code_point_chunks,
    find_true_runs,
)
from cartoncast.llm.training import sample_labelled_documents
from cartoncast.llm.workers import make_document_udf, cache_per_worker

_NGRAM_SIZES = (2, 3, 4)
# Sentinel hash for a word that repeats the previous word, a signal that averaging would otherwise lose.
_DITTO = np.uint64(0)


class QualityModel(NamedTuple):
    """Embedding vectors indexed by hash bucket, plus the softmax weights and biases for labels 0 and 1."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, mean_vector: np.ndarray) -> np.ndarray:
        logits = (self.weights @ mean_vector + self.biases).astype(np.float64)
        exp_logits = np.exp(logits - logits.max())
        return exp_logits / exp_logits.sum()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Train on a sample of labelled documents, capped at ``max_rows`` untruncated texts and ``max_bytes`` in total."""
    sample = sample_labelled_documents(docs, labels, label_column, max_rows, max_bytes)
    return fit_quality_model(sample.texts, sample.labels)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 based only on its full text.

    Null, empty or blank text is scored from the biases alone, and a model trained on no data scores 0.5. Rows are
    scored independently, so duplicate rows and null ids are preserved. Other columns are ignored, and empty input
    returns no rows.
    """
    return docs.select(
        "doc_id", _build_score_column(docs.sparkSession, model).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep documents whose ``score_quality`` score is at least ``threshold``, preserving all columns."""
    return docs.filter(_build_score_column(docs.sparkSession, model) >= threshold)


def fit_quality_model(
    texts: list[str],
    labels: np.ndarray,
    bucket_bits: int = 18,
    dimensions: int = 8,
    epochs: int = 2,
    min_steps: int = 8_000,
    learning_rate: float = 0.2,
) -> QualityModel:
    """Fit the model by SGD, with one document per step, linear learning rate decay to zero and a fixed seed."""
    rng = np.random.default_rng(0)
    hasher = SpanHasher()
    vectors = np.zeros((1 << bucket_bits, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    model = QualityModel(vectors, weights, np.zeros(2, np.float32))
    if not texts:
        return model

    order = np.concatenate(
        [
            rng.permutation(len(texts))
            for _ in range(max(epochs, min_steps // len(texts)))
        ]
    )
    row_view = vectors.view(f"V{vectors.strides[0]}")
    for step_size, doc_index in zip(np.linspace(learning_rate, 0, len(order)), order):
        # Recompute features at each step, since caching them would take several times the memory of the text.
        buckets, frequencies = _bag_of_features(texts[doc_index], hasher, len(vectors))
        feature_vectors = vectors.take(buckets, axis=0)
        mean_vector = frequencies @ feature_vectors
        error = (
            step_size
            * (np.eye(2)[labels[doc_index]] - model.probabilities(mean_vector))
        ).astype(np.float32)
        # Normalize the update so that the mean vector moves equally far for long and short documents.
        feature_vectors += np.outer(
            frequencies / (frequencies @ frequencies), error @ weights
        )
        row_view.put(buckets, feature_vectors.view(row_view.dtype))
        weights += np.outer(error, mean_vector)
        model.biases[:] += error
    return model


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    get_model_and_hasher = cache_per_worker(
        spark, lambda *arrays: (QualityModel(*arrays), SpanHasher()), *model
    )

    def score_text(text: str | None) -> float:
        model, hasher = get_model_and_hasher()
        vector_sum = np.zeros(model.vectors.shape[1])
        n_features = 0
        for buckets in _iter_hashed_features(text, hasher, len(model.vectors)):
            vector_sum += np.ones(len(buckets), np.float32) @ model.vectors.take(
                buckets, axis=0
            )
            n_features += len(buckets)
        return float(model.probabilities(vector_sum / max(n_features, 1))[1])

    return make_document_udf(score_text, DoubleType())(make_valid_utf8("text"))


def _bag_of_features(
    text: str, hasher: SpanHasher, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct feature buckets and their relative frequencies."""
    features = np.concatenate(
        [np.empty(0, np.int64), *_iter_hashed_features(text, hasher, n_buckets)]
    )
    buckets, counts = np.unique(features.astype(np.int32), return_counts=True)
    return buckets, (counts / max(len(features), 1)).astype(np.float32)


def _iter_hashed_features(
    text: str | None, hasher: SpanHasher, n_buckets: int
) -> Iterator[np.ndarray]:
    """For each text chunk, yield the hash buckets of its words and of each space-padded word's character n-grams."""
    for code_points in iter_code_point_chunks(text):
        in_word = code_points > 32
        prefix_sums = hasher.sums(np.maximum(code_points, 32))
        starts, ends = find_true_runs(in_word)
        word_hashes = hasher.spans(prefix_sums, starts - 1, ends + 1)
        word_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _DITTO
        hashes = [word_hashes]
        ngram_mask = in_word[1:] | in_word[:-1]
        for size in _NGRAM_SIZES:
            hashes.append(
                hasher.spans(prefix_sums, slice(len(ngram_mask)), slice(size, None))[
                    ngram_mask
                ]
            )
            ngram_mask = ngram_mask[:-1] & in_word[size - 1 : -1]
        yield hashes_to_buckets(np.concatenate(hashes), n_buckets)
