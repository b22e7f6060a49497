"""A convolutional toxicity classifier (Kim 2014), with decision thresholds calibrated per language.

Each word vector is the sum of the hashed embeddings of the word and two of its prefixes, so inflected forms share
parameters. Convolution filters of several widths are max-pooled over the full text, so a few toxic words carry
as much weight in a long document as in a short one.
"""

from __future__ import annotations

from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, make_valid_utf8
from pyspark.sql.types import DoubleType

from cartoncast.errors import SettingsError
from cartoncast.llm.corpus import broadcast_if_small, checkpoint_table
from cartoncast.llm.features import (
    SpanHasher,
    hashes_to_buckets,
    iter_code_point_chunks,
    find_true_runs,
)
from cartoncast.llm.training import (
    TrainingSample,
    known_labels,
    sample_labelled_documents,
)
from cartoncast.llm.workers import make_document_udf, cache_per_worker
from cartoncast.session import meanwhile

# Default size limits for the training sample.
MAX_ROWS = 12_000
MAX_BYTES = 32 << 20

_PREFIX_LENGTHS = (4, 6)
_WORDS_PER_CHUNK = 4096
_THRESHOLD_STEPS = 1000


class ToxicityModel(NamedTuple):
    """Parameters of the embedding, convolution and output layers.

    ``embeddings`` has one row per hash bucket and a final zero row for padding. The axes of ``filters`` are
    (filter, word, dimension).
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def words(self, text: str | None, hasher: SpanHasher) -> np.ndarray:
        """Return the embedding indices of each alphanumeric word, padded so that every filter covers every word."""
        n_buckets = len(self.embeddings) - 1
        padding = np.full(
            (1 + len(_PREFIX_LENGTHS), self.filters.shape[1]), n_buckets, np.int32
        )
        parts = [padding]
        for code_points in iter_code_point_chunks(text and text.lower()):
            starts, ends = find_true_runs(np.strings.isalnum(code_points.view("<U1")))
            ends = np.stack(
                [
                    ends,
                    *(np.minimum(starts + length, ends) for length in _PREFIX_LENGTHS),
                ]
            )
            # Salt the hashes so that a short word and an identical prefix get separate embeddings.
            salts = np.arange(1, 2 * len(ends), 2, dtype=np.uint64)[:, None]
            parts.append(
                hashes_to_buckets(
                    hasher.spans(hasher.sums(code_points), starts, ends) * salts,
                    n_buckets,
                )
            )
        return np.concatenate([*parts, padding], axis=1, dtype=np.int32)

    def pool(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the start position of the selected window."""
        n_filters, width, _ = self.filters.shape
        maxima = np.full(n_filters, -np.inf, np.float32)
        positions = np.zeros(n_filters, np.int64)
        for start in range(0, word_ids.shape[1] - width + 1, _WORDS_PER_CHUNK):
            vectors = self.embeddings.take(
                word_ids[:, start : start + _WORDS_PER_CHUNK + width - 1], axis=0
            ).sum(axis=0)
            n_windows = len(vectors) - width + 1
            windows = np.concatenate(
                [vectors[shift : shift + n_windows] for shift in range(width)], axis=1
            )
            feature_maps = self.filters.reshape(n_filters, -1) @ windows.T
            chunk_argmax = feature_maps.argmax(axis=1)
            chunk_max = feature_maps[np.arange(n_filters), chunk_argmax]
            positions = np.where(chunk_max > maxima, start + chunk_argmax, positions)
            maxima = np.maximum(maxima, chunk_max)
        return np.maximum(maxima + self.filter_biases, 0), positions

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (pooled @ self.weights + self.bias[0]).astype(np.float64) / 2
        )

    def score(self, text: str | None, hasher: SpanHasher) -> float:
        return float(self.probability(self.pool(self.words(text, hasher))[0]))


def detect_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    default: float = 0.3,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
    n_folds: int = 3,
) -> DataFrame:
    """Train a model as in ``train_toxicity_model``, then apply ``score_toxicity`` and ``flag_toxic``.

    Thresholds are calibrated on all labelled rows. The model is overconfident on its training rows, so calibration
    uses ``compute_out_of_fold_scores`` for those. Without labels, every language uses the default threshold.
    """
    if n_folds < 2:
        raise SettingsError("n_folds must be at least 2")
    spark = docs.sparkSession
    sample = sample_labelled_documents(docs, labels, label_column, max_rows, max_bytes)
    model = fit_toxicity_model(sample.texts, sample.labels)
    with meanwhile(
        spark, lambda: checkpoint_table(score_toxicity(docs, model), "toxicity")
    ) as scores_future:
        oof_scores = {
            "doc_id": pa.array(sample.doc_ids, pa.int64()),
            "unseen_score": compute_out_of_fold_scores(sample, n_folds),
        }
    scores = scores_future.result()
    calibration_df = scores.join(
        broadcast(spark.createDataFrame(pa.table(oof_scores))), "doc_id", "left"
    )
    calibration_df = calibration_df.withColumn(
        "score", coalesce("unseen_score", "score")
    )
    return flag_toxic(
        scores,
        calibrate_thresholds(calibration_df, labels, label_column, default),
        default,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Fit a model on a sample of untruncated labelled documents, limited to ``max_rows`` and ``max_bytes`` in total."""
    sample = sample_labelled_documents(docs, labels, label_column, max_rows, max_bytes)
    return fit_toxicity_model(sample.texts, sample.labels)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``lang`` and ``score``, the probability of label 1 based only on the full text.

    Null or empty text is scored as having no informative words, and a model fitted on no data scores 0.1. Rows are
    scored independently, so duplicates and nulls are preserved. Other columns are ignored. Empty input produces
    empty output.
    """
    get_model_and_hasher = cache_per_worker(
        docs.sparkSession,
        lambda *arrays: (ToxicityModel(*arrays), SpanHasher()),
        *model,
    )

    def score(text: str | None) -> float:
        model, hasher = get_model_and_hasher()
        return model.score(text, hasher)

    return docs.select(
        "doc_id",
        "lang",
        make_document_udf(score, DoubleType())(make_valid_utf8("text")).alias("score"),
    )


def compute_out_of_fold_scores(sample: TrainingSample, n_folds: int) -> np.ndarray:
    """Score each text in the sample with a model fitted on the other folds."""
    folds = np.arange(len(sample.texts)) % n_folds
    scores = np.zeros(len(sample.texts))
    hasher = SpanHasher()
    for fold in np.unique(folds):
        is_held_out = folds == fold
        model = fit_toxicity_model(
            list(compress(sample.texts, ~is_held_out)), sample.labels[~is_held_out]
        )
        scores[is_held_out] = [
            model.score(text, hasher) for text in compress(sample.texts, is_held_out)
        ]
    return scores


def calibrate_thresholds(
    scores: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    default: float = 0.3,
    min_examples: int = 5,
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 over all labelled rows for each ``lang``.

    Thresholds are multiples of 0.001, and ties go to the one closest to ``default``. Languages with fewer than
    ``min_examples`` of either label are omitted.
    """
    valid_labels_df = checkpoint_table(
        known_labels(labels, label_column), "known-labels"
    )
    histogram_df = (
        scores.select("doc_id", "lang", "score")
        .join(valid_labels_df, "doc_id")
        .groupBy("lang", expr(f"floor({_THRESHOLD_STEPS} * score) AS step"))
        .agg(expr("sum(label) AS n_toxic"), expr("count(*) AS n"))
    )
    desc_window = "OVER (PARTITION BY lang ORDER BY step DESC)"
    # All thresholds down to the next non-empty score bin flag the same rows.
    lower_bound = f"(lead(step, 1, 0) {desc_window} + 1) / {_THRESHOLD_STEPS}"
    candidates_df = histogram_df.selectExpr(
        "lang",
        f"least(step / {_THRESHOLD_STEPS}, greatest({lower_bound}, {default}D)) AS threshold",
        f"sum(n_toxic) {desc_window} AS caught",
        f"sum(n) {desc_window} AS flagged",
        "sum(n_toxic) OVER (PARTITION BY lang) AS all_toxic",
        "sum(n - n_toxic) OVER (PARTITION BY lang) AS all_clean",
    ).filter(f"least(all_toxic, all_clean) >= {min_examples}")
    ranking_key = f"struct(2 * caught / (flagged + all_toxic), -abs(threshold - {default}D), threshold)"
    return candidates_df.groupBy("lang").agg(
        expr(f"max_by(threshold, {ranking_key}) AS threshold")
    )


def flag_toxic(
    scores: DataFrame, thresholds: DataFrame, default: float = 0.3
) -> DataFrame:
    """Add ``threshold`` and ``flagged`` to ``score_toxicity`` output, using ``default`` for uncalibrated languages."""
    thresholds = checkpoint_table(
        thresholds.selectExpr("lang AS calibrated", "threshold"), "thresholds"
    )
    thresholds = broadcast_if_small(thresholds, 256 * thresholds.count())
    joined_df = scores.select("doc_id", "lang", "score").join(
        thresholds, expr("lang <=> calibrated"), "left"
    )
    joined_df = joined_df.selectExpr(
        "doc_id", "lang", "score", f"coalesce(threshold, {default}D) AS threshold"
    )
    return joined_df.selectExpr("*", "score >= threshold AS flagged")


def fit_toxicity_model(
    texts: list[str],
    labels: np.ndarray,
    bucket_bits: int = 19,
    embedding_dim: int = 8,
    widths: tuple[int, ...] = (1, 2, 3),
    filters_per_width: int = 8,
    epochs: int = 3,
    min_steps: int = 500,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    embedding_lr: float = 2.0,
) -> ToxicityModel:
    """Fit the model by backpropagation with a fixed seed, using SGD for the embeddings and Adam for the other layers."""
    rng = np.random.default_rng(0)
    hasher = SpanHasher()
    filter_mask = (
        np.arange(max(widths)) < np.repeat(widths, filters_per_width)[:, None]
    )[:, :, None]
    base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    model = ToxicityModel(
        embeddings=np.zeros(((1 << bucket_bits) + 1, embedding_dim), np.float32),
        filters=(
            rng.normal(0, 0.2, (*filter_mask.shape[:2], embedding_dim)) * filter_mask
        ).astype(np.float32),
        filter_biases=np.full(len(filter_mask), 0.01, np.float32),
        weights=np.zeros(len(filter_mask), np.float32),
        bias=np.full(1, np.log(base_rate / (1 - base_rate)), np.float32),
    )
    if not texts:
        return model
    documents = [model.words(text, hasher) for text in texts]
    model.embeddings[:-1] = 0.01 * rng.standard_normal(
        (1 << bucket_bits, embedding_dim), np.float32
    )
    model.embeddings[:-1, 0] = _compute_initial_log_odds(
        documents, labels, len(model.embeddings), base_rate
    )[:-1]

    params = model[1:]
    moments = [np.zeros((2, *param.shape)) for param in params]
    n_steps = max(min_steps, epochs * len(texts) // batch_size)
    for step in range(1, n_steps + 1):
        batch, decay = (
            rng.integers(len(texts), size=batch_size),
            1 - (step - 1) / n_steps,
        )
        embedding_ids, embedding_gradients, gradients = _compute_gradients(
            model, [documents[i] for i in batch], labels[batch]
        )
        np.subtract.at(
            model.embeddings,
            embedding_ids,
            (embedding_lr * decay * embedding_gradients).astype(np.float32),
        )
        model.embeddings[-1] = 0
        gradients[0] *= filter_mask
        for param, (mean, mean_square), gradient in zip(params, moments, gradients):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            param -= (
                learning_rate
                * decay
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_square / (1 - 0.999**step)) + 1e-8)
            )
    return model


def _compute_gradients(
    model: ToxicityModel, documents: list[np.ndarray], labels: np.ndarray
) -> tuple:
    """Compute the gradients of the mean log loss.

    Return the embedding indices used, their gradients, and the gradients of the other four parameter arrays.
    """
    pooled, positions = map(np.stack, zip(*map(model.pool, documents)))
    shifts = np.arange(model.filters.shape[1])
    # Axes: word feature (full word or prefix), document, filter, position in the window.
    embedding_ids = np.stack(
        [
            word_ids[:, starts[:, None] + shifts]
            for word_ids, starts in zip(documents, positions)
        ],
        axis=1,
    )
    errors = (model.probability(pooled) - labels) / len(labels)
    upstream = errors[:, None] * model.weights * (pooled > 0)
    filter_gradients = np.einsum(
        "df,dfwe->fwe", upstream, model.embeddings[embedding_ids].sum(axis=0)
    )
    return (
        embedding_ids,
        upstream[:, :, None, None] * model.filters,
        [filter_gradients, upstream.sum(0), errors @ pooled, errors.sum()],
    )


def _compute_initial_log_odds(
    documents: list[np.ndarray], labels: np.ndarray, n_embeddings: int, base_rate: float
) -> np.ndarray:
    """Estimate how much each hash bucket raises the log odds of label 1, using a conservative Wilson lower bound.

    Max pooling propagates gradients to only one window, so rare words would seldom be learned from a random
    initialization.
    """
    counts = np.zeros((2, n_embeddings))
    for word_ids, label in zip(documents, labels):
        counts[label, word_ids] += 1
    n, z = np.maximum(counts.sum(axis=0), 1), 3.0
    lower_bound = (
        counts[1] + z * z / 2 - z * np.sqrt(counts.prod(axis=0) / n + z * z / 4)
    ) / (n + z * z)
    lower_bound = np.maximum(lower_bound, base_rate)
    return np.log(lower_bound / (1 - lower_bound) * (1 - base_rate) / base_rate)
