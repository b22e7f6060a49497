"""Predefined corpus queries. Each applies one operator to a full table in ``data_dir`` and summarizes the output."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from cartoncast.functions.literals import literal, literal_list
from cartoncast.llm import packing, search, toxicity
from cartoncast.llm.corpus import read_documents, read_table
from cartoncast.llm.passage_dedup import find_repeated_passages
from cartoncast.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from cartoncast.llm.quality_rules import apply_quality_rules
from cartoncast.llm.sharding import assign_shards
from cartoncast.llm.simhash import find_near_duplicate_groups
from cartoncast.llm.tokenization import (
    ID_BYTES,
    encode_with_library,
    round_trip,
    resolve_tokenizer_path,
)
from cartoncast.llm.training import in_fold

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# (number of folds, index of the fold held out from training)
TOXICITY_HOLDOUT = (4, 2)
QUALITY_HOLDOUT = (5, 0)
THRESHOLD = 0.3

_PREDICTED_EXPR = f"CAST(score >= {THRESHOLD}D AS INT) AS predicted"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th vector by quantized inner product, excluding self-matches."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"))
    return search.top_k(
        search.build_block_index(vectors), vectors.filter("vec_id % 50 = 0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id", *stat_columns, "base_failed", "kept", "distance"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the global (``predicted``) and per-language (``flagged``) thresholds."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(*TOXICITY_HOLDOUT)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scores_df = toxicity.detect_toxicity(docs, train_labels, default=THRESHOLD)
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr(_PREDICTED_EXPR),
        "threshold",
        "flagged",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 64 shards."""
    return assign_shards(read_table(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return round_trip(read_documents(spark, data_dir), tokenizer_path).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of 100+ bytes, with a digest of the remainder."""
    return find_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and a checksum of its token ids."""
    encoded_df = encode_with_library(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return packing.pack(
        packing.chunk_documents(encoded_df)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the subword classifier."""
    scores_df = score_quality(
        read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scores_df.select(
        "doc_id",
        in_fold(*QUALITY_HOLDOUT).alias("held_out"),
        "score",
        expr(_PREDICTED_EXPR),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return train_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text()
