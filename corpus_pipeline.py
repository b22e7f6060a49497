"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
All stages except the last preserve the columns of ``docs``. See each stage's operator for how it handles null, empty
and very long texts, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from cartoncast.llm.corpus import checkpoint_table, read_documents
from cartoncast.llm.packing import chunk_documents, pack
from cartoncast.llm.passage_dedup import remove_repeated_passages
from cartoncast.llm.quality_classifier import filter_by_quality
from cartoncast.llm.queries import BYTE_TOKENIZER, THRESHOLD, quality_model
from cartoncast.llm.secret_scan import redact_secrets
from cartoncast.llm.simhash import drop_near_duplicates
from cartoncast.llm.tokenization import encode_with_library, resolve_tokenizer_path
from cartoncast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return filter_by_quality(docs, quality_model(spark, sf_dir), THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 100 bytes that duplicate earlier text, and drop documents left empty as a result."""
    return remove_repeated_passages(docs, min_length=100)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 2,048-token sequence."""
    chunks = chunk_documents(
        encode_with_library(docs, resolve_tokenizer_path(BYTE_TOKENIZER)), capacity=2048
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")), capacity=2048)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder of the tables documents and labels")
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
