"""Shared helpers for corpus operators: reading tables, building row keys, replacing text and checkpointing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from cartoncast.session import get_parallelism
from cartoncast.sources.files import Location, escape_glob
from cartoncast.sources.scratch import materialize

# Rows with a null id sort last.
DOC_KEY_EXPR = f"coalesce(CAST(doc_id AS BIGINT), {2**63 - 1}) AS doc"
# Distinguishes different texts that share an id. Rows with the same id and text hash are duplicates.
TEXT_HASH_EXPR = "xxhash64(coalesce(text, '')) AS variant"
ROW_KEY = ["doc", "variant"]

# Applied while writing a checkpoint. Rows contain full documents, so Arrow batches are limited by size in bytes.
_CHECKPOINT_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``data_dir/<name>.parquet``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A single file may not be splittable, so it is repartitioned across all cores."""
    docs = read_table(spark, data_dir, "documents")
    is_single_file = Location(spark, f"{data_dir}/documents.parquet").is_file()
    return docs.repartition(get_parallelism(spark)) if is_single_file else docs


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add the row key and nest the original columns in a ``row`` struct to avoid column name collisions."""
    return docs.selectExpr(DOC_KEY_EXPR, TEXT_HASH_EXPR, "struct(*) AS row")


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct with its text replaced. Recompute ``n_chars``, if present, where the text changed."""
    row = col("row").withField("text", col("text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        n_chars = expr("if(text <=> row.text, row.n_chars, length(text))")
        row = row.withField("n_chars", n_chars.cast(row_schema["n_chars"].dataType))
    return df.select("row", text.alias("text")).select(row.alias("row")).select("row.*")


def checkpoint_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _CHECKPOINT_WRITE_CONF}
    try:
        for name, value in _CHECKPOINT_WRITE_CONF.items():
            conf.set(name, value)
        return materialize(df, label)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def broadcast_if_small(
    df: DataFrame, n_bytes: int, max_bytes: int = 64 << 20
) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is at most ``max_bytes``; otherwise fall back to a shuffle join."""
    return broadcast(df) if n_bytes <= max_bytes else df
