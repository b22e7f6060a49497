"""Helpers for building small synthetic test corpora."""

import random
import string
from contextlib import contextmanager

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "row doc variant data score kept fingerprint spans block bit ids length count rest removals ends x0".split()


def generate_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(
        generate_word(int(vocab_size ** rng.random())) for _ in range(n_words)
    )


def generate_word(word_id: int) -> str:
    rng = random.Random(-word_id)
    return "".join(rng.choices(string.ascii_lowercase[6:], k=rng.randint(2, 9)))


def documents(spark, rows, n_partitions: int = 3):
    """Build a documents DataFrame from (doc_id, text[, lang, source]) tuples, or from plain texts with IDs from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows = [
        (*(row + ("en", "web"))[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, generate_text(1, 80), "en", "web"),
        (2, None, "en", "web"),
        (3, "", None, None),
        (4, " \t\n", "en", None),
        (None, generate_text(5, 60), None, "web"),
        (6, generate_text(6, 70), "en", "web"),
        (6, generate_text(6, 70), "en", "web"),
        (7, generate_text(7, 50), "de", "web"),
        (7, generate_text(8, 50), "de", "web"),
        (-9, generate_text(9, 60_000), "en", "books"),
        (10, "é😀" * 35_000, "en", "web"),
    ]


@contextmanager
def configured(spark, **settings):
    """Temporarily override ``spark.sql.*`` settings. Underscores in keyword names are replaced with dots."""
    overrides = {
        "spark.sql." + name.replace("_", "."): value for name, value in settings.items()
    }
    original_values = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
