"""Fixtures for the edge-case corpus, the empty corpus, and the sample texts and labels keyed by document ID."""

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import make_edge_case_rows, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def awkward():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def awkward_docs(spark, awkward):
    return with_conflicting_columns(documents(spark, awkward))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }


@pytest.fixture(scope="session")
def sample_labels(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
