"""End-to-end corpus pipeline tests with injected cases. The secret and the low-quality text are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cartoncast.llm.queries import BYTE_TOKENIZER
from cartoncast.llm.tokenization import resolve_tokenizer_path
from tests.llm.texts import CONFLICTING_COLUMNS, documents, generate_text

PASSAGE = generate_text(500, 60)
INJECTED_DOCS = {
    1000: generate_text(1000, 3000),
    1001: generate_text(1000, 3000) + " more",
    1002: f"{generate_text(1002, 30)}.{PASSAGE}.",
    1003: f"{generate_text(1003, 30)},{PASSAGE},{generate_text(1004, 30)}",
    1005: f"{generate_text(1005, 200)} token={'k' * 20} {generate_text(1006, 30)}",
    1007: generate_text(1007, 50).replace(" ", "### "),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            seed,
            (
                generate_text(seed, 40)
                if seed % 2
                else generate_text(seed, 40).replace(" ", "### ")
            ),
        )
        for seed in range(100)
    ]
    documents(spark, rows + list(INJECTED_DOCS.items())).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.range(100).selectExpr("id AS doc_id", "id % 2 AS quality").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, folder):
    token_ids_by_doc = {}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    for row in sorted(corpus_pipeline.run(spark, folder).collect()):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == {
        **{seed: generate_text(seed, 40) for seed in range(1, 100, 2)},
        1000: INJECTED_DOCS[1000],
        1002: INJECTED_DOCS[1002],
        1003: INJECTED_DOCS[1003].replace(PASSAGE, ""),
        1005: INJECTED_DOCS[1005].replace("k" * 20, "[REDACTED]"),
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_on_edge_case_rows(
    spark, folder, awkward, awkward_docs, no_docs, name, stage
):
    result = stage(spark, awkward_docs, folder)
    assert result.dtypes == awkward_docs.dtypes
    rows = result.collect()
    assert {row[5:] for row in rows} == {tuple(CONFLICTING_COLUMNS)}
    changed_ids = Counter(
        row[0]
        for row in (Counter(awkward) - Counter(row[:4] for row in rows)).elements()
    )
    if name == "quality_classifier":
        assert set(changed_ids) <= {2, 3, 4, 10}
    else:
        assert changed_ids == Counter(
            {"simhash_near_dedup": [3, 4, 6], "suffix_array_dedup": [10]}.get(name)
        )
    assert stage(spark, no_docs, folder).collect() == []


def test_packs_all_edge_case_rows(spark, folder, awkward, awkward_docs, no_docs):
    assert corpus_pipeline.pack_sequences(spark, awkward_docs, folder).filter(
        "piece = 0"
    ).count() == len(awkward)
    assert corpus_pipeline.pack_sequences(spark, no_docs, folder).collect() == []
