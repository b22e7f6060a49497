"""Test block-max search against brute-force pairwise scoring."""

import duckdb
import numpy as np
import pytest

from cartoncast.llm.queries import nearest_embeddings, get_reference_sql
from cartoncast.llm.search import BlockSearcher, build_block_index, quantize, top_k

VECTORS_SCHEMA = "vec_id bigint, weights array<bigint>"


@pytest.mark.parametrize("magnitude", [1, 3000, 10**8])
def test_top_k_across_shards_with_ties_and_negative_weights(spark, magnitude):
    matrix = np.random.default_rng(0).integers(-magnitude, magnitude + 1, (300, 6))
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    queries = vectors.filter("vec_id % 7 = 0")
    hits = top_k(
        build_block_index(vectors, 4), queries, blocks_per_shard=20, queries_per_batch=9
    )
    expected = []
    for query_id in range(0, 300, 7):
        scores = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(matrix @ matrix[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:5], 1)
        ]
    assert sorted(map(tuple, hits.collect())) == expected


def test_prunes_blocks_below_kth_score(spark):
    topics = np.repeat(np.eye(20, dtype=int), 32, axis=0)
    matrix = 100 * topics + np.random.default_rng(1).integers(0, 5, topics.shape)
    index = build_block_index(
        spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    ).toArrow()
    searcher = BlockSearcher(index, matrix)
    _, scores = searcher.search(matrix[0], 5, None)
    assert scores.tolist() == sorted(matrix @ matrix[0], reverse=True)[:5]
    assert searcher.blocks_scored <= 3 and index.num_rows >= 40


def test_sample_embeddings_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(get_reference_sql("nearest_embeddings")).fetchall()
    assert sorted(map(tuple, nearest_embeddings(spark, data_dir).collect())) == sorted(
        expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    invalid_rows = [
        (1, None),
        (2, [None, 1.0]),
        (3, [float("nan")]),
        (4, [float("-inf")]),
        (None, [9.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.001]),
        (5, [0.5]),
        (5, [0.5]),
        (6, []),
        (7, [1e30, 0.0, 3.0]),
    ]
    embeddings = spark.createDataFrame(
        invalid_rows + valid_rows, "vec_id int, embedding array<float>"
    )
    vectors = quantize(embeddings.selectExpr("*", "1 AS weights"))
    index = build_block_index(vectors)
    queries = vectors.filter("vec_id = 0")
    assert sorted(top_k(index, queries).collect()) == [
        (0, 1, 7, 2**63 - 1),
        (0, 2, 5, 32768),
        (0, 3, 6, 0),
    ]
    assert top_k(index, vectors.limit(0)).collect() == []
    assert top_k(build_block_index(vectors.limit(0)), queries).collect() == []
