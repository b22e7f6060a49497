"""Test that distributed ranking matches Spark's single-task window functions."""

import pytest
from pyspark.sql.functions import desc

from cartoncast.operators.ranking import with_row_number, with_quartile
from tests.support import collect_tuples


@pytest.fixture
def rows(spark):
    """Build groups of 1 to 7 rows and a large group spanning many range partitions, with a third of the scores tied."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(1, 1000).selectExpr(
        "id",
        "nullif(least(int(sqrt(2 * id) + 0.5), 8), 3) AS team",
        "if(id % 3 = 0, 0, hash(id) % 50) AS score",
    )


def test_row_numbers_and_group_sizes_match_window_functions(rows):
    ranked_df = with_row_number(rows, ["score", "id"], by=["team"])
    window_exprs = (
        "row_number() OVER (PARTITION BY team ORDER BY score, id)",
        "count(*) OVER (PARTITION BY team)",
    )
    assert collect_tuples(ranked_df, "id", "position", "group_size") == collect_tuples(
        rows, "id", *window_exprs
    )


@pytest.mark.parametrize(
    ("by", "partition"), [([], ""), (["team"], "PARTITION BY team")]
)
def test_quartiles_match_ntile(rows, by, partition):
    ranked_df = with_quartile(rows, [desc("score"), "id"], by)
    window_expr = f"ntile(4) OVER ({partition} ORDER BY score DESC, id)"
    assert collect_tuples(ranked_df, "id", "quartile") == collect_tuples(
        rows, "id", window_expr
    )
