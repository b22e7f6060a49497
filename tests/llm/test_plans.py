"""Check that the corpus queries' physical plans avoid operators that scale poorly."""

import re

import pytest

from cartoncast.llm import queries
from tests.llm.texts import documents, generate_text


def capture_executed_plans(spark, action) -> str:
    """Run ``action`` and return all executed physical plans, including those for intermediate tables."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_description = f"plans of {id(action)}"
    spark.sparkContext.setJobDescription(job_description)
    try:
        action()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList()
    executions = map(executions.apply, range(executions.size()))
    return "\n".join(
        run.physicalPlanDescription()
        for run in executions
        if run.description() == job_description
    )


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.document_shards])
def test_sql_only_operators_avoid_python_udfs_and_cross_joins(spark, tmp_path, query):
    documents(spark, [generate_text(seed, 30) for seed in range(5)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plans = capture_executed_plans(spark, lambda: query(spark, str(tmp_path)).collect())
    assert "Scan parquet" in plans and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans
    )
