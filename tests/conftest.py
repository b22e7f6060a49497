"""Shared fixtures for the Spark session, sample tables and cached results of the built-in queries."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from cartoncast import Warehouse
from cartoncast.session import build_session
from tests.support import SampleRuns, SqlTables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of sample tables, relative to TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    config = {
        "spark.driver.memory": "8g",
        # Disable the optimising JIT compiler: its overhead outweighs the speedup on short runs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def sql(data_dir) -> SqlTables:
    return SqlTables(data_dir)


@pytest.fixture(scope="session")
def runs(spark, data_dir, tmp_path_factory) -> Iterator[SampleRuns]:
    pool = ThreadPoolExecutor(6)
    yield SampleRuns(spark, data_dir, tmp_path_factory.mktemp("outputs"), pool)
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
