"""Shared fixtures: a local Spark session and the datasets used to test every job."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import make_edge_case_tables
from tests.support.data import CLUSTER_LIKE_CONF, Data, settings, write_tables
from traitlens.runtime.session import build_session

# Tune the JVM to reuse a small set of memory pages, which speeds up thousands of tiny Spark jobs.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


def get_data_dir(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Data:
    """Return a dataset of 1,000 vloggers from the shared test data."""
    return Data(spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def large_sample(spark: SparkSession) -> Data:
    """Return a dataset of 10,000 vloggers, enough to evaluate a model on held-out rows."""
    return Data(spark, get_data_dir("sf0.1"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Data:
    """Return a small synthetic dataset that covers edge cases."""
    return Data(
        spark, write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())
    )


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to plan queries as if the inputs were too large to broadcast."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data(request: pytest.FixtureRequest) -> Data:
    """Parametrize over sample data (default config) and edge-case data (cluster-like config)."""
    if request.param == "awkward":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(request.param)
