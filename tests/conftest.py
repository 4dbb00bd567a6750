"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest

from playtrail.session import session_builder
from playtrail.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparison")

# The tests run thousands of tiny jobs, so planning and compilation dominate the run time.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Local Spark session. Its time zone has DST transitions, which must not affect any result."""
    session = (
        session_builder("playtrail tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.hadoop.fs.viewfs.mounttable.cluster.link./disk", "file:///")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Directory of sample tables with about 150 listeners."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Directory of sample tables with enough listeners to evaluate a model."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of edge-case tables."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward", "sample", "empty"])
def data_dir(request) -> str:
    """Input directory, parametrized over the edge-case, sample and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Empty store in a temporary directory."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(params=["mounted", "through Spark only"])
def address(request) -> Callable[[Path], str]:
    """Path formatter, parametrized over plain local paths and ``viewfs://`` URIs that only Hadoop can open."""
    return str if request.param == "mounted" else "viewfs://cluster/disk{}".format
