"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from forecourt.session import MAX_GROUP_ROWS, build_session
from forecourt.sources.tables import TableStore
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import write_tables

pytest.register_assert_rewrite("tests.support.compare")
settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("repeatable")


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.log.level": "ERROR"}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Directory of sample tables with typical data."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Directory of sample tables with enough rows to measure the accuracy of estimates."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with nulls, extreme values, duplicates and skewed keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(request: pytest.FixtureRequest) -> str:
    """Data directory of the fixture named by the indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths by disabling broadcast joins and lowering the hot-key threshold."""
    conf_overrides = {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_GROUP_ROWS: "4"}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
