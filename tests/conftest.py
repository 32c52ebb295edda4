"""Shared Spark session and warehouse fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortwise.session import RECOMMENDED_SETTINGS
from tests.support.warehouses import EDGE_CASE_TABLES, write_warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session with a large UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated() -> str:
    """Return the path of the smallest generated warehouse."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an edge-case warehouse with nulls, ties, duplicates and malformed values."""
    return write_warehouse(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a warehouse with empty tables."""
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["generated", "awkward", "empty"])
def warehouse(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the generated, edge-case and empty warehouses."""
    return request.getfixturevalue(request.param)
