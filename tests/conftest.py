"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelcast.plans.run import Run
from panelcast.session import get_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to expose timezone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    yield session
    session.stop()


def _generated_data_dir(scale: str) -> str:
    base_dir = os.environ.get("TEST_DATA_DIR")
    if not base_dir:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(base_dir, scale))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the directory of generated tables with about ten areas."""
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of generated tables with about a hundred areas."""
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables made up mostly of edge cases and return their directory."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Run:
    return Run(spark, str(tmp_path / "output"))
