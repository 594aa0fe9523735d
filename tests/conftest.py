"""Shared pytest fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.building import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "ERROR",
        # A time zone with daylight saving exposes unintended conversions of naive timestamps.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    return build_session("tallyhouse tests", "local[*]", settings)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> DataFolder:
    """Generate tables with many nulls, duplicates, boundary values and hot keys."""
    return write_edge_case_tables(
        DataFolder(spark, tmp_path_factory.mktemp("awkward")), seed=1
    )


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Create a folder of empty input tables for a test to populate."""
    return DataFolder(spark, tmp_path / "data")


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "out")


@pytest.fixture
def with_settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
