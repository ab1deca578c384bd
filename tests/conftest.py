"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from epiloom.session import build_session
from tests.awkward import write_tables
from tests.support import LARGE_INPUT_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many short queries, which do not benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which contains about 10,000 reports."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Create a directory of small tables that cover edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a directory of tables with no reports or locations."""
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling broadcasts and splitting every hot key."""
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield
