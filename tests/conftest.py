"""Shared Spark session and dataset fixtures."""

import os
import uuid
from pathlib import Path

import pytest

from quotelake.session import build_session
from tests.awkward import write_dataset
from tests.worked import write_history

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose any dependence on the session time zone."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising (C2) compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, small_data):
    return write_dataset(tmp_path_factory.mktemp("awkward"), Path(small_data), seed=1)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, small_data):
    return write_dataset(tmp_path_factory.mktemp("empty"), Path(small_data), seed=None)


@pytest.fixture(scope="session")
def worked_history(spark, tmp_path_factory):
    return write_history(tmp_path_factory.mktemp("worked"))


@pytest.fixture
def table_name():
    """Return a unique qualified table name. Neither the table nor its database exists yet."""
    return f"lake_{uuid.uuid4().hex}.quotes"
