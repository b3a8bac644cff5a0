"""One Spark session for all tests, and the source folders that they share."""

from __future__ import annotations

import os

import pytest

from starmart.runtime.session import build_session
from starmart.storage.warehouse import Warehouse
from tests.plans import taken_for_large
from tests.tables import make_messy_tables, write_source

JVM_OPTIONS = "-Xms2g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Use a time zone with daylight saving time to expose results that depend on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={temp_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_source(spark, tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("messy"), make_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def as_if_large(spark):
    with taken_for_large(spark):
        yield
