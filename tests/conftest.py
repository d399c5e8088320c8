"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cartcast.session import build_session, create_local_df
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC and with DST, to catch time-zone-dependent results."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cartcast tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path of a sample dataset large enough for statistical assertions."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return shops.write_tables(
        tmp_path_factory.mktemp("awkward"), **shops.make_edge_case_shop()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return shops.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def loyal_dir(tmp_path_factory):
    return shops.write_tables(
        tmp_path_factory.mktemp("loyal"), **shops.make_planted_signal_shop()
    )


@pytest.fixture
def shop(tmp_path_factory):
    """Return a factory that writes the given tables to a new data directory, leaving all other tables empty."""
    return lambda **tables: shops.write_tables(
        tmp_path_factory.mktemp("shop"), **tables
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
