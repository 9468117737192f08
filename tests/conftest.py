"""Shared fixtures for local Spark sessions and input table directories."""

import os
from pathlib import Path

import pytest

from lotwatch.operators.groups import MAX_GROUP_ROWS_SETTING
from lotwatch.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Dates must be computed in UTC regardless of the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that forces the skew-handling path for groups too large for a single task."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "0")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())
