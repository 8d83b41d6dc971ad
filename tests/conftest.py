"""Shared fixtures for the Spark session, the sample dataset and generated test tables."""

import os
from pathlib import Path

import pytest
from hypothesis import settings

from lagcast.session import start_session
from tests import tables

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "lagcast tests",
        {
            # Allow one retry per task, as needed after executor loss.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("planted"), **tables.make_tables_with_fraud_signal()
    )


@pytest.fixture
def session_setting(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
