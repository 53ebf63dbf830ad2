"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from edgeloom.session import BROADCAST_ROWS, HOT_KEY_ROWS, TASK_ROWS, build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("edgeloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session with a low salting threshold and no broadcasts, to exercise large-input code paths.

    The session uses a non-UTC time zone that switches to daylight saving time within the test events' date range.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, "12")
    session.conf.set(BROADCAST_ROWS, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def small_tasks(spark: SparkSession) -> SparkSession:
    """Return a session with no broadcasts and a low row limit per task, so small inputs span many tasks."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS, "250")
    session.conf.set(BROADCAST_ROWS, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})
