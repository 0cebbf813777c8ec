from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from playtally.operators.skew import SKEW_THRESHOLD_SETTING, TASK_ROWS_SETTING
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Deliberately use a time zone far from UTC, with a DST transition within the test data's range.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    tables = made_up.generate_edge_case_tables(seed=1)
    return made_up.write_test_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_test_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths on small inputs: multiple partitions, salting and shuffle joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        SKEW_THRESHOLD_SETTING: "10",
        TASK_ROWS_SETTING: "100",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
