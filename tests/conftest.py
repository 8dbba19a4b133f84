"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from nightrate.session import build_session
from nightrate.storage.workspace import Workspace
from tests.support import awkward, market
from tests.support.tables import write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override the Spark session config for one test."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(set_conf):
    """Disable partition coalescing and automatic broadcast joins to force large-data plans."""
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both small-data and large-data query plans."""
    if request.param == "large":
        request.getfixturevalue("many_tasks")


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture
def workspace(spark, work_dir):
    return Workspace(spark, work_dir)


@pytest.fixture(scope="session")
def supplied_data():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(supplied_data):
    return str(supplied_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(supplied_data):
    return str(supplied_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def market_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("market"), **market.tables())
