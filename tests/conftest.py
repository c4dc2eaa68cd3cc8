"""Shared fixtures: a local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from auditframe import build_session
from tests.support import write_tables
from tests.worlds import make_messy_tables, make_small_team_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def team(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("team"), **make_small_team_tables())


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def realistic(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["realistic", "messy"])
def folder(request) -> str:
    """Parametrize a test over both full input datasets."""
    return request.getfixturevalue(request.param)
