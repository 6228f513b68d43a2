"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from chartwork.session import build_session
from tests import awkward_data
from tests.support import write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_root):
    """Return the path to a dataset with realistic rows."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the path to a small dataset with ties, nulls, duplicates, boundary values and hot keys."""
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path to a dataset whose tables are all empty."""
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    """Return an output path that doesn't exist yet."""
    return str(tmp_path / "output")
