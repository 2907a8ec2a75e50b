"""Shared fixtures for the Spark session and test data roots."""

import os
from pathlib import Path

import pytest

from articlemill.runtime.session import build_session
from tests import awkward
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    """Realistic tables of a few hundred articles."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_root():
    """Realistic tables with more eligible articles than the corpus size limit."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_root(tmp_path_factory):
    """Small multi-file tables of edge-case rows, about a third of which are duplicates."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(), files=3)


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory):
    """Empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.tables(), [])
    )


@pytest.fixture(params=["sample_root", "awkward_root", "empty_root"])
def data_root(request):
    return request.getfixturevalue(request.param)
