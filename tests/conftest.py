"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from salesmart.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salesmart-tests-")
    session = build_session(
        master="local[4]", app_name="salesmart-tests", shuffle_partitions=4,
        checkpoint_dir=f"{scratch}/checkpoints",
        extra_conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def medium_root() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd_root() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return f"{data_dir()}/odd"


@pytest.fixture()
def tmp_dir(tmp_path) -> str:
    return str(tmp_path)
