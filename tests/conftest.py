"""Shared fixtures: one local Spark session per test run and the input-table folders.

The folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tidemark.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="tidemark-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tidemark-wh-", dir="/tmp"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """The smallest table set (sf0.001)."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The sf0.01 table set."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def scratch(spark):
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="tidemark-test-", dir="/tmp")
