"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; tests that need it fail loudly
when it is unset."""

from __future__ import annotations

import os
import tempfile

import pytest

from feedlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="feedlake-test-ckpt-")
    s = build_session("local[4]", "feedlake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "4g",
    })
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def small_broadcasts(spark):
    """Joins fail that send over 100 MB to every executor."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "100m")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")
