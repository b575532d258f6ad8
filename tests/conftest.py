"""Shared fixtures: one local Spark session and the test tables folder."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[4]").appName("seismiq-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "4g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="seismiq-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables():
    """Folder of one scale of the test tables; skips when TEST_DATA_DIR is unset."""
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "odd")
