"""Shared fixtures: a local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read the tables require it.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from salesflow.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salesflow-test-")
    session = build_session(
        master="local[8]",
        app_name="salesflow-tests",
        shuffle_partitions=8,
        conf={
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.driver.memory": "8g",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="salesflow-case-")
