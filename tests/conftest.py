"""Shared fixtures: one local Spark session and the sample-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from chipledger.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app_name="chipledger-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chipledger-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows sample)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="chipledger-test-")
