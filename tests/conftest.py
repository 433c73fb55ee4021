"""Shared fixtures: one local Spark session for the whole test run."""

import os
import tempfile

import pytest

from galley.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("galley-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests run on one machine, so a local scratch folder can stand in for the shared one.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="galley-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")
