"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from fondspark.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("fondspark-tests", master="local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fondspark-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def tables_mid() -> str:
    return f"{data_root()}/sf0.01"
