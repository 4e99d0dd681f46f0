"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import tempfile

import pytest

from caleta.session import build_session
from frames import data_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="caleta-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caleta-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
