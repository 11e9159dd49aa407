"""Shared fixtures: one local session for the whole run, and the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from leaguestat.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="leaguestat-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leaguestat-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")
