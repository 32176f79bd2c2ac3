"""Shared fixtures: one local Spark session and the folder of test tables.

The tables live under the folder named by ``TEST_DATA_DIR`` (which holds
``sf0.001``, ``sf0.01`` and ``sf0.1``, and ``odd``: a small copy with nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from riverbank.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="riverbank-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
