"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import tempfile

import pytest

from fundledger.session import build_session
from ledger_checks import data_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("fundledger-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundledger-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")
