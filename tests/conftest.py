"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from tillflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    tables = {"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tillflow-tables-")}
    session = build_session("tests", master="local[8]", shuffle_partitions=8, extra_conf=tables)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tillflow-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="tillflow-test-run-")
