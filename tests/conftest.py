"""Shared fixtures: a local Spark session and a scratch folder."""

from __future__ import annotations

import tempfile

import pytest

from tidelog.session import build_session

@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="tidelog-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.python.worker.reuse": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidelog-test-")
