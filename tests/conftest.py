"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("yieldlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="yieldlake-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="yieldlake-test-")
