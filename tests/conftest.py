"""Shared fixtures: one local Spark session and the folder of test tables.

The tables folder comes from the TEST_DATA_DIR environment variable, which
must name a folder holding sf0.001, sf0.01 and sf0.1 sub-folders.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tradewind.session import use_checkpoint_dir_if_unset


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tradewind-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir_if_unset(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
