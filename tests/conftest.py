"""Shared fixtures for the Spark session and test data directories."""

import os
import time
from pathlib import Path

import pytest

from decoylens import build_session

pytest.register_assert_rewrite("tests.support")

JAVA_OPTIONS = [
    # Many cluster nodes have no UTF-8 locale, so results must not depend on one.
    "-Dfile.encoding=US-ASCII",
    # Test jobs are too short to benefit from the optimizing JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark():
    # collect() converts timestamps to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")
