"""Shared Spark session and test data directory fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables

pytest.register_assert_rewrite("tests.result_checks")

# Disable broadcast joins and partition coalescing so small tables use the same code paths as large ones on a cluster.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that treats every table as too large to broadcast."""
    session = spark.newSession()
    for key, value in LARGE_DATA_CONFIG.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.SCHEMAS, ())
    )
