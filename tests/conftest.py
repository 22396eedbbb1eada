"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest

from packhouse.session import build_session
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Thousands of tiny jobs share this session, so use a large code cache, small pages and minimal UI history.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "4",
        # A time zone with daylight saving time exposes any step that does not preserve wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        # Simulate cluster storage with a file system defined only in this session's Hadoop configuration.
        "spark.hadoop.fs.viewfs.mounttable.cluster.link./mount": tmp_path_factory.getbasetemp().as_uri(),
    }
    session = build_session("packhouse-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that plans small inputs like large ones: no auto-broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    """Return a directory containing the small sample tables with edge-case rows appended."""
    return write_edge_case_tables(small_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def mounted(tmp_path_factory) -> Callable[[Path | str], str]:
    """Return a function that maps a temporary path to a ViewFS URI that only Spark can open."""
    return (
        lambda path: f"viewfs://cluster/mount/{Path(path).relative_to(tmp_path_factory.getbasetemp())}"
    )
