"""Shared pytest fixtures for Spark sessions, workflow history datasets and test directories."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.compare import row_counts
from tests.rows import write_history
from wakeline.queries.catalog import build_catalog
from wakeline.session import build_session
from wakeline.sources.history import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def no_broadcast(spark) -> SparkSession:
    """Return a non-UTC session with auto broadcast joins and partition coalescing disabled to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample datasets, one per scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_history(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def history(spark, tmp_path):
    """Return a factory that writes the given tables to a new directory on each call and returns its path."""
    return lambda **tables: write_history(
        tmp_path / f"source-{len(list(tmp_path.iterdir()))}", **tables
    )


@pytest.fixture
def expect(spark, history):
    """Return a helper that asserts a query's exact output rows, ignoring order. Pass expected arrays as tuples."""

    def assert_query_result(
        query_name: str, expected_rows: list[tuple], **tables
    ) -> None:
        assert row_counts(
            build_catalog()[query_name](spark, history(**tables)).toArrow()
        ) == Counter(expected_rows)

    return assert_query_result


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def written(spark, target):
    """Return a function that reads a job's output table from the target directory."""
    return (
        lambda name, *key_cols: Workspace(spark, target, target)
        .table(name, key_cols)
        .read()
    )


@pytest.fixture
def bytes_read(spark):
    """Yield a function that returns the total bytes the JVM has read through Hadoop's local file system."""
    # State store maintenance from earlier streaming tests would inflate the counter, and vectored reads would bypass it.
    getattr(
        getattr(
            spark._jvm, "org.apache.spark.sql.execution.streaming.state.StateStore$"
        ),
        "MODULE$",
    ).stop()
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    get_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics
    yield lambda: sum(stats.getBytesRead() for stats in get_statistics())
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")
