from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local session that retries failed tasks once. A large UTC offset exposes time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffle"])
def either_join(request, set_conf) -> None:
    """Run a test twice: once with broadcast joins for small tables and once with shuffle joins."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", request.param)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(
        Path(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"))
        / "sf0.01"
    )


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run_plan(spark, tmp_path_factory):
    """Run a plan on the given tables. Messages are duplicated and reordered, which must not affect the result."""

    def run(plan, messages=(), **tables):
        input_tables = {"change_messages": [*reversed(messages), *messages], **tables}
        return plan(
            spark, write_tables(tmp_path_factory.mktemp("tables"), input_tables)
        )

    return run
