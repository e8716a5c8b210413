"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugebook.operators import skew
from gaugebook.schemas import TABLE_SCHEMAS
from gaugebook.sources.target import Target
from tests import odd_tables
from tests.support import append_to_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a local session with a time zone far from UTC, to catch jobs that depend on the time zone."""
    builder = SparkSession.builder.master("local[4]").config(
        map={
            "spark.driver.memory": "6g",
            # Tests are too short for the JVM's slower, optimising JIT compiler to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            # Each job runs on several datasets; these two settings let it reuse the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a directory of small edge-case tables, each split across two files."""
    base_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.build_tables().items():
        append_to_table(base_dir, name, rows[::2])
        append_to_table(base_dir, name, rows[1::2])
    return str(base_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a directory in which all tables except ``metric_specs`` are empty."""
    base_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        append_to_table(
            base_dir, name, odd_tables.metric_specs() if name == "metric_specs" else []
        )
    return str(base_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(spark, tmp_path) -> Target:
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a session config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force the large-table code paths on small data by disabling broadcasts and lowering the hot-key threshold."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 25)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
