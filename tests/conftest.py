"""Shared fixtures for the Spark session and the input table directories."""

from __future__ import annotations

import os
import random
import threading

import pytest
from pyspark.sql import DataFrameWriter

from allotment.session import build_session
from allotment.sources import scratch
from allotment.sources.filesystem import Location
from tests import inputs


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # The tests run thousands of tiny jobs; these settings only reduce per-job overhead.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the directory of sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(sample_folder, tmp_path_factory) -> str:
    """Return a directory of the sample tables with edge-case rows appended."""
    return inputs.write_tables(
        tmp_path_factory.mktemp("odd"), sample_folder, inputs.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_folder(sample_folder, tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return inputs.write_tables(
        tmp_path_factory.mktemp("empty"), sample_folder, {}, keep_sample=False
    )


@pytest.fixture(scope="session")
def odd_requests(odd_folder) -> list[inputs.Request]:
    return inputs.read_requests(odd_folder)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_conf = {}

    def override_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def scratch_tables(spark, monkeypatch):
    """Return a function that counts the snapshots created by the test that still exist in scratch space."""
    original_scratch_path = scratch.scratch_path
    paths = []

    def record_scratch_path(*args):
        paths.append(path := original_scratch_path(*args))
        return path

    monkeypatch.setattr(scratch, "scratch_path", record_scratch_path)
    return lambda: sum(Location(spark, path).exists() for path in paths)


@pytest.fixture
def losing_shuffle_output(spark, monkeypatch, set_conf):
    """Simulate executor loss by unregistering all shuffle output once during each table write."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet
    rng = random.Random(9)

    def remove_shuffle_output():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    def write_with_shuffle_loss(writer, path):
        timer = threading.Timer(rng.uniform(0.1, 0.8), remove_shuffle_output)
        timer.start()
        try:
            original_write(writer, path)
        finally:
            timer.cancel()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_shuffle_loss)
