"""SparkSession helpers and recommended configuration.

Job results do not depend on these settings; they only affect performance and resource usage.
"""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# Late data is never dropped, so streaming state never expires and must be stored off-heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs process less data on each iteration, and AQE coalesces their shuffle partitions to match.
    "spark.sql.adaptive.enabled": "true",
    # Tables are only put in a single partition after a row count shows they are small. Spark estimates the size of a
    # join of two such tables as the product of their sizes, which would trigger an unnecessary shuffle.
    "spark.sql.maxSinglePartitionBytes": str(2**63 - 1),
}

_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override the recommended settings."""
    builder = SparkSession.builder.appName("allotment").config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextlib.contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    with _settings_lock, contextlib.ExitStack() as stack:
        for key in settings.keys() - spark.conf.getAll.keys():
            spark.conf.set(key, settings[key])
            stack.callback(spark.conf.unset, key)
        yield


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a new session with the same configuration but ``num_partitions`` shuffle partitions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session
