"""Spark session configuration for these jobs. Master, memory and partitions are left to spark-submit."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Streaming state grows with the number of clients, so store it on disk rather than on the heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(app_name: str) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works without them."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for new streaming queries, without overriding existing session settings."""
    for name, value in ROCKSDB_STATE_STORE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {
        name: old
        for name, value in settings.items()
        if (old := spark.conf.get(name, None)) != str(value)
    }
    for name in previous:
        spark.conf.set(name, str(settings[name]))
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shuffle_files_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it.

    By default, shuffle files stay on the executors' disks until garbage collection triggers their removal.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)
