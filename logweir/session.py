"""Default Spark configuration for these jobs. Values already set in a session take precedence."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_STREAMING_CONF = {
    # RocksDB keeps state off-heap and spills to disk; changelog checkpoints upload only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a hot key's rows into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_LOCAL_STREAMING_CONF = {
    # On a local filesystem the default manager spawns several processes for each rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop already writes a checksum file for every local file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder for applications that run only these jobs.

    Streaming queries build plans on every trigger, and capturing each column's Python call site
    doubles the time that takes. Progress bars would garble the console output.
    """
    return (
        SparkSession.builder.appName("logweir")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the target task count. With dynamic allocation, cores may not be available yet."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, restoring the session configuration on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def streaming_settings(spark: SparkSession) -> dict[str, str]:
    """Return streaming query defaults. Most cannot be changed once a checkpoint exists."""
    if not is_local(spark):
        return _STREAMING_CONF
    return (
        _STREAMING_CONF
        | _LOCAL_STREAMING_CONF
        | {"spark.sql.shuffle.partitions": str(parallelism(spark))}
    )


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults that avoid one task per file when streaming a folder of small files."""
    listing_tasks = 4 * parallelism(spark)
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "128k",
    }


def register_package_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
