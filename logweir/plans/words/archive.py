"""Periodic snapshots of the full word state, for point-in-time lookups of totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.clock import (
    epoch_seconds,
    floor_to_multiple,
    interval_end,
    interval_start,
)
from logweir.operators.timeline import get_time_steps
from logweir.operators.windows import close_open_runs, explode_windows, deltas_to_runs
from logweir.sources.tables import TEXT_LINES
from logweir.sources.text import words
from logweir.storage import files
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.tables import cluster_by_partition, read_table, replace_partitions

WORD_SNAPSHOTS_SCHEMA = (
    "snapshot_ts timestamp_ntz, word string, total bigint, batches_seen bigint"
)


def build_word_snapshots(
    lines: DataFrame, snapshot_seconds: int = 1_800, batch_seconds: int = 5
) -> DataFrame:
    """Return cumulative occurrence and batch counts for words seen before each ``snapshot_ts``."""
    if snapshot_seconds % batch_seconds:
        raise ValueError("snapshots must fall on the boundaries of batches")
    snapshot_times = get_time_steps(
        lines, interval_end("ts", snapshot_seconds), snapshot_seconds
    )
    batches = words(lines).groupBy(
        "word", interval_start("ts", batch_seconds).alias("batch")
    )
    next_snapshot = floor_to_multiple("batch", snapshot_seconds) + snapshot_seconds
    deltas = (
        batches.count()
        .groupBy("word", next_snapshot.alias("at"))
        .agg(F.sum("count").alias("total"), F.count("*").alias("batches_seen"))
    )
    runs = close_open_runs(
        deltas_to_runs(deltas, ["word"], ["total", "batches_seen"]), snapshot_times.stop
    )
    return explode_windows(runs, snapshot_seconds).withColumnRenamed(
        "window_end", "snapshot_ts"
    )


def write_word_archive(
    lines: DataFrame,
    path: str,
    *,
    snapshot_seconds: int = 1_800,
    batch_seconds: int = 5,
) -> DataFrame:
    """Write the word state with one partition per snapshot, and return the stored table."""
    snapshots = build_word_snapshots(lines, snapshot_seconds, batch_seconds)
    replace_partitions(
        cluster_by_partition(snapshots, "as_of", epoch_seconds("snapshot_ts")),
        path,
        "as_of",
    )
    return read_table(lines.sparkSession, path, WORD_SNAPSHOTS_SCHEMA)


def read_word_snapshot(spark: SparkSession, path: str, as_of: int) -> DataFrame:
    """Read the snapshot at ``as_of`` (epoch seconds) without scanning other partitions."""
    return read_table(spark, files.join(path, f"as_of={as_of}"), WORD_SNAPSHOTS_SCHEMA)


def word_totals_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return half-hourly word state snapshots for the stored text feed."""
    return write_word_archive(
        TEXT_LINES.read(spark, data_dir), create_scratch_folder(spark, "words")
    )
