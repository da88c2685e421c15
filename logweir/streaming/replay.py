"""Replay stored data through streaming jobs, for backfills or for testing a change.

Historical data is processed in slices of arrival time, one trigger per slice. Slice boundaries
depend only on ``ts``, so reports, exports and console output are deterministic on any cluster.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import format_hour
from logweir.session import defaults
from logweir.sources.tables import ARRIVAL_HOUR, RawTable
from logweir.storage import files
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.tables import SnapshotTable
from logweir.streaming.feeds import Feed, ParquetFeed, RunMode
from logweir.streaming.output import Output
from logweir.streaming.supervise import await_termination

SLICE_HOURS = 2

# Called with one feed per table, followed by the output.
StartJob = Callable[..., StreamingQuery]

_HOUR_PARTITION_PREFIX = f"{ARRIVAL_HOUR}="
# No-data micro-batches are unnecessary: the next slice's trigger closes this slice's windows.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def _list_hour_partitions(spark: SparkSession, folder: str) -> list[str]:
    names = files.list_names(spark, folder)
    return [
        name.removeprefix(_HOUR_PARTITION_PREFIX)
        for name in names
        if name.startswith(_HOUR_PARTITION_PREFIX)
    ]


def _to_epoch_hour(label: str) -> int:
    return int(np.datetime64(label, "h").astype(np.int64))


def _is_partitioned_by_hour(spark: SparkSession, path: str, schema: str) -> bool:
    """Check for hour partitions with no uncommitted files, which a crashed capture can leave."""
    if not _list_hour_partitions(spark, path):
        return False
    table_files, partition_files = (
        spark.read.schema(schema).parquet(pattern).inputFiles()
        for pattern in (path, files.join(path, f"{_HOUR_PARTITION_PREFIX}*"))
    )
    return len(table_files) == len(partition_files)


def _ensure_partitioned_by_hour(
    spark: SparkSession, path: str, schema: str, staging_path: str
) -> str:
    """Return ``path`` if partitioned by hour, else the path of a one-time, shuffle-free copy."""
    staging_table = SnapshotTable(
        spark, staging_path, schema, partition_by=[ARRIVAL_HOUR]
    )
    if existing_path := staging_table.latest().path:
        return existing_path
    if _is_partitioned_by_hour(spark, path, schema):
        return path
    df = spark.read.schema(schema).parquet(path)
    return staging_table.commit(df.withColumn(ARRIVAL_HOUR, format_hour("ts")), 0).path


def replay_in_slices(
    start_job: StartJob,
    feed_factories: Mapping[str, Callable[..., Feed]],
    output: Output,
    slice_hours: int = SLICE_HOURS,
) -> None:
    """Run a job over folders of ``arrival_hour`` partitions, then close all its windows.

    ``feed_factories`` maps each folder to a function that creates a feed for a path. A file stream
    cannot stop at a given partition, so the job restarts from its checkpoint for each slice.
    """
    hours = {
        hour
        for folder in feed_factories
        for hour in _list_hour_partitions(output.spark, folder)
    }
    hours = sorted(hours, key=_to_epoch_hour)
    slices = groupby(hours, lambda hour: _to_epoch_hour(hour) // slice_hours)
    *earlier_slices, last_slice = [list(partitions) for _, partitions in slices] or [[]]
    # The watermark starts at the Unix epoch, so earlier rows are late even if they arrive in order.
    in_order = all(_to_epoch_hour(hour) > 0 for hour in hours)

    def run_slice(partitions: Sequence[str], run_mode: RunMode) -> None:
        pattern = _HOUR_PARTITION_PREFIX + "{" + ",".join(partitions) + "}"
        feeds = [
            create_feed(files.join(folder, pattern), until=run_mode, in_order=in_order)
            for folder, create_feed in feed_factories.items()
        ]
        await_termination(start_job(*feeds, output))

    with defaults(output.spark, _DISABLE_NO_DATA_BATCHES):
        for partitions in earlier_slices:
            run_slice(partitions, RunMode.CAUGHT_UP)
    run_slice(last_slice, RunMode.DRAINED)


def replay(
    start_job: StartJob,
    schemas: Mapping[str, str],
    output: Output,
    slice_hours: int = SLICE_HOURS,
) -> None:
    """Run a job over whole Parquet tables, given as ``{path: schema}``, and close all its windows.

    No row is late, regardless of storage order. The checkpoint tracks the processed files, so an
    interrupted replay resumes when given the same ``output``.
    """
    spark, feed_factories = output.spark, {}
    for index, (path, schema) in enumerate(schemas.items()):
        folder = _ensure_partitioned_by_hour(
            spark, path, schema, output.folder(f"replay-{index}")
        )
        feed_factories[folder] = partial(ParquetFeed, spark, schema=schema)
    replay_in_slices(start_job, feed_factories, output, slice_hours)


def replay_tables(
    spark: SparkSession,
    data_dir: str,
    start_job: StartJob,
    *tables: RawTable,
    **job_kwargs,
) -> Output:
    """Replay ``tables`` from ``data_dir`` and return the output, written to a scratch folder."""
    output = Output(spark, create_scratch_folder(spark, "replay"))
    schemas = {table.path(data_dir): table.schema for table in tables}
    replay(partial(start_job, **job_kwargs), schemas, output)
    return output
