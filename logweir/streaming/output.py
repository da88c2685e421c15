"""A streaming job's output folder, which holds its results, state table and checkpoint."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.session import defaults, streaming_settings
from logweir.storage import files
from logweir.storage.keyed import KeyedTable
from logweir.storage.tables import (
    Snapshot,
    SnapshotTable,
    read_table,
    replace_partitions,
)
from logweir.streaming.console import PREVIEW_ROWS, Preview

RESULTS_TABLE = "results"
LATE_TABLE = "late"

_log = logging.getLogger(__name__)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across a micro-batch's actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Output:
    """A streaming job's sink. Restarting with the same ``path`` resumes from the checkpoint."""

    spark: SparkSession = field(repr=False)
    path: str
    preview: Preview = Preview.ALL
    deadlines: DataFrame | None = field(default=None, repr=False)

    def keeping_late(self, *deadlines: DataFrame | None) -> "Output":
        """Return this output configured to write late-arriving raw rows to the ``late`` table.

        Pass the result of ``Feed.deadlines`` for each of the job's feeds.
        """
        deadline_dfs = [df for df in deadlines if df is not None]
        return (
            replace(self, deadlines=reduce(DataFrame.union, deadline_dfs))
            if deadline_dfs
            else self
        )

    def folder(self, name: str) -> str:
        return files.join(self.path, name)

    def read(self, schema: str, name: str = RESULTS_TABLE) -> DataFrame:
        """Read all rows appended to a table so far."""
        return read_table(self.spark, self.folder(name), schema)

    def read_trigger(
        self, schema: str, batch_id: int, name: str = RESULTS_TABLE
    ) -> DataFrame:
        """Read the rows appended by one micro-batch."""
        return self.read(schema, files.join(name, f"trigger={batch_id}"))

    def append(
        self, rows: DataFrame, batch_id: int, name: str = RESULTS_TABLE
    ) -> DataFrame:
        """Append a micro-batch to a table and return a DataFrame over the written files.

        Each micro-batch overwrites its own partition, so a retry after a crash is idempotent.
        """
        with_trigger_df = rows.withColumn("trigger", F.lit(batch_id))
        replace_partitions(with_trigger_df, self.folder(name), "trigger")
        return self.read_trigger(rows.schema.toDDL(), batch_id, name)

    def report(
        self,
        rows: DataFrame,
        batch_id: int,
        title: str,
        order_by: Sequence[Column | str],
        time_col: str = "window_end",
        limit: int = PREVIEW_ROWS,
    ) -> DataFrame:
        """Append and return a micro-batch's results, printing the top rows of each window."""
        written_df = self.append(rows, batch_id)
        if written_df.inputFiles():
            self.preview.show(written_df, title, order_by, time_col, limit)
        return written_df

    def state(self, schema: str) -> SnapshotTable:
        """Return the state table that micro-batches are merged into. Concurrent reads are safe."""
        return SnapshotTable(self.spark, self.folder("state"), schema)

    def keyed_state(self, schema: str, *key_cols: str) -> KeyedTable:
        """Return the state table for a job whose micro-batches update only a subset of keys."""
        return KeyedTable(self.spark, self.folder("state"), schema, *key_cols)

    def start(self, writer: DataStreamWriter, trigger: dict) -> StreamingQuery:
        """Start a query with this folder's checkpoint."""
        writer = writer.option("checkpointLocation", self.folder("checkpoint")).trigger(
            **trigger
        )
        with defaults(self.spark, streaming_settings(self.spark)):
            return writer.start()

    def start_partitioned(
        self, rows: DataFrame, trigger: dict, *partition_by: str
    ) -> StreamingQuery:
        """Append a non-windowed stream to the results using Spark's exactly-once file sink."""
        writer = rows.writeStream.format("parquet").option(
            "path", self.folder(RESULTS_TABLE)
        )
        return self.start(writer.partitionBy(*partition_by), trigger)

    def start_batches(
        self,
        stream_df: DataFrame,
        trigger: dict,
        process_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch(rows, batch_id)`` for each micro-batch."""
        if self.deadlines is None:
            return self.start(
                stream_df.writeStream.foreachBatch(process_batch), trigger
            )

        def route_late_rows_and_process(batch_df: DataFrame, batch_id: int) -> None:
            is_late = F.col("deadline") <= self._clock_before(batch_id)
            with cached(batch_df.filter(F.isnull("deadline") | is_late)) as rows:
                if late_count := rows.filter(is_late).count():
                    self.append(
                        rows.filter(is_late).select("raw.*"), batch_id, LATE_TABLE
                    )
                    _log.warning(
                        "%d late rows are in %s", late_count, self.folder(LATE_TABLE)
                    )
                process_batch(
                    rows.filter(F.isnull("deadline")).drop("raw", "deadline"), batch_id
                )

        # Spark polls union branches in order, so the late check never sees a row before its window.
        combined_df = self.deadlines.unionByName(stream_df, allowMissingColumns=True)
        return self.start(
            combined_df.writeStream.foreachBatch(route_late_rows_and_process), trigger
        )

    def _clock_before(self, batch_id: int) -> int:
        """Return the previous micro-batch's watermark, used to drop late rows, in microseconds."""
        if batch_id == 0:
            return 0
        offset_log = files.read_text(
            self.spark, self.folder(f"checkpoint/offsets/{batch_id - 1}")
        )
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"] * 1_000

    def clock_at(self, batch_id: int) -> int:
        """Return the watermark up to which a micro-batch closes windows, in microseconds."""
        return self._clock_before(batch_id + 1)

    def start_table(self, results_df: DataFrame, trigger: dict) -> StreamingQuery:
        """Append a stream of closed windows to the results."""
        return self.start_batches(results_df, trigger, self.append)

    def start_updates(self, aggregates_df: DataFrame, trigger: dict) -> StreamingQuery:
        """Append the rows of a running aggregation to the results whenever they change."""
        writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
            self.append
        )
        return self.start(writer, trigger)

    def start_report(
        self,
        results_df: DataFrame,
        trigger: dict,
        title: str,
        order_by: Sequence[Column | str],
    ) -> StreamingQuery:
        """Append a stream of closed windows to the results, printing the top rows of each."""

        def report_batch(rows: DataFrame, batch_id: int) -> None:
            self.report(rows, batch_id, title, order_by)

        return self.start_batches(results_df, trigger, report_batch)

    def start_merge(
        self,
        stream_df: DataFrame,
        trigger: dict,
        state_table: SnapshotTable,
        merge: Callable[[DataFrame, Snapshot, int], None],
    ) -> StreamingQuery:
        """Call ``merge(rows, latest_snapshot, batch_id)`` for each non-empty micro-batch.

        ``merge`` must commit the new state, versioned by batch ID, after all its other writes. A
        micro-batch retried after a crash then either starts from the same state or is skipped.
        """

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as rows:
                # count() evaluates the full batch, which state stores require even if it is skipped.
                has_rows = rows.count() > 0
                latest_snapshot = state_table.latest()
                if latest_snapshot.version > batch_id:
                    raise RuntimeError(
                        f"the state in {self.path} is ahead of its checkpoint"
                    )
                if has_rows and latest_snapshot.version < batch_id:
                    merge(rows, latest_snapshot, batch_id)

        return self.start_batches(stream_df, trigger, merge_batch)
