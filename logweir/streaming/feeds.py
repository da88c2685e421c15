"""Streaming sources of raw lines and messages. A job accepts any feed with the expected schema."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from dataclasses import KW_ONLY, dataclass, field
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from logweir.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_instant,
    from_seconds,
    interval_end,
    to_instant,
)
from logweir.session import register_package_pickle_by_value
from logweir.sources.tables import ARRIVAL_HOUR
from logweir.storage import files
from logweir.streaming.socket_source import SocketLines

_END_OF_TIME = "TIMESTAMP_NTZ '9999-01-01 00:00:00'"

# Watermarks have millisecond precision, and a row exactly at the watermark is treated as late.
_WATERMARK_SLACK_MILLIS = 1

# By default, the file source silently skips files that are a week older than the latest file.
_FILES_OF_ANY_AGE = {"maxFileAge": "36500d"}


class RunMode(Enum):
    """Controls when a job stops reading its feed. A checkpoint can be resumed in any mode."""

    STOPPED = "stopped"
    """Read the feed continuously until the job is stopped."""

    CAUGHT_UP = "caught-up"
    """Process the available data and stop. Open windows stay in the checkpoint for the next run."""

    DRAINED = "drained"
    """Process the rest of a finished feed in one trigger, close all windows and stop permanently."""


@dataclass(frozen=True)
class Feed(ABC):
    """A streaming source of raw rows with their arrival time ``ts``.

    A window closes once the watermark, the maximum ``ts`` minus ``lateness_seconds``, passes its
    end; rows that arrive after that go to the late-data table. With ``wall_clock``, processing time
    also advances the watermark of a continuously running job, so an idle feed still emits results.
    ``in_order`` asserts that no row can be late, which avoids a second read of each micro-batch to
    detect late rows.
    """

    spark: SparkSession = field(repr=False)
    _: KW_ONLY
    until: RunMode = RunMode.STOPPED
    lateness_seconds: int = 0
    wall_clock: bool = False
    in_order: bool = False

    @abstractmethod
    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Load the feed with a batch or streaming reader."""

    @property
    def follows_real_time(self) -> bool:
        return self.wall_clock and self.until is RunMode.STOPPED

    def rows(self) -> DataFrame:
        """Return the raw stream without a watermark, for jobs that do not use windows."""
        return self._load(self.spark.readStream)

    def stored(self) -> DataFrame:
        """Return the feed's current contents as a batch DataFrame, for backfills."""
        return self._load(self.spark.read)

    def with_heartbeats(self) -> DataFrame:
        """Return the stream plus one ``heartbeat`` row per trigger to advance the watermark."""
        rate_df = self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        heartbeats_df = rate_df.select(
            self._heartbeat_time().alias("ts"), F.lit(True).alias("heartbeat")
        )
        rows = self.rows().withColumn("heartbeat", F.lit(False))
        return rows.unionByName(heartbeats_df, allowMissingColumns=True)

    def timed(self, name: str = "feed") -> DataFrame:
        """Return the stream with a watermarked ``event_time`` column derived from ``ts``."""
        return apply_watermark(
            self.with_heartbeats(), F.col("ts"), self.lateness_seconds, name
        )

    def deadlines(
        self,
        pane_seconds: int | None,
        assign_timestamps: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame | None:
        """Return each ``raw`` row with its lateness ``deadline``, or None if no row can be late.

        The deadline, in epoch microseconds, is the end of the row's ``pane_seconds`` interval, or
        its ``ts`` if no pane size is given. ``assign_timestamps`` can override ``ts`` first.
        """
        if self.in_order:
            return None
        rows = self.rows().withColumn("raw", F.struct("*"))
        deadline = (
            interval_end("ts", pane_seconds) * MICROS_PER_SECOND
            if pane_seconds
            else epoch_micros("ts")
        )
        return (assign_timestamps(rows) if assign_timestamps else rows).select(
            "raw", deadline.alias("deadline")
        )

    def trigger(self, every_seconds: int) -> dict:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.until is RunMode.STOPPED:
            return {"processingTime": f"{every_seconds} seconds"}
        return {"availableNow": True}

    def _heartbeat_time(self) -> Column:
        if self.until is RunMode.DRAINED:
            return F.expr(_END_OF_TIME)
        if self.follows_real_time:
            return from_instant(F.current_timestamp())
        return from_seconds(F.lit(0))

    def _rate_limit(self, option: str, limit: int | None) -> dict:
        """Return a per-trigger rate limit option, unless the watermark could pass the backlog."""
        if limit is None or self.until is RunMode.DRAINED:
            return {}
        if self.follows_real_time:
            raise ValueError(
                "rows held back by a rate limit would be late by the wall clock"
            )
        return {option: limit}


def apply_watermark(
    rows: DataFrame, event_time: Column, lateness_seconds: int, name: str = "feed"
) -> DataFrame:
    """Add ``event_time`` as a watermarked column, then drop the heartbeat rows.

    The row count and latest ``ts`` are reported as observed metrics under ``name``. Spark does not
    push filters below ``observe``, so heartbeats and filtered-out rows also advance the watermark.
    """
    delay = f"{lateness_seconds * 1_000 + _WATERMARK_SLACK_MILLIS} milliseconds"
    is_data_row = ~F.col("heartbeat")
    return (
        rows.withColumn("event_time", to_instant(event_time))
        .withWatermark("event_time", delay)
        .observe(
            name,
            F.count_if(is_data_row).alias("rows"),
            F.max(F.when(is_data_row, F.col("ts"))).cast("string").alias("latest_ts"),
        )
        .filter(is_data_row)
        .drop("heartbeat")
    )


@dataclass(frozen=True)
class ParquetFeed(Feed):
    """Reads a Parquet file, or a folder where files arrive in ``ts`` order, such as a capture."""

    path: str
    schema: str
    _: KW_ONLY
    bytes_per_trigger: int | None = None

    def _load(self, reader):
        path = self.path
        if files.exists(self.spark, path) and files.is_file(self.spark, path):
            # The streaming file source accepts a folder or a glob, but not a single file path.
            path = f"{path[:-1]}[{path[-1]}]"
        options = (
            self._rate_limit("maxBytesPerTrigger", self.bytes_per_trigger)
            | _FILES_OF_ANY_AGE
        )
        # Declare the partition column, since it cannot be inferred from an empty capture.
        reader = reader.schema(f"{self.schema}, {ARRIVAL_HOUR} string").options(
            **options
        )
        return reader.parquet(path).drop(ARRIVAL_HOUR)


def _add_run_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Add offsets 0, 1, 2, ... to each run of equal values. Streaming has no built-in for this."""
    last_value, run_length = None, 0
    for batch in batches:
        values = batch.to_numpy()
        indices = np.arange(len(batch))
        is_run_start = np.append(values[0] != last_value, values[1:] != values[:-1])
        offsets = indices - np.maximum.accumulate(
            np.where(is_run_start, indices, -run_length)
        )
        last_value = values[-1]
        run_length = offsets[-1] + 1
        yield pa.array(values + offsets)


class FileTimestampSource(Enum):
    """The source of the timestamp assigned to a file's lines."""

    DISCOVERY = "discovery"
    """The time the job discovered the file, so it is never late. Batch reads use MODIFICATION."""

    MODIFICATION = "modification"
    """The file's modification time, for folders that no longer receive new files."""

    NAME = "name"
    """The last UTC timestamp in the file name, formatted like ``20240601T043000``."""


@dataclass(frozen=True)
class TextFolderFeed(Feed):
    """Reads lines from text files as they arrive in a folder, processing each file once.

    Files must appear atomically: write them with a ``.`` or ``_`` prefix, which hides them from the
    feed, then rename them. ``seq`` increases within a file, starting at a 62-bit hash of its path.
    """

    path: str
    _: KW_ONLY
    wall_clock: bool = True
    file_time: FileTimestampSource = FileTimestampSource.DISCOVERY

    def deadlines(self, pane_seconds, assign_timestamps=None):
        if self.file_time is FileTimestampSource.DISCOVERY:
            return None
        return super().deadlines(pane_seconds, assign_timestamps)

    def _time(self, file_metadata: Column, is_streaming: bool) -> Column:
        if self.file_time is FileTimestampSource.NAME:
            timestamp_str = F.regexp_extract(
                file_metadata["file_name"], r".*(\d{8}T\d{6})", 1
            )
            return F.to_timestamp_ntz(timestamp_str, F.lit("yyyyMMdd'T'HHmmss"))
        if self.file_time is FileTimestampSource.DISCOVERY and is_streaming:
            return from_instant(F.current_timestamp())
        return from_instant(file_metadata["file_modification_time"])

    def _load(self, reader):
        file_metadata = F.col("_metadata")
        lines_df = reader.options(**_FILES_OF_ANY_AGE).text(self.path)
        visible_df = lines_df.filter(~file_metadata["file_name"].rlike(r"\A[._]"))
        path_hash = F.shiftrightunsigned(F.xxhash64(file_metadata["file_path"]), 2)
        # A file split has fewer lines than twice its size in bytes, so seq ranges do not overlap.
        split_start_seq = path_hash + 2 * file_metadata["file_block_start"]
        register_package_pickle_by_value()
        # Column pruning removes this UDF for jobs that do not read seq.
        seq = F.arrow_udf(_add_run_offsets, "bigint")(split_start_seq)
        ts = self._time(file_metadata, lines_df.isStreaming)
        return visible_df.select(seq, ts, "value").toDF("seq", "ts", "line")


@dataclass(frozen=True)
class SocketFeed(Feed):
    """Reads lines from a TCP endpoint with Spark's socket source, timestamped on arrival.

    That source cannot reconnect or resume and has no line numbers: ``seq`` is a hash, so lines in
    the same millisecond are ordered arbitrarily. For stronger guarantees, read from a capture.
    """

    host: str
    port: int
    _: KW_ONLY
    lateness_seconds: int = 1
    wall_clock: bool = True
    in_order: bool = True

    def __post_init__(self):
        if self.until is not RunMode.STOPPED:
            raise ValueError(
                "a socket has no end to catch up with; capture it to a folder first"
            )

    def _load(self, reader):
        address = {"host": self.host, "port": self.port}
        lines_df = (
            reader.format("socket").options(**address, includeTimestamp=True).load()
        )
        seq = F.xxhash64("timestamp", "value")
        return lines_df.select(seq, from_instant("timestamp"), "value").toDF(
            "seq", "ts", "line"
        )

    def numbered_rows(self) -> DataFrame:
        """Return a stream for capture, numbered consecutively across disconnects and restarts."""
        SocketLines.register(self.spark)
        return self.spark.readStream.format(SocketLines.name()).load(
            host=self.host, port=self.port
        )


@dataclass(frozen=True)
class TopicFeed(Feed):
    """Reads messages from a Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, e.g. for authentication or starting offsets.
    """

    servers: str
    topic: str
    _: KW_ONLY
    lateness_seconds: int = 10
    messages_per_trigger: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _load(self, reader):
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self._rate_limit("maxOffsetsPerTrigger", self.messages_per_trigger),
            **self.options,
        }
        return from_kafka_records(reader.format("kafka").options(**options).load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message table schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        from_instant("timestamp").alias("ts"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("msg_value"),
    )
