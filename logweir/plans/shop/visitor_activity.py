"""Sales, cart adds, page views and total events per visitor: streaming, backfill and lifetime totals.

These reports do not deduplicate, so a redelivered message is counted again.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import (
    interval_literal,
    from_seconds,
    format_hour,
    utc_literal,
)
from logweir.functions.measures import named, sums
from logweir.operators.timeline import iter_hourly_batches
from logweir.operators.windows import explode_windows, sliding_runs, tumbling_counts
from logweir.sources.activity import COUNTERS, action_counts, events
from logweir.sources.tables import ACTIVITY_MESSAGES
from logweir.storage.keyed import KeyedTable, Keys
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.tables import cluster_by_partition, read_table, replace_partitions
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output, cached
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import SlidingCounts

_COUNTERS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNTERS)
VISITOR_ACTIVITY_SCHEMA = (
    f"window_end timestamp_ntz, visitor string, {_COUNTERS_SCHEMA}"
)
VISITOR_TOTALS_SCHEMA = (
    f"visitor string, {_COUNTERS_SCHEMA}, first_ts timestamp_ntz, last_ts timestamp_ntz"
)


def start_visitor_activity(
    source: Feed, output: Output, *, window_seconds: int = 300, slide_seconds: int = 10
) -> StreamingQuery:
    """Stream each visitor's sale, cart add, page view and event counts per sliding window."""

    def write_report(runs: DataFrame, trigger_id: int) -> None:
        order_by = [F.desc("events"), "visitor"]
        output.report(
            explode_windows(runs, slide_seconds),
            trigger_id,
            "visitor activity",
            order_by,
        )

    counts = SlidingCounts(
        events(source.timed()),
        ["visitor"],
        action_counts(),
        window_seconds,
        slide_seconds,
    )
    return counts.start_incremental(source, output, write_report)


def _compute_activity_runs(
    messages: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    valid_events = events(messages)
    return sliding_runs(
        valid_events, ["visitor"], action_counts(), window_seconds, slide_seconds
    )


def compute_sliding_activity(
    messages: DataFrame, window_seconds: int = 300, slide_seconds: int = 10
) -> DataFrame:
    """Compute the batch equivalent of the streaming report, regardless of message order."""
    return explode_windows(
        _compute_activity_runs(messages, window_seconds, slide_seconds), slide_seconds
    )


def _window_hour(window_end: Column) -> Column:
    """Return the hour partition that contains the window's last second."""
    return format_hour(window_end - interval_literal(1))


def backfill_visitor_activity(
    messages: DataFrame,
    path: str,
    *,
    window_seconds: int = 300,
    slide_seconds: int = 10,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Backfill the sliding-window report from stored messages and return the resulting table.

    If given, ``since`` and ``until`` must be whole UTC hours. Only windows that end in
    ``(since, until]`` are overwritten, and only the messages needed for them are read.
    """
    for bound in (since, until):
        if bound and (bound.minute or bound.second or bound.microsecond):
            raise ValueError(
                f"the table is replaced by whole hours, but {bound} is not one"
            )
    in_range = F.lit(True)
    if since:
        messages = messages.filter(
            F.col("ts") >= utc_literal(since) - interval_literal(window_seconds)
        )
        in_range &= F.col("window_end") > utc_literal(since)
    if until:
        messages = messages.filter(F.col("ts") < utc_literal(until))
        in_range &= F.col("window_end") <= utc_literal(until)
    # Cluster by hour for the write before exploding, since there are far fewer runs than windows.
    runs = _compute_activity_runs(messages, window_seconds, slide_seconds)
    max_output_rows = messages.count() * math.ceil(window_seconds / slide_seconds)
    first_hour = _window_hour(from_seconds("start"))
    clustered_runs = cluster_by_partition(
        runs, "hour", first_hour, expands_to=max_output_rows, split_by=["visitor"]
    )
    activity = explode_windows(clustered_runs, slide_seconds)
    activity_with_hour = activity.filter(in_range).withColumn(
        "hour", _window_hour(F.col("window_end"))
    )
    replace_partitions(activity_with_hour, path, "hour")
    return read_table(messages.sparkSession, path, VISITOR_ACTIVITY_SCHEMA)


def write_batch_activity(
    messages: DataFrame, path: str, *, batch_seconds: int = 10
) -> DataFrame:
    """Write each visitor's counts per batch for later rollups, overwriting whole hour partitions."""
    batch_counts = tumbling_counts(
        events(messages), ["visitor"], action_counts(), batch_seconds
    )
    replace_partitions(
        cluster_by_partition(batch_counts, "hour", _window_hour(F.col("window_end"))),
        path,
        "hour",
    )
    return read_table(messages.sparkSession, path, VISITOR_ACTIVITY_SCHEMA)


def merge_visitor_totals(messages: DataFrame, path: str, *, load: str) -> None:
    """Merge a named load of messages into the lifetime totals, skipping it if already merged.

    Only the visitors in the load are looked up and upserted. The totals and the list of merged
    loads are committed atomically, so a crash cannot leave them inconsistent.
    """
    table = KeyedTable(messages.sparkSession, path, VISITOR_TOTALS_SCHEMA, "visitor")
    snapshot = table.latest()
    merged_loads = snapshot.notes.get("loads", [])
    if load in merged_loads:
        return
    time_bounds = {"first_ts": F.min("ts"), "last_ts": F.max("ts")}
    merged_time_bounds = {"first_ts": F.min("first_ts"), "last_ts": F.max("last_ts")}
    with cached(
        events(messages).groupBy("visitor").agg(*named(action_counts() | time_bounds))
    ) as load_totals:
        affected_keys = Keys.of(load_totals, "visitor")
        combined_rows = affected_keys.select(snapshot.rows).unionByName(load_totals)
        totals = combined_rows.groupBy("visitor").agg(
            *sums(COUNTERS), *named(merged_time_bounds)
        )
        table.update(
            snapshot,
            affected_keys,
            totals,
            snapshot.version + 1,
            loads=[*merged_loads, load],
        )


def read_visitor_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the lifetime totals as of the last completed merge."""
    return KeyedTable(spark, path, VISITOR_TOTALS_SCHEMA, "visitor").latest().rows


def visitor_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored topic's visitor activity per five-minute window, sliding every ten seconds."""
    output = replay_tables(spark, data_dir, start_visitor_activity, ACTIVITY_MESSAGES)
    return output.read(VISITOR_ACTIVITY_SCHEMA)


def visitor_activity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history of the five-minute visitor report as a batch job."""
    messages = ACTIVITY_MESSAGES.read(spark, data_dir)
    return backfill_visitor_activity(
        messages, create_scratch_folder(spark, "activity-report")
    )


def visitor_activity_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's action counts per ten-second tumbling window of the stored topic."""
    messages = ACTIVITY_MESSAGES.read(spark, data_dir)
    return write_batch_activity(
        messages, create_scratch_folder(spark, "activity-batches")
    )


def visitor_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime totals per visitor by merging the stored topic in hourly loads."""
    path = create_scratch_folder(spark, "visitor-totals")
    for load_name, messages in iter_hourly_batches(
        ACTIVITY_MESSAGES.read(spark, data_dir)
    ):
        merge_visitor_totals(messages, path, load=load_name)
    return read_visitor_totals(spark, path)
