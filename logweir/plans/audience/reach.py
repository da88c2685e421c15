"""Approximate reach using HyperLogLog sketches, whose size is bounded regardless of cardinality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    from_seconds,
    format_hour,
    interval_end,
)
from logweir.sources.page_views import get_unique_views, views
from logweir.sources.tables import ARRIVAL_HOUR, PAGE_VIEW_MESSAGES
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.tables import cluster_by_partition, read_table, replace_partitions
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output
from logweir.streaming.replay import replay_tables

PAGE_REACH_SCHEMA = "page string, views bigint, approx_devices bigint"
MINUTE_SUMMARY_SCHEMA = "minute_end bigint, views bigint, devices binary"

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
_HLL_PRECISION = 14


def _device_sketch() -> Column:
    """Aggregate devices into an HLL sketch, hashing them first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64("device"), _HLL_PRECISION).alias("devices")


def _estimate_distinct_devices() -> Column:
    """Estimate distinct devices. The self-union makes the sketch use its order-independent estimator."""
    return F.hll_sketch_estimate(F.hll_union("devices", "devices")).alias(
        "approx_devices"
    )


def start_page_reach(
    source: Feed, output: Output, *, trigger_seconds: int = 10
) -> StreamingQuery:
    """Track views and estimated unique devices per page, appending a row for each updated page."""
    page_stats = (
        views(source.rows())
        .groupBy("page")
        .agg(F.count("*").alias("views"), _device_sketch())
    )
    return output.start_updates(
        page_stats.select("page", "views", _estimate_distinct_devices()),
        source.trigger(trigger_seconds),
    )


def read_page_reach(output: Output) -> DataFrame:
    """Return the latest row per page. View counts only increase, so the highest count is the latest."""
    updates = output.read(PAGE_REACH_SCHEMA).groupBy("page")
    return updates.agg(
        F.max("views").alias("views"),
        F.max_by("approx_devices", "views").alias("approx_devices"),
    )


def write_minute_summaries(messages: DataFrame, path: str) -> DataFrame:
    """Write site-wide view counts and device sketches per minute, overwriting whole hourly partitions."""
    by_minute = get_unique_views(messages).groupBy(
        interval_end("ts", SECONDS_PER_MINUTE).alias("minute_end")
    )
    summaries = by_minute.agg(F.count("*").alias("views"), _device_sketch())
    hour = format_hour(from_seconds(F.col("minute_end") - SECONDS_PER_MINUTE))
    replace_partitions(
        cluster_by_partition(summaries, ARRIVAL_HOUR, hour), path, ARRIVAL_HOUR
    )
    return read_table(messages.sparkSession, path, MINUTE_SUMMARY_SCHEMA)


def trailing_reach(
    summaries: DataFrame, minutes: int = SECONDS_PER_HOUR // SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute views and estimated unique devices over the trailing ``minutes``, using only the summaries."""
    minute = F.col("minute_end")
    window_ends = F.sequence(
        minute, minute + (minutes - 1) * SECONDS_PER_MINUTE, F.lit(SECONDS_PER_MINUTE)
    )
    return (
        summaries.withColumn("at", F.explode(window_ends))
        .groupBy("at")
        .agg(F.sum("views").alias("views"), F.hll_union_agg("devices").alias("devices"))
        .select(
            from_seconds("at").alias("window_end"),
            "views",
            _estimate_distinct_devices(),
        )
    )


def page_reach_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored page views and return total views and estimated unique devices per page."""
    return read_page_reach(
        replay_tables(spark, data_dir, start_page_reach, PAGE_VIEW_MESSAGES)
    )


def site_reach_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-wide reach over each trailing hour from stored per-minute summaries."""
    messages = PAGE_VIEW_MESSAGES.read(spark, data_dir)
    return trailing_reach(
        write_minute_summaries(messages, create_scratch_folder(spark, "reach"))
    )
