"""URL visits by event time (the web server's log timestamp) rather than arrival time.

Lines can arrive late and server clocks can be skewed. The stream counts on-time lines and
quarantines the rest; the batch merge includes both and corrects previously written minutes.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import (
    SECONDS_PER_MINUTE,
    interval_literal,
    from_seconds,
    format_hour,
    interval_end,
)
from logweir.operators.timeline import iter_hourly_batches
from logweir.sources import access_log
from logweir.sources.tables import ACCESS_LINES, LINES_SCHEMA
from logweir.storage import files
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.tables import cluster_by_partition, read_table, replace_partitions
from logweir.streaming.feeds import Feed, apply_watermark
from logweir.streaming.output import Output, cached
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import tumbling_counts

URL_COUNTS_SCHEMA = "window_end timestamp_ntz, url string, visits bigint"
MERGED_URL_COUNTS_SCHEMA = f"{URL_COUNTS_SCHEMA}, loads bigint"

_EXCLUDED_LINES_TABLE = "untimely"
_LOGGED_HOUR = "logged_hour"


def start_logged_url_counts(
    source: Feed,
    output: Output,
    *,
    window_seconds: int = SECONDS_PER_MINUTE,
    tolerance_seconds: int = 120,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Count URL visits per event-time window, quarantining lines logged too far from arrival time."""
    is_on_time = F.abs(F.col("ts") - F.col("log_ts")) <= interval_literal(
        tolerance_seconds
    )
    # Quarantined lines use their arrival time, so a bad timestamp cannot advance the watermark.
    # The delay covers twice the tolerance: one line can be that early and the next that late.
    event_time = F.when(is_on_time, F.col("log_ts")).otherwise(F.col("ts"))
    watermark_delay = 2 * tolerance_seconds + source.lateness_seconds
    lines = apply_watermark(
        access_log.parse(source.with_heartbeats()), event_time, watermark_delay
    )
    group_keys = {
        "url": F.when(is_on_time, F.col("url")),
        "set_aside": F.when(is_on_time, None).otherwise(F.struct("seq", "ts", "line")),
    }
    aggregations = {"visits": F.count("*")}
    counts = tumbling_counts(
        lines.withColumns(group_keys), list(group_keys), aggregations, window_seconds
    )

    def write_batch(batch: DataFrame, trigger_id: int) -> None:
        with cached(batch) as cached_batch:
            output.append(
                cached_batch.filter(F.col("url").isNotNull()).drop("set_aside"),
                trigger_id,
            )
            excluded_lines = cached_batch.filter(F.col("url").isNull()).select(
                "set_aside.*"
            )
            output.append(excluded_lines, trigger_id, _EXCLUDED_LINES_TABLE)

    def parse_with_event_time(raw_lines: DataFrame) -> DataFrame:
        return access_log.parse(raw_lines).withColumn("ts", event_time)

    output_with_late_data = output.keeping_late(
        source.deadlines(window_seconds, parse_with_event_time)
    )
    return output_with_late_data.start_batches(
        counts, source.trigger(trigger_seconds), write_batch
    )


def read_excluded_lines(output: Output) -> DataFrame:
    """Read the quarantined lines: invalid, missing a timestamp, late or future-dated."""
    return output.read(LINES_SCHEMA, _EXCLUDED_LINES_TABLE)


def merge_url_counts(lines: DataFrame, path: str, *, load: str) -> None:
    """Merge a named load of lines into a table of visits per event-time minute.

    Counts are stored per load, and only the affected hour partitions are recomputed from them and
    overwritten. The merge is idempotent, so a load can safely be retried, even after a crash.
    """
    loads_path = files.join(path, "loads")
    merged_path = files.join(path, "counts")
    logged_hour = format_hour(
        F.col("window_end") - interval_literal(SECONDS_PER_MINUTE)
    )
    counts = (
        access_log.requests(lines)
        .groupBy(
            from_seconds(interval_end("log_ts", SECONDS_PER_MINUTE)).alias(
                "window_end"
            ),
            "url",
        )
        .agg(F.count("log_ts").alias("visits"))
        .filter(F.col("visits") > 0)
    )
    affected_hours = Observation()
    partitioned = cluster_by_partition(counts, _LOGGED_HOUR, logged_hour).withColumn(
        "load", F.lit(load)
    )
    partitioned = partitioned.observe(
        affected_hours, F.collect_set(_LOGGED_HOUR).alias("hours")
    )
    replace_partitions(partitioned, loads_path, _LOGGED_HOUR, "load")

    partition_paths = [
        files.join(loads_path, f"{_LOGGED_HOUR}={hour}")
        for hour in affected_hours.get["hours"]
    ]
    if partition_paths:
        totals = (
            lines.sparkSession.read.schema(URL_COUNTS_SCHEMA)
            .parquet(*partition_paths, recursiveFileLookup=True)
            .groupBy("window_end", "url")
            .agg(F.sum("visits").alias("visits"), F.count("*").alias("loads"))
        )
        replace_partitions(
            cluster_by_partition(totals, _LOGGED_HOUR, logged_hour),
            merged_path,
            _LOGGED_HOUR,
        )


def read_url_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read merged visits per event-time minute and URL, with the number of contributing loads."""
    return read_table(spark, files.join(path, "counts"), MERGED_URL_COUNTS_SCHEMA)


def url_counts_event_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per event-time minute and URL for stored lines that arrived within two minutes."""
    return replay_tables(spark, data_dir, start_logged_url_counts, ACCESS_LINES).read(
        URL_COUNTS_SCHEMA
    )


def url_counts_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per event-time minute and URL by merging the stored log in hourly loads."""
    path = create_scratch_folder(spark, "url-counts")
    for load_name, lines in iter_hourly_batches(ACCESS_LINES.read(spark, data_dir)):
        merge_url_counts(lines, path, load=load_name)
    return read_url_counts(spark, path)
