"""Streaming traffic metrics and error alerts from an access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import SECONDS_PER_MINUTE
from logweir.functions.measures import named, try_cast_bigint, sums, decimal_sum
from logweir.sources import access_log
from logweir.sources.tables import ACCESS_LINES
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import SlidingCounts, tumbling, with_window_end

TRAFFIC_STATUS_SCHEMA = (
    "window_end timestamp_ntz, hits bigint, invalid_hits bigint, client_errors bigint, "
    "server_errors bigint, bytes bigint, unique_ips bigint"
)
ERROR_ALERTS_SCHEMA = "window_end timestamp_ntz, url string, requests bigint, errors bigint, error_rate double"


def start_traffic_status(
    source: Feed,
    output: Output,
    *,
    window_seconds: int = SECONDS_PER_MINUTE,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Stream hits, errors, bytes and exact unique IP counts per window for a dashboard."""
    aggregations = {
        "hits": F.count("*"),
        "invalid_hits": F.count_if(~F.col("is_valid")),
        "client_errors": F.count_if(access_log.is_client_error()),
        "server_errors": F.count_if(access_log.is_server_error()),
    }
    # Keep one state row per IP to distribute each window's state across all partitions.
    per_ip = (
        access_log.parse(source.timed())
        .groupBy(tumbling(window_seconds), "ip")
        .agg(*named(aggregations), decimal_sum("bytes").alias("bytes"))
    )
    metrics = per_ip.groupBy("window").agg(
        *sums(aggregations),
        try_cast_bigint(F.sum("bytes")).alias("bytes"),
        F.count("ip").alias("unique_ips"),
    )
    output = output.keeping_late(source.deadlines(window_seconds))
    return output.start_table(with_window_end(metrics), source.trigger(trigger_seconds))


def start_error_alerts(
    source: Feed,
    output: Output,
    *,
    window_seconds: int = 300,
    slide_seconds: int = SECONDS_PER_MINUTE,
    min_errors: int = 3,
    min_error_rate: float = 0.2,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Write an alert per sliding window and URL that meets both server error thresholds."""
    aggregations = {
        "requests": F.count("*"),
        "errors": F.count_if(access_log.is_server_error()),
    }
    requests = access_log.requests(source.timed())
    counts = SlidingCounts(
        requests, ["url"], aggregations, window_seconds, slide_seconds
    )
    alerts = (
        counts.windows()
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
        .filter(
            (F.col("errors") >= min_errors) & (F.col("error_rate") >= min_error_rate)
        )
    )
    output = output.keeping_late(source.deadlines(counts.pane_seconds))
    return output.start_table(alerts, source.trigger(trigger_seconds))


def traffic_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits, errors, bytes and unique IP counts for each minute of the stored log."""
    return replay_tables(spark, data_dir, start_traffic_status, ACCESS_LINES).read(
        TRAFFIC_STATUS_SCHEMA
    )


def error_rate_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for URLs in the stored log whose five-minute server error rate reaches 20%."""
    return replay_tables(spark, data_dir, start_error_alerts, ACCESS_LINES).read(
        ERROR_ALERTS_SCHEMA
    )
