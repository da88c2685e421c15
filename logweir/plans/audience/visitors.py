"""View counts and exact unique device counts per page.

Distinct counts use a two-stage aggregation instead of collecting a set of devices per page. The
first stage includes the device in the grouping key, which spreads hot keys such as the home page
across all partitions. The second stage counts the devices.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import SECONDS_PER_HOUR, from_seconds, interval_start
from logweir.functions.measures import grouping_set_name
from logweir.operators.windows import sliding_distinct_counts
from logweir.sources.page_views import get_unique_views, views
from logweir.sources.tables import PAGE_VIEW_MESSAGES
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import tumbling, with_window_end

PAGE_VISITORS_SCHEMA = (
    "window_end timestamp_ntz, page string, views bigint, unique_devices bigint"
)


def start_page_visitors(
    source: Feed,
    output: Output,
    *,
    batch_seconds: int = 10,
    every_seconds: int | None = None
) -> StreamingQuery:
    """Count views and unique devices per page in each batch. Redeliveries count as views.

    If ``every_seconds`` exceeds ``batch_seconds``, only the last batch of each period is sampled.
    """
    period = every_seconds or batch_seconds
    if period < batch_seconds:
        raise ValueError(
            "batches cannot overlap: every_seconds must be at least batch_seconds"
        )
    second_of_period = F.pmod(F.unix_seconds("event_time"), F.lit(period))
    visitors = (
        views(source.timed())
        .filter(second_of_period >= period - batch_seconds)
        .groupBy(tumbling(period), "page", "device")
        .count()
        .groupBy("window", "page")
        .agg(F.sum("count").alias("views"), F.count("*").alias("unique_devices"))
    )
    trigger = source.trigger(period)
    sort_order = [F.desc("views"), "page"]
    output = output.keeping_late(source.deadlines(period))
    return output.start_report(
        with_window_end(visitors), trigger, "page visitors", sort_order
    )


def sliding_visitor_counts(
    messages: DataFrame, window_seconds: int = 300, slide_seconds: int = 10
) -> DataFrame:
    """Count views and unique devices per page in each sliding window. Redeliveries count as views."""
    counts = sliding_distinct_counts(
        views(messages), ["page"], "device", window_seconds, slide_seconds
    )
    return counts.withColumnsRenamed({"rows": "views", "members": "unique_devices"})


def visitor_totals(messages: DataFrame) -> DataFrame:
    """Count views and unique devices per page and site-wide, both hourly and overall."""
    # Pre-aggregate by device, because a cube duplicates its input for each grouping set.
    hour = interval_start("ts", SECONDS_PER_HOUR).alias("hour")
    per_device = get_unique_views(messages).groupBy(hour, "page", "device").count()
    totals = per_device.cube("hour", "page").agg(
        grouping_set_name(
            {0b00: "page_hour", 0b01: "hour", 0b10: "page", 0b11: "all"}
        ).alias("grain"),
        F.sum("count").alias("views"),
        F.count_distinct("device").alias("unique_devices"),
    )
    hour_start = from_seconds("hour").alias("hour_start")
    return totals.select("grain", hour_start, "page", "views", "unique_devices")


def page_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored page views and count views and unique devices per page in 10-second windows."""
    return replay_tables(spark, data_dir, start_page_visitors, PAGE_VIEW_MESSAGES).read(
        PAGE_VISITORS_SCHEMA
    )


def page_visitors_gapped_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored views and unique devices per page in the last 10 seconds of each 30-second period."""
    output = replay_tables(
        spark, data_dir, start_page_visitors, PAGE_VIEW_MESSAGES, every_seconds=30
    )
    return output.read(PAGE_VISITORS_SCHEMA)


def page_visitors_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored views and unique devices per page in 5-minute windows sliding every 10 seconds."""
    return sliding_visitor_counts(PAGE_VIEW_MESSAGES.read(spark, data_dir))


def page_visitors_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and overall visitor totals, per page and site-wide, from deduplicated messages."""
    return visitor_totals(PAGE_VIEW_MESSAGES.read(spark, data_dir))
