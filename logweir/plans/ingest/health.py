"""Feed health checks: volume, completeness and arrival lag."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.clock import (
    SECONDS_PER_MINUTE,
    epoch_seconds,
    from_seconds,
    interval_end,
)
from logweir.functions.measures import coalesce_zero
from logweir.operators.quantiles import values_at_positions
from logweir.operators.sequences import with_previous
from logweir.operators.timeline import build_time_spine
from logweir.sources import access_log, activity, page_views
from logweir.sources.tables import (
    ACCESS_LINES,
    ACTIVITY_MESSAGES,
    PAGE_VIEW_MESSAGES,
    TEXT_LINES,
    union_feeds,
)
from logweir.storage.scratch import materialize

# Offsets are audited in blocks of 2**12.
_BLOCK_BITS = 12


def compute_volume_and_rejects(
    feeds: Mapping[str, DataFrame], window_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Count received and rejected rows per feed and window, including empty windows.

    Each feed must have ``ts`` and ``is_rejected`` columns.
    """
    counts = (
        union_feeds(
            {name: df.select("ts", "is_rejected") for name, df in feeds.items()}
        )
        .groupBy("feed", interval_end("ts", window_seconds).alias("at"))
        .agg(
            F.count("*").alias("received"), F.count_if("is_rejected").alias("rejected")
        )
    )
    counts = materialize(counts, "feed-counts")
    time_spine = build_time_spine(counts, "at", window_seconds).withColumn(
        "feed", F.explode(F.lit(list(feeds)))
    )
    return time_spine.join(counts, ["feed", "at"], "left").select(
        "feed",
        from_seconds("at").alias("window_end"),
        coalesce_zero("received").alias("received"),
        coalesce_zero("rejected").alias("rejected"),
        (F.col("rejected") / F.col("received")).alias("rejected_share"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count redelivered and missing offsets per ``feed`` and partition.

    A topic has a few very large partitions, so offsets are first aggregated into small blocks. Only
    the boundary offsets of adjacent blocks are then compared.
    """
    partition_cols = ["feed", "partition_no"]
    block = F.shiftright("msg_offset", _BLOCK_BITS).alias("block")
    blocks = messages.groupBy(*partition_cols, block).agg(
        F.count("*").alias("deliveries"),
        F.sort_array(F.collect_set("msg_offset")).alias("offsets"),
    )
    offsets = F.col("offsets")
    gap_lengths = F.transform(
        offsets, lambda offset, index: offset - F.get(offsets, index - 1) - 1
    )
    summaries = blocks.select(
        *partition_cols,
        "block",
        "deliveries",
        F.size(offsets).alias("messages"),
        F.array_min(offsets).alias("first_offset"),
        F.array_max(offsets).alias("last_offset"),
        F.filter(gap_lengths, lambda length: length > 0).alias("inner_gaps"),
    )
    blocks_with_previous = with_previous(
        summaries,
        partition_cols,
        ["block"],
        ["last_offset"],
        part=F.shiftright("block", _BLOCK_BITS),
    )
    gap_before = coalesce_zero(
        F.col("first_offset") - F.col("previous.last_offset") - 1
    )
    offset_span = F.max("last_offset") - F.min("first_offset")
    return blocks_with_previous.groupBy(*partition_cols).agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("messages").alias("messages"),
        (F.sum("deliveries") - F.sum("messages")).alias("redeliveries"),
        (F.sum(F.size("inner_gaps")) + F.count_if(gap_before > 0)).alias("gaps"),
        (offset_span - F.sum("messages") + 1).alias("missing"),
        F.max(F.greatest(gap_before, F.array_max("inner_gaps"))).alias("longest_gap"),
    )


def compute_arrival_lag(
    lines: DataFrame, window_seconds: int = SECONDS_PER_MINUTE, late_seconds: int = 120
) -> DataFrame:
    """Summarize the lag from log time to arrival time, in whole seconds, per arrival window."""

    def percentile_position(percent: int) -> Callable[[Column], Column]:
        return lambda size: F.ceil(size * percent / 100)

    lag = F.col("lag")
    request_lags = access_log.requests(lines).select(
        interval_end("ts", window_seconds).alias("at"),
        (epoch_seconds("ts") - epoch_seconds("log_ts")).alias("lag"),
    )
    histogram = materialize(request_lags.groupBy("at", "lag").count(), "lags").filter(
        lag.isNotNull()
    )

    def count_hits_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    totals = histogram.groupBy("at").agg(
        F.sum("count").alias("hits"),
        count_hits_if(lag < 0).alias("early_hits"),
        count_hits_if(lag > late_seconds).alias("late_hits"),
        F.max(lag).alias("max_lag_s"),
    )
    positions = {
        "p50_lag_s": percentile_position(50),
        "p95_lag_s": percentile_position(95),
    }
    return totals.join(
        values_at_positions(histogram, "at", "lag", positions), "at"
    ).select(
        from_seconds("at").alias("window_end"),
        "hits",
        "early_hits",
        "late_hits",
        *positions,
        "max_lag_s",
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute volume and rejects for the four stored feeds, to reveal outages and bad data."""
    text = TEXT_LINES.read(spark, data_dir)
    access = access_log.parse(ACCESS_LINES.read(spark, data_dir))
    views = page_views.parse(PAGE_VIEW_MESSAGES.read(spark, data_dir))
    events = activity.parse(ACTIVITY_MESSAGES.read(spark, data_dir))
    return compute_volume_and_rejects(
        {
            TEXT_LINES.name: text.withColumn("is_rejected", F.col("line").isNull()),
            ACCESS_LINES.name: access.withColumn("is_rejected", ~F.col("is_valid")),
            PAGE_VIEW_MESSAGES.name: views.withColumn(
                "is_rejected", F.col("reason").isNotNull()
            ),
            ACTIVITY_MESSAGES.name: events.withColumn(
                "is_rejected", F.col("reason").isNotNull()
            ),
        }
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and redelivered messages in each partition of both stored topics."""
    topics = (PAGE_VIEW_MESSAGES, ACTIVITY_MESSAGES)
    return find_offset_gaps(
        union_feeds({topic.name: topic.read(spark, data_dir) for topic in topics})
    )


def access_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag for the stored log, to help choose a lateness threshold and detect backlogs."""
    return compute_arrival_lag(ACCESS_LINES.read(spark, data_dir))
