"""Heavy-hitter URLs per window, using bounded state regardless of URL cardinality."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.sources.access_log import hits
from logweir.sources.tables import ACCESS_LINES
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import tumbling_counts

HEAVY_URLS_SCHEMA = (
    "window_end timestamp_ntz, url string, approx_visits bigint, window_hits bigint"
)


def start_heavy_urls(
    source: Feed,
    output: Output,
    *,
    period_seconds: int = 600,
    min_share: float = 0.01,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Stream every URL with at least ``min_share`` of a window's hits, and none with half that share.

    Each window's state is a single frequent-items sketch. It never underestimates a count, and is
    sized to overestimate by less than ``min_share / 4`` of the window's hits.
    """
    num_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(15 / min_share)
    aggregations = {
        "window_hits": F.count("*"),
        "frequent": F.expr(f"approx_top_k(url, {num_candidates}, {max_items_tracked})"),
    }
    window_counts = tumbling_counts(
        hits(source.timed()), [], aggregations, period_seconds
    )
    frequent_urls = F.inline("frequent").alias("url", "approx_visits")
    heavy_hitters = window_counts.select(
        "window_end", frequent_urls, "window_hits"
    ).filter(F.col("approx_visits") / F.col("window_hits") >= min_share)
    output = output.keeping_late(source.deadlines(period_seconds))
    return output.start_table(heavy_hitters, source.trigger(trigger_seconds))


def heavy_urls_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs with about 1% or more of the hits in each ten-minute window of the stored log."""
    return replay_tables(spark, data_dir, start_heavy_urls, ACCESS_LINES).read(
        HEAVY_URLS_SCHEMA
    )
