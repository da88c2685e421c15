"""URL rankings by arrival time. Malformed lines count as one URL, so a broken feed is visible."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import (
    interval_literal,
    epoch_seconds,
    floor_to_multiple,
    from_seconds,
)
from logweir.operators.ranking import (
    rank_in_groups,
    top_n_per_step,
    top_n_per_group,
    with_sort_range,
)
from logweir.operators.timeline import get_time_steps
from logweir.operators.windows import explode_windows, sliding_runs, tumbling_counts
from logweir.session import parallelism
from logweir.sources.access_log import hits
from logweir.sources.tables import ACCESS_LINES
from logweir.storage.scratch import materialize
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import SlidingCounts

URL_RANKING_SCHEMA = "window_end timestamp_ntz, rank int, url string, visits bigint"


def _get_top_urls(runs: DataFrame, top: int, slide_seconds: int) -> DataFrame:
    ranked = top_n_per_step(runs, [F.desc("visits"), "url"], top, slide_seconds)
    return ranked.select(
        from_seconds("at").alias("window_end"), "rank", "url", "visits"
    )


def start_top_urls(
    source: Feed,
    output: Output,
    *,
    window_seconds: int = 600,
    slide_seconds: int = 10,
    top: int = 10,
    keep_zero: bool = False,
) -> StreamingQuery:
    """Start a query that reports the most requested URLs per sliding window of an access log.

    With ``keep_zero``, a short ranking is padded with URLs that have left the window, at zero
    visits. Ties are broken by URL, so only the first ``top`` idle URLs need to be kept in state.
    """

    def report_top_urls(runs: DataFrame, trigger_id: int) -> None:
        ranking = _get_top_urls(runs, top, slide_seconds)
        output.report(ranking, trigger_id, "top URLs", ["rank"], limit=top)

    counts = SlidingCounts(
        hits(source.timed()),
        ["url"],
        {"visits": F.count("*")},
        window_seconds,
        slide_seconds,
    )
    return counts.start_incremental(
        source, output, report_top_urls, idle_keys=top if keep_zero else 0
    )


def top_urls(
    lines: DataFrame,
    window_seconds: int = 600,
    slide_seconds: int = 10,
    top: int = 10,
    keep_zero: bool = False,
) -> DataFrame:
    """Compute the batch equivalent of ``start_top_urls``, without expanding full windows."""
    until = None
    if keep_zero:
        last_window = floor_to_multiple(
            epoch_seconds("ts") + window_seconds, slide_seconds
        )
        until = get_time_steps(lines, last_window, slide_seconds).stop
    aggregations = {"visits": F.count("*")}
    runs = sliding_runs(
        hits(lines), ["url"], aggregations, window_seconds, slide_seconds, until
    )
    return _get_top_urls(runs, top, slide_seconds)


def rank_urls(
    lines: DataFrame, window_seconds: int = 600, slide_seconds: int = 10
) -> DataFrame:
    """Rank all URLs in each sliding window, distributing each window's sort across tasks."""
    aggregations = {"visits": F.count("*")}
    runs = sliding_runs(
        hits(lines), ["url"], aggregations, window_seconds, slide_seconds
    )
    runs = materialize(runs, "url-runs")
    sort_keys = [-F.col("visits"), F.col("url")]
    runs_with_range = with_sort_range(runs, sort_keys, parallelism(lines.sparkSession))
    ranked = rank_in_groups(
        explode_windows(runs_with_range, slide_seconds), "window_end", sort_keys
    )
    return ranked.select("window_end", "rank", "url", "visits")


def find_fastest_growing_urls(
    lines: DataFrame, period_seconds: int = 600, top: int = 10
) -> DataFrame:
    """Return each period's URLs with the largest increase in visits over the previous period."""
    counts = tumbling_counts(
        hits(lines), ["url"], {"visits": F.count("*")}, period_seconds
    )
    url_window = Window.partitionBy("url").orderBy("window_end")
    is_consecutive = F.lag("window_end").over(url_window) == F.col(
        "window_end"
    ) - interval_literal(period_seconds)
    previous_visits = F.when(
        is_consecutive, F.lag("visits").over(url_window)
    ).otherwise(0)
    growing_urls = (
        counts.withColumn("previous_visits", previous_visits)
        .withColumn("gain", F.col("visits") - F.col("previous_visits"))
        .filter(F.col("gain") > 0)
    )
    ranked = top_n_per_group(growing_urls, ["window_end"], [F.desc("gain"), "url"], top)
    return ranked.select(
        "window_end", "rank", "url", "visits", "previous_visits", "gain"
    )


def top_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored log and return the top 10 URLs per 10-minute window (10-second slide)."""
    return replay_tables(spark, data_dir, start_top_urls, ACCESS_LINES).read(
        URL_RANKING_SCHEMA
    )


def top_urls_keep_zero_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored log and return the 10-minute top 10, keeping idle URLs at zero visits."""
    return replay_tables(
        spark, data_dir, start_top_urls, ACCESS_LINES, keep_zero=True
    ).read(URL_RANKING_SCHEMA)


def top_urls_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top 10 URLs per 10-minute window from the stored log as a batch job."""
    return top_urls(ACCESS_LINES.read(spark, data_dir))


def url_counts_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all URLs in the stored log per 10-minute window (10-second slide)."""
    return rank_urls(ACCESS_LINES.read(spark, data_dir))


def trending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log's 10 fastest-growing URLs between consecutive 10-minute periods."""
    return find_fastest_growing_urls(ACCESS_LINES.read(spark, data_dir))
