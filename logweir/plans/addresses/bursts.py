"""Detect per-IP request bursts as evidence for rate limiting and blocking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.clock import from_seconds
from logweir.operators.windows import change, count_by_pane, deltas_to_runs
from logweir.sources.access_log import requests
from logweir.sources.tables import ACCESS_LINES


def detect_bursts(
    lines: DataFrame,
    window_seconds: int = 60,
    slide_seconds: int = 10,
    min_hits: int = 30,
) -> DataFrame:
    """Merge each IP's overlapping or adjacent sliding windows that have at least ``min_hits``."""
    ip_requests = requests(lines).dropna(subset="ip")
    panes = count_by_pane(
        ip_requests, ["ip"], {"n": F.count("*")}, window_seconds, slide_seconds
    )

    # Separate running totals of hits entering and leaving the window give the hit count for any
    # range of windows, which avoids joining the episodes back to the log lines.
    zero = F.lit(0).cast("bigint")
    entry_delta = change("enters", {"entered": F.col("n"), "left": zero})
    exit_delta = change("leaves", {"entered": zero, "left": F.col("n")})
    deltas = panes.select("ip", F.inline(F.array(entry_delta, exit_delta)))
    window_hits = F.col("entered") - F.col("left")
    burst_runs = deltas_to_runs(deltas, ["ip"], ["entered", "left"]).filter(
        window_hits >= min_hits
    )

    ip_window = Window.partitionBy("ip").orderBy("start")
    burst_start = F.col("start") - window_seconds
    burst_end = F.col("stop") - slide_seconds
    episodes = (
        burst_runs.withColumn(
            "is_apart", burst_start > F.lag(burst_end).over(ip_window)
        )
        .withColumn("episode", F.count_if("is_apart").over(ip_window))
        .groupBy("ip", "episode")
    )
    return episodes.agg(
        from_seconds(F.min(burst_start)).alias("episode_start"),
        from_seconds(F.max(burst_end)).alias("episode_end"),
        (F.max("entered") - F.min("left")).alias("hits"),
        F.max(window_hits).alias("peak_hits"),
    ).drop("episode")


def ip_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in the stored log when an IP made at least thirty requests a minute."""
    return detect_bursts(ACCESS_LINES.read(spark, data_dir))
