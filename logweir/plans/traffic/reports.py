"""Traffic reports over the valid lines of a stored access log."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_to_multiple,
    from_seconds,
    interval_end,
    interval_start,
)
from logweir.functions.measures import grouping_set_name, try_cast_bigint, decimal_sum
from logweir.operators.skew import with_group_totals
from logweir.sources.access_log import requests
from logweir.sources.tables import ACCESS_LINES
from logweir.storage.scratch import materialize

# At this size a KLL sketch has a normalized rank error below 0.3% with 99% confidence.
_SKETCH_SIZE = 1_000
_SIZE_QUANTILES = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}


def compute_traffic_totals(lines: DataFrame) -> DataFrame:
    """Roll up requests, bytes and unique IPs by day, hour and status, with subtotals and a total."""
    # Pre-aggregate by IP, because a rollup replicates its input once per grouping set.
    per_ip = (
        requests(lines)
        .groupBy(interval_start("ts", SECONDS_PER_HOUR).alias("hour"), "status", "ip")
        .agg(F.count("*").alias("requests"), decimal_sum("bytes").alias("bytes"))
        .withColumn("day", floor_to_multiple("hour", SECONDS_PER_DAY))
    )
    totals = per_ip.rollup("day", "hour", "status").agg(
        grouping_set_name(
            {0b000: "status", 0b001: "hour", 0b011: "day", 0b111: "all"}
        ).alias("grain"),
        F.sum("requests").alias("requests"),
        try_cast_bigint(F.sum("bytes")).alias("bytes"),
        F.count_distinct("ip").alias("unique_ips"),
    )
    return totals.select(
        "grain",
        from_seconds("day").alias("day_start"),
        from_seconds("hour").alias("hour_start"),
        "status",
        "requests",
        "bytes",
        "unique_ips",
    )


def _referer_host() -> Column:
    """Extract the ASCII-lowercased host of an HTTP(S) referer, or null if there is none."""
    host = F.regexp_extract("referer", r"(?i)\Ahttps?://([^/:?#]*)", 1)
    return F.nullif(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )


def aggregate_by_referer_host(
    lines: DataFrame, window_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count requests and unique IPs per window and referring host (null if direct or unknown)."""
    host_counts = (
        requests(lines)
        .groupBy(
            interval_end("ts", window_seconds).alias("at"),
            _referer_host().alias("host"),
        )
        .agg(F.count("*").alias("requests"), F.count_distinct("ip").alias("unique_ips"))
    )
    window_total = {"all_requests": (F.sum, "requests")}
    return with_group_totals(
        materialize(host_counts, "hosts"), ["at"], window_total, ["host"]
    ).select(
        from_seconds("at").alias("window_end"),
        "host",
        "requests",
        "unique_ips",
        (F.col("requests") / F.col("all_requests")).alias("share"),
    )


def estimate_response_size_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 response sizes per URL, with the exact count and maximum.

    Unlike ``percentile_approx``, a KLL sketch preserves 64-bit precision, so each estimate is an
    observed response size.
    """
    requests_with_size = requests(lines).dropna(subset="bytes")
    summaries = requests_with_size.groupBy("url").agg(
        F.count("*").alias("responses"),
        F.kll_sketch_agg_bigint("bytes", _SKETCH_SIZE).alias("sketch"),
        F.max("bytes").alias("max_bytes"),
    )
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile)).alias(name)
        for name, quantile in _SIZE_QUANTILES.items()
    ]
    return summaries.select("url", "responses", *estimates, "max_bytes")


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored log's traffic by day, hour and status, with subtotals and a grand total."""
    return compute_traffic_totals(ACCESS_LINES.read(spark, data_dir))


def referer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic by referring host for the stored log."""
    return aggregate_by_referer_host(ACCESS_LINES.read(spark, data_dir))


def response_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p95 and p99 response sizes for each URL in the stored log."""
    return estimate_response_size_quantiles(ACCESS_LINES.read(spark, data_dir))
