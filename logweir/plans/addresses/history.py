"""Backfill the live traffic monitor's per-tick output from a stored log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.clock import SECONDS_PER_DAY, floor_to_multiple, from_seconds
from logweir.functions.measures import coalesce_zero, sums
from logweir.operators.ranking import top_n_per_step
from logweir.operators.sequences import with_running_sum
from logweir.operators.timeline import get_time_steps, build_time_spine
from logweir.operators.windows import change
from logweir.plans.addresses.sessions import DEFAULT_SESSION_CONFIG, SessionConfig
from logweir.sources.access_log import hits
from logweir.sources.tables import ACCESS_LINES


def _get_active_ticks(lines: DataFrame, rules: SessionConfig) -> DataFrame:
    """Return each IP's ticks with hits, flagging those that open or close a session.

    Hits are aggregated per tick first, so even the busiest IP has at most one row per tick.
    """
    tick_counts = hits(lines).groupBy("ip", rules.tick().alias("tick")).count()
    ip_window = Window.partitionBy("ip").orderBy("tick")
    previous_tick = F.lag("tick").over(ip_window)
    next_tick = F.lead("tick").over(ip_window)
    return tick_counts.withColumns(
        {
            "next_tick": next_tick,
            "expiry": F.col("tick") + rules.expiry_seconds,
            "opens": previous_tick.isNull()
            | (F.col("tick") - previous_tick > rules.idle_seconds),
            "closes": next_tick.isNull()
            | (next_tick - F.col("tick") > rules.idle_seconds),
        }
    )


def top_ips_per_tick(
    lines: DataFrame, rules: SessionConfig = DEFAULT_SESSION_CONFIG, limit: int = 20
) -> DataFrame:
    """Return the top active IPs by cumulative session visits at every tick of the log."""
    end_of_log = get_time_steps(lines, rules.tick(), rules.tick_seconds).stop
    session_id = F.count_if("opens").over(Window.partitionBy("ip").orderBy("tick"))
    visits = F.sum("count").over(Window.partitionBy("ip", "session").orderBy("tick"))
    runs = (
        _get_active_ticks(lines, rules)
        .withColumn("session", session_id)
        .select(
            "ip",
            visits.alias("visits"),
            F.col("tick").alias("start"),
            F.least("next_tick", "expiry", F.lit(end_of_log)).alias("stop"),
        )
    )
    order_by = [F.desc("visits"), F.asc_nulls_last("ip")]
    top_ips = top_n_per_step(runs, order_by, limit, rules.tick_seconds)
    return top_ips.select(from_seconds("at").alias("report_ts"), "rank", "ip", "visits")


def count_sessions_per_tick(
    lines: DataFrame, rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Count started, expired and active sessions at every tick of the log."""
    start_delta = change(
        "tick", {"started": F.col("opens").cast("int"), "expired": F.lit(0)}
    )
    expiry_delta = change(
        "expiry", {"started": F.lit(0), "expired": F.col("closes").cast("int")}
    )
    deltas = (
        _get_active_ticks(lines, rules)
        .select(F.inline(F.array(start_delta, expiry_delta)))
        .groupBy("at")
        .agg(*sums(["started", "expired"]))
    )
    all_ticks = (
        build_time_spine(lines, rules.tick(), rules.tick_seconds)
        .join(deltas, "at", "left")
        .withColumns(
            {"started": coalesce_zero("started"), "expired": coalesce_zero("expired")}
        )
    )
    net_delta = F.col("started") - F.col("expired")
    counts = with_running_sum(
        all_ticks,
        [],
        ["at"],
        net_delta,
        "live",
        part=floor_to_multiple("at", SECONDS_PER_DAY),
    )
    return counts.select(from_seconds("at").alias("tick"), "started", "expired", "live")


def ip_leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty busiest active IPs at every five-second tick of the stored log."""
    return top_ips_per_tick(ACCESS_LINES.read(spark, data_dir))


def live_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, expired and active sessions at every five-second tick of the stored log."""
    return count_sessions_per_tick(ACCESS_LINES.read(spark, data_dir))
