"""Sessions and clickstreams per IP address.

Every log line counts as a hit. Lines without an IP are grouped under null, and malformed lines are
grouped under ``INVALID``.

Hits are first aggregated into *partial sessions*: runs of hits from one IP that cannot span an idle
timeout, each with a hit count and its first few clicks. Full and partial sessions share a schema,
so the same merge step serves both batch processing and incremental updates to a state table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from logweir.functions.clock import MICROS_PER_SECOND, floor_to_multiple, interval_end
from logweir.functions.measures import named
from logweir.operators.ranking import top_n_per_group
from logweir.operators.sequences import with_sessions
from logweir.sources import access_log
from logweir.sources.tables import ACCESS_LINES, LINE_ORDER

SESSION_KEY = ("ip", "session_start")
PARTIAL_SESSION_SCHEMA = (
    "ip string, first_ts timestamp_ntz, last_ts timestamp_ntz, visits bigint, "
    "clicks array<struct<ts: timestamp_ntz, seq: bigint, url: string>>"
)


@dataclass(frozen=True, kw_only=True)
class SessionConfig:
    """Sessionization settings.

    Each hit is assigned to a *tick*, the end of its ``tick_seconds`` interval. A session ends when
    consecutive ticks for an IP are more than ``idle_seconds`` apart. Its clickstream is its first
    ``clickstream_length`` URLs.
    """

    tick_seconds: int = 5
    idle_seconds: int = 1_800
    clickstream_length: int = 20

    @property
    def expiry_seconds(self) -> int:
        """Seconds from a session's last tick to the tick at which it expires."""
        return (self.idle_seconds // self.tick_seconds + 1) * self.tick_seconds

    def expired_at(self, tick: int) -> dict[str, int]:
        """Return the session expiry cutoff at ``tick``, in the format ``KeyedTable.update`` expects."""
        return {"last_ts": (tick - self.expiry_seconds) * MICROS_PER_SECOND}

    def tick(self, ts_col: Column | str = "ts") -> Column:
        """Return the tick for a UTC timestamp, in epoch seconds."""
        return interval_end(ts_col, self.tick_seconds)


DEFAULT_SESSION_CONFIG = SessionConfig()


def sessionize(
    df: DataFrame,
    config: SessionConfig,
    counters: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign parsed log lines to per-IP sessions using ``with_sessions``."""
    tick = config.tick()
    return with_sessions(
        df, "ip", LINE_ORDER, tick, config.idle_seconds, counters, latest, tick
    )


def clickstream() -> Column:
    """Return the URLs in ``clicks`` as a space-separated string."""
    return F.array_join("clicks.url", " ").alias("clickstream")


def _aggregate_partial_sessions(
    hits: DataFrame,
    group_cols: Sequence[Column],
    max_clicks: int,
    *,
    one_pass: bool = False,
) -> DataFrame:
    """Aggregate hits into one partial session per IP and combination of ``group_cols``.

    Counts and first clicks are both reduced map-side, so a hot IP's hits are never shuffled in
    full, but ``hits`` is scanned twice. With ``one_pass``, all hits of a partial session are
    shuffled to a single task instead.
    """
    aggregates = {
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "visits": F.count("*"),
    }
    clicks = F.collect_list(F.struct(*LINE_ORDER, "url"))
    if one_pass:
        keyed_hits = hits.select(*group_cols, "ip", *LINE_ORDER, "url")
        key_cols = keyed_hits.columns[: len(group_cols) + 1]
        ordered_window = Window.partitionBy(*key_cols).orderBy(*LINE_ORDER)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        with_totals = keyed_hits.withColumns(
            {name: agg.over(full_window) for name, agg in aggregates.items()}
        )
        first_hits = top_n_per_group(with_totals, key_cols, LINE_ORDER, max_clicks)
        partials = first_hits.withColumn("clicks", clicks.over(full_window)).filter(
            F.col("rank") == 1
        )
        return partials.select("ip", *aggregates, "clicks")

    keyed_hits = hits.withColumn("key", F.struct("ip", *group_cols))
    counts = keyed_hits.groupBy("key").agg(*named(aggregates))
    first_clicks = (
        top_n_per_group(keyed_hits, ["key"], LINE_ORDER, max_clicks)
        .groupBy("key")
        .agg(F.sort_array(clicks).alias("clicks"))
    )
    partials = counts.join(first_clicks, "key")
    return partials.select("key.ip", "first_ts", "last_ts", "visits", "clicks")


def partial_sessions_by_period(hits: DataFrame, config: SessionConfig) -> DataFrame:
    """Aggregate hits into partial sessions over fixed periods too short to contain an idle timeout."""
    period = floor_to_multiple(config.tick(), config.expiry_seconds).alias("period")
    return _aggregate_partial_sessions(hits, [period], config.clickstream_length)


def partial_sessions_by_tick(
    hits: DataFrame, config: SessionConfig, *, one_pass: bool = False
) -> DataFrame:
    """Build one partial session per IP and tick. Use ``one_pass`` if each tick fits in one task."""
    return _aggregate_partial_sessions(
        hits,
        [config.tick().alias("tick")],
        config.clickstream_length,
        one_pass=one_pass,
    )


def _session_window_spec() -> WindowSpec:
    return Window.partitionBy("ip", "session").orderBy("first_ts", "last_ts")


def _assign_session_ids(
    partials: DataFrame, config: SessionConfig, up_to: int | None = None
) -> DataFrame:
    """Assign session IDs per IP and drop clicks that follow an already full clickstream.

    Only a few partial sessions per session keep their clicks, regardless of session length.
    """
    ip_window = Window.partitionBy("ip").orderBy("first_ts", "last_ts")
    preceding_frame = (Window.unboundedPreceding, -1)
    partials = partials.withColumn(
        "reached", F.max("last_ts").over(ip_window.rowsBetween(*preceding_frame))
    )
    is_new_session = (
        config.tick("first_ts") - config.tick("reached") > config.idle_seconds
    )
    if up_to is not None:
        is_new_session |= config.tick("last_ts") > up_to
    sessionized = partials.withColumn(
        "session", F.count_if(is_new_session).over(ip_window)
    )

    prior_hits = F.sum("visits").over(
        _session_window_spec().rowsBetween(*preceding_frame)
    )
    is_full = (prior_hits >= config.clickstream_length) & (
        F.col("reached") < F.col("first_ts")
    )
    return sessionized.withColumn(
        "clicks", F.when(is_full, None).otherwise(F.col("clicks"))
    )


def _session_merge_aggregates() -> dict[str, Column]:
    return {
        "first_ts": F.min("first_ts"),
        "last_ts": F.max("last_ts"),
        "visits": F.sum("visits"),
        "clicks": F.collect_list("clicks"),
    }


def _first_clicks(config: SessionConfig) -> Column:
    return F.slice(F.sort_array(F.flatten("clicks")), 1, config.clickstream_length)


def merge_partial_sessions(partials: DataFrame, config: SessionConfig) -> DataFrame:
    """Merge partial sessions, which may overlap in time, into full sessions."""
    sessions = (
        _assign_session_ids(partials, config)
        .groupBy("ip", "session")
        .agg(*named(_session_merge_aggregates()))
    )
    return sessions.withColumn("clicks", _first_clicks(config)).drop("session")


def running_sessions(
    partials: DataFrame, config: SessionConfig, up_to: int | None = None
) -> DataFrame:
    """Return each session's cumulative state at every ``tick`` that ends one of its partial sessions.

    On a session's last row, ``expiry`` is the tick at which it expires if no more hits arrive.
    Partial sessions after the tick ``up_to`` are not merged with earlier ones and are returned as
    separate sessions.
    """
    running_window = _session_window_spec().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_aggs = {
        name: agg.over(running_window)
        for name, agg in _session_merge_aggregates().items()
    }
    states = (
        _assign_session_ids(partials, config, up_to)
        .withColumn("tick", config.tick("last_ts"))
        .withColumns(
            {"next_tick": F.lead("tick").over(_session_window_spec()), **running_aggs}
        )
        .filter(~F.col("next_tick").eqNullSafe(F.col("tick")))
    )
    expiry = F.when(F.col("next_tick").isNull(), F.col("tick") + config.expiry_seconds)
    return states.withColumn("clicks", _first_clicks(config)).select(
        *partials.columns, "tick", expiry.alias("expiry")
    )


def build_ip_sessions(
    lines: DataFrame, config: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Return one row per session, including open ones, with its first and last hit timestamps."""
    sessions = merge_partial_sessions(
        partial_sessions_by_period(access_log.hits(lines), config), config
    )
    return sessions.select(
        "ip",
        F.col("first_ts").alias("session_start"),
        F.col("last_ts").alias("session_end"),
        "visits",
        clickstream(),
    )


def build_ip_clickstreams(
    lines: DataFrame, max_clicks: int = DEFAULT_SESSION_CONFIG.clickstream_length
) -> DataFrame:
    """Return each IP's visit count and first URLs over the whole log, with no session timeout."""
    return _aggregate_partial_sessions(access_log.hits(lines), [], max_clicks).select(
        "ip", "visits", clickstream()
    )


def ip_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total visits and the first 20 URLs for each IP in the stored log."""
    return build_ip_clickstreams(ACCESS_LINES.read(spark, data_dir))


def ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stored log by IP with a 30-minute idle timeout."""
    return build_ip_sessions(ACCESS_LINES.read(spark, data_dir))
