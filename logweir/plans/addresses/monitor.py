"""A queryable state table of active IP addresses, with reports generated after each trigger.

The table holds one session per active IP, and each micro-batch merges only the IPs it has hits
for. Updates do not wait for a watermark, and late lines are still merged into their session. The
clock is the maximum tick seen so far, or wall-clock time if the feed follows real time.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import EPOCH, from_seconds
from logweir.operators.ranking import top_n_overall
from logweir.plans.addresses.sessions import (
    DEFAULT_SESSION_CONFIG,
    PARTIAL_SESSION_SCHEMA,
    SessionConfig,
    clickstream,
    merge_partial_sessions,
    partial_sessions_by_period,
)
from logweir.sources import access_log
from logweir.sources.tables import ACCESS_LINES
from logweir.storage.keyed import Keys
from logweir.storage.tables import Snapshot
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output, cached
from logweir.streaming.replay import replay_tables

MONITOR_REPORT_SCHEMA = (
    "report_ts timestamp_ntz, rank int, ip string, visits bigint, clickstream string"
)
URL_PRESENCE_SCHEMA = "report_ts timestamp_ntz, url string, addresses bigint, entries bigint, entry_visits bigint"
URL_PRESENCE_QUERY = """
    SELECT url, count(*) AS addresses, count_if(url = clickstream[0]) AS entries,
           sum(if(url = clickstream[0], visits, 0)) AS entry_visits
    FROM IPStatus LATERAL VIEW explode(array_distinct(clickstream)) AS url
    GROUP BY url
    ORDER BY addresses DESC, url
"""


def _start_live_table(
    source: Feed,
    output: Output,
    rules: SessionConfig,
    report_fn: Callable[[DataFrame, int, int], None] | None = None,
) -> StreamingQuery:
    state = output.keyed_state(PARTIAL_SESSION_SCHEMA, "ip")
    is_hit = ~F.col("heartbeat")
    max_tick_expr = F.max(
        F.when(is_hit | F.lit(source.follows_real_time), rules.tick())
    )

    def merge_batch(batch_df: DataFrame, previous: Snapshot, trigger_id: int) -> None:
        hits = batch_df.filter(is_hit)
        max_tick = batch_df.agg(max_tick_expr).first()[0]
        if max_tick is None:
            return
        clock = max(max_tick, previous.notes.get("clock", max_tick))
        batch_keys = Keys.of(hits, "ip")
        partials = partial_sessions_by_period(hits, rules).unionByName(
            batch_keys.select(previous.rows)
        )
        with cached(merge_partial_sessions(partials, rules)) as updates:
            if report_fn is not None:
                is_active = clock - rules.tick("last_ts") <= rules.idle_seconds
                report_fn(
                    batch_keys.replace(previous.rows, updates).filter(is_active),
                    clock,
                    trigger_id,
                )
            expiry_cutoff = rules.expired_at(clock)
            state.update(
                previous, batch_keys, updates, trigger_id, expiry_cutoff, clock=clock
            )

    trigger = source.trigger(rules.tick_seconds)
    return output.start_merge(
        access_log.hits(source.with_heartbeats()), trigger, state, merge_batch
    )


def start_live_addresses(
    source: Feed, output: Output, *, rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> StreamingQuery:
    """Maintain the table of active IPs, upserting changed sessions and deleting expired ones."""
    return _start_live_table(source, output, rules)


def read_active_sessions(
    output: Output, rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Return the current session of each active IP."""
    sessions = output.keyed_state(PARTIAL_SESSION_SCHEMA, "ip").latest().rows
    return sessions.select(
        "ip",
        F.col("first_ts").alias("session_start"),
        from_seconds(rules.tick("last_ts")).alias("last_tick"),
        "visits",
        clickstream(),
    )


def start_traffic_monitor(
    source: Feed,
    output: Output,
    *,
    rules: SessionConfig = DEFAULT_SESSION_CONFIG,
    top: int = 20,
) -> StreamingQuery:
    """Report the top active IPs by visit count, with their clickstreams, after each trigger."""

    def write_report(active_sessions: DataFrame, clock: int, trigger_id: int) -> None:
        top_ips = top_n_overall(
            active_sessions, [F.desc("visits"), F.asc_nulls_last("ip")], top
        ).select(
            from_seconds(F.lit(clock)).alias("report_ts"),
            "rank",
            "ip",
            "visits",
            clickstream(),
        )
        output.report(
            top_ips, trigger_id, "busiest addresses", ["rank"], "report_ts", top
        )

    return _start_live_table(source, output, rules, write_report)


def start_address_sql(
    source: Feed,
    output: Output,
    *,
    query: str = URL_PRESENCE_QUERY,
    rules: SessionConfig = DEFAULT_SESSION_CONFIG,
    shown_rows: int = 20,
) -> StreamingQuery:
    """Run a Spark SQL query over all active IPs after each trigger.

    The query reads the temp view ``IPStatus``, with columns ``ip``, ``visits`` and ``clickstream``
    (an array of URLs). Results are stored with ``report_ts``, and the first ``shown_rows`` are
    printed in query order.
    """

    def write_report(active_sessions: DataFrame, clock: int, trigger_id: int) -> None:
        snapshot = active_sessions.select(
            "ip", "visits", F.col("clicks.url").alias("clickstream")
        )
        snapshot.createOrReplaceTempView("IPStatus")
        with cached(snapshot.sparkSession.sql(query)) as result:
            report_df = result.select(
                from_seconds(F.lit(clock)).alias("report_ts"), "*"
            )
            output.append(report_df, trigger_id)
            preview_rows = [row.asDict() for row in result.take(shown_rows)]
        output.preview.show_rows(
            preview_rows, "query", EPOCH + timedelta(seconds=clock)
        )

    return _start_live_table(source, output, rules, write_report)


def read_latest_report(
    output: Output, schema: str = MONITOR_REPORT_SCHEMA
) -> DataFrame:
    """Return the monitor or SQL report for the last completed trigger."""
    return output.read_trigger(
        schema, output.keyed_state(PARTIAL_SESSION_SCHEMA, "ip").latest().version
    )


def ip_state_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored log and count the still-active clickstreams that contain or start at each URL."""
    output = replay_tables(spark, data_dir, start_address_sql, ACCESS_LINES)
    return read_latest_report(output, URL_PRESENCE_SCHEMA)


def traffic_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored log and return the top 20 still-active IPs by visit count."""
    return read_latest_report(
        replay_tables(spark, data_dir, start_traffic_monitor, ACCESS_LINES)
    )


def ip_state_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored log and return the final table of active IPs."""
    return read_active_sessions(
        replay_tables(spark, data_dir, start_live_addresses, ACCESS_LINES)
    )
