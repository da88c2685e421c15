"""A change log of per-IP state, including expiries, for downstream consumers.

Each tick is emitted once, after the feed's watermark has passed it. The state table holds each
active session as of the last emitted tick, plus partial sessions for the ticks that are still open.
Each micro-batch processes only the IPs that have new hits, an open tick or an expiry.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import interval_literal, from_seconds, interval_start
from logweir.plans.addresses.sessions import (
    DEFAULT_SESSION_CONFIG,
    PARTIAL_SESSION_SCHEMA,
    SessionConfig,
    clickstream,
    running_sessions,
    partial_sessions_by_tick,
)
from logweir.sources import access_log
from logweir.sources.tables import ACCESS_LINES
from logweir.storage.keyed import Keys
from logweir.storage.tables import Snapshot
from logweir.streaming.feeds import Feed, RunMode
from logweir.streaming.output import Output, cached
from logweir.streaming.replay import replay_tables

IP_CHANGES_SCHEMA = (
    "tick timestamp_ntz, ip string, expired boolean, visits bigint, clickstream string"
)

# Sentinel tick before the year 1, used when the log has no ticks yet.
_SENTINEL_TIME = -(10**11)

# Pre-aggregate hits before the shuffle if a task would exceed this multiple of the mean row count.
_MAX_TASK_LOAD = 2

# Maximum size of an IP key: fifteen characters plus row overhead.
_ADDRESS_BYTES = 47


def _compute_task_loads(
    df: DataFrame, rules: SessionConfig, num_partitions: int
) -> DataFrame:
    """Return each task's row count ``n`` and latest ``ts`` if hash-partitioned by tick and IP."""
    partition_id = F.pmod(F.hash(rules.tick(), "ip"), F.lit(num_partitions))
    return df.groupBy("heartbeat", partition_id).agg(
        F.max("ts").alias("ts"), F.count("*").alias("n")
    )


def _changes(states: DataFrame, after: int, up_to: int) -> DataFrame:
    """Return the updates and expiries from ``running_sessions`` with ticks in ``(after, up_to]``."""
    update = F.struct("tick", F.lit(False).alias("expired"))
    expiry = F.struct(F.col("expiry").alias("tick"), F.lit(True).alias("expired"))
    changes = states.select(F.inline(F.array(update, expiry)), "ip", "visits", "clicks")
    return changes.filter((F.col("tick") > after) & (F.col("tick") <= up_to)).select(
        from_seconds("tick").alias("tick"), "ip", "expired", "visits", clickstream()
    )


def start_address_changes(
    source: Feed, output: Output, *, rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> StreamingQuery:
    """Emit each IP's session state after every tick with hits, and again when it expires.

    A late line whose tick was already emitted counts towards the next open tick. Sessions that are
    active when the feed is drained stay open.
    """
    state = output.keyed_state(PARTIAL_SESSION_SCHEMA, "ip")
    max_hit_tick = F.max(F.when(~F.col("heartbeat"), rules.tick()))
    max_event_time = F.max(
        F.when(~F.col("heartbeat") | F.lit(source.follows_real_time), F.col("ts"))
    )
    watermark_tick = interval_start(
        max_event_time - interval_literal(source.lateness_seconds), rules.tick_seconds
    )
    tick_aggs = [
        F.coalesce(tick, F.lit(_SENTINEL_TIME))
        for tick in (max_hit_tick, watermark_tick)
    ]

    def merge_batch(batch: DataFrame, previous: Snapshot, batch_id: int) -> None:
        emitted_tick = previous.notes.get("logged_tick", _SENTINEL_TIME)
        batch = batch.withColumn(
            "ts", F.greatest("ts", from_seconds(F.lit(emitted_tick)))
        )
        num_partitions = int(
            batch.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        is_balanced = F.max("n") <= _MAX_TASK_LOAD * F.sum("n") / num_partitions
        task_loads = _compute_task_loads(batch, rules, num_partitions)
        batch_max_tick, watermark, row_count, one_pass = task_loads.agg(
            *tick_aggs, F.sum("n"), is_balanced
        ).first()
        max_seen_tick = max(
            batch_max_tick, previous.notes.get("newest_tick", _SENTINEL_TIME)
        )
        closed_tick = max(
            emitted_tick,
            max_seen_tick if source.until is RunMode.DRAINED else watermark,
        )
        if batch_max_tick == _SENTINEL_TIME and closed_tick == emitted_tick:
            return

        hits = batch.filter(~F.col("heartbeat"))
        last_tick = rules.tick("last_ts")
        needs_update = (last_tick > emitted_tick) | (
            last_tick + rules.expiry_seconds <= closed_tick
        )
        affected_ips = hits.select("ip").union(
            previous.rows.filter(needs_update).select("ip")
        )
        new_partials = partial_sessions_by_tick(hits, rules, one_pass=one_pass)
        with cached(affected_ips.distinct()) as distinct_ips:
            affected_keys = Keys.of(distinct_ips, "ip")
            # Scale the size estimate by row count so a large batch shuffles its IPs, not broadcasts.
            affected_keys = replace(
                affected_keys, size=affected_keys.size + row_count * _ADDRESS_BYTES
            )
            partials = new_partials.unionByName(affected_keys.select(previous.rows))
            with cached(running_sessions(partials, rules, up_to=closed_tick)) as states:
                output.append(_changes(states, emitted_tick, closed_tick), batch_id)
                unexpired = states.filter(F.col("expiry") > closed_tick).select(
                    partials.columns
                )
                metadata = {"logged_tick": closed_tick, "newest_tick": max_seen_tick}
                state.update(
                    previous,
                    affected_keys,
                    unexpired,
                    batch_id,
                    rules.expired_at(closed_tick),
                    **metadata
                )

    hits = access_log.hits(source.with_heartbeats())
    return output.start_merge(
        hits, source.trigger(rules.tick_seconds), state, merge_batch
    )


def ip_state_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole stored log and return the change log of per-IP state."""
    return replay_tables(spark, data_dir, start_address_changes, ACCESS_LINES).read(
        IP_CHANGES_SCHEMA
    )
