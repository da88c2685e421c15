"""Sessionization of shop events: a session (visit) ends after more than thirty idle minutes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import MICROS_PER_SECOND, epoch_micros, interval_start
from logweir.functions.measures import named
from logweir.operators.sequences import BUCKET_SECONDS, with_sessions
from logweir.sources.activity import COUNTERS, action_counts, get_unique_events
from logweir.sources.tables import ACTIVITY_MESSAGES, MESSAGE_ORDER
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output
from logweir.streaming.replay import replay_tables

IDLE_SECONDS = 1_800
VISIT_KEY = ("visitor", "session_start")
VISIT_SUMMARIES_SCHEMA = (
    "visitor string, session_start timestamp_ntz, session_end timestamp_ntz, referrer string, "
    "landing_page string, sales bigint, add_to_carts bigint, page_views bigint, events bigint"
)


def sessionize_events(
    events: DataFrame,
    idle_seconds: int,
    counters: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign stored events to visitor sessions; see ``with_sessions``."""
    time_bucket = interval_start("ts", min(BUCKET_SECONDS, idle_seconds))
    event_micros = epoch_micros("ts")
    max_gap = idle_seconds * MICROS_PER_SECOND
    return with_sessions(
        events,
        "visitor",
        MESSAGE_ORDER,
        event_micros,
        max_gap,
        counters,
        latest,
        time_bucket,
    )


def start_visit_summaries(
    source: Feed,
    output: Output,
    *,
    idle_seconds: int = IDLE_SECONDS,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Write each session's referrer, landing page and action counts once the session times out."""
    events = get_unique_events(source.timed(), "visitor", "action", "referrer", "page")
    session_window = F.session_window("event_time", f"{idle_seconds} seconds")
    sessions = events.groupBy("visitor", session_window).agg(
        F.min(F.struct(*MESSAGE_ORDER, "referrer", "page")).alias("first_event"),
        F.max("ts").alias("session_end"),
        *named(action_counts()),
    )
    summaries = sessions.select(
        "visitor",
        F.col("first_event.ts").alias("session_start"),
        "session_end",
        "first_event.referrer",
        F.col("first_event.page").alias("landing_page"),
        *COUNTERS,
    )
    output = output.keeping_late(source.deadlines(pane_seconds=None))
    return output.start_table(summaries, source.trigger(trigger_seconds))


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary per session in the stored topic, after deduplicating messages."""
    return replay_tables(
        spark, data_dir, start_visit_summaries, ACTIVITY_MESSAGES
    ).read(VISIT_SUMMARIES_SCHEMA)
