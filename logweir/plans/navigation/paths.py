"""Session entry and exit pages, URL transitions and frequent click paths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.measures import sums
from logweir.operators.skew import with_group_totals
from logweir.plans.addresses.sessions import (
    DEFAULT_SESSION_CONFIG,
    SESSION_KEY,
    SessionConfig,
    sessionize,
    merge_partial_sessions,
    partial_sessions_by_period,
)
from logweir.sources.access_log import clicks
from logweir.sources.tables import ACCESS_LINES
from logweir.storage.scratch import materialize


def count_entries_and_exits(
    lines: DataFrame, rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Count sessions, entries, exits and bounces (single-click sessions) per URL."""
    sessionized = sessionize(clicks(lines), rules, counters={"step": F.lit(True)})
    is_first = F.col("step") == 1
    is_last = F.col("ends_session")
    metric_conditions = {
        "entries": is_first,
        "exits": is_last,
        "bounces": is_first & is_last,
    }
    return (
        sessionized.groupBy("url", *SESSION_KEY)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
        .groupBy("url")
        .agg(F.count("*").alias("sessions"), *sums(metric_conditions))
        .withColumn("bounce_rate", F.try_divide("bounces", "entries"))
    )


def count_transitions(
    lines: DataFrame, rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Count transitions and sessions per URL pair, with its share of outgoing transitions."""
    sessionized = sessionize(clicks(lines), rules, latest={"from_url": F.col("url")})
    pairs = (
        sessionized.dropna(subset="from_url")
        .groupBy("from_url", F.col("url").alias("to_url"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(*SESSION_KEY).alias("sessions"),
        )
    )
    outgoing_agg = {"leaving": (F.sum, "moves")}
    pairs = with_group_totals(
        materialize(pairs, "url-pairs"), ["from_url"], outgoing_agg, ["to_url"]
    )
    return pairs.withColumn("share", F.col("moves") / F.col("leaving")).drop("leaving")


def _transition_start_positions() -> Column:
    return F.sequence(F.lit(1), F.size("urls") - 1)


def _paths_from(start: Column) -> Column:
    """Build candidate paths in ``urls`` from ``start`` up to the next URL flagged in ``stops``."""
    max_length = F.array_position(F.slice("stops", start, F.size("stops")), True)
    lengths = F.array_remove(F.sequence(F.lit(1), max_length), 1)
    return F.transform(
        lengths, lambda length: F.array_join(F.slice("urls", start, length), " ")
    )


def find_frequent_paths(
    lines: DataFrame,
    rules: SessionConfig = DEFAULT_SESSION_CONFIG,
    min_sessions: int = 3,
    min_support: float = 0.005,
) -> DataFrame:
    """Find paths of two or more consecutive URLs that meet ``min_sessions`` and ``min_support``.

    A clickstream of 20 URLs contains 190 paths, nearly all infrequent. A path can be frequent only
    if all its transitions are (the Apriori property), so candidates are built only from frequent
    transitions. There are fewer than ``clickstream_length / min_support`` such transitions,
    regardless of the log size.
    """
    sessions = merge_partial_sessions(
        partial_sessions_by_period(clicks(lines), rules), rules
    )
    clickstream_counts = materialize(
        sessions.groupBy(F.col("clicks.url").alias("urls")).count(), "clickstreams"
    )
    total_sessions = clickstream_counts.agg(F.sum("count")).first()[0] or 1

    def find_frequent_items(
        clickstreams: DataFrame, items: Column, name: str
    ) -> DataFrame:
        exploded = clickstreams.select(
            F.explode(F.array_distinct(items)).alias(name), "count"
        )
        item_counts = exploded.groupBy(name).agg(F.sum("count").alias("sessions"))
        session_count = F.col("sessions")
        return item_counts.filter(
            (session_count >= min_sessions)
            & (session_count / total_sessions >= min_support)
        )

    # Transitions are compared by hash. A collision only adds a few candidate paths to count.
    transition_hashes = F.transform(
        _transition_start_positions(),
        lambda start: F.xxhash64(F.slice("urls", start, 2)),
    )
    clickstreams = clickstream_counts.filter(F.size("urls") >= 2)
    frequent_hashes = [
        row.move
        for row in find_frequent_items(
            clickstreams, transition_hashes, "move"
        ).collect()
    ]
    stop_flags = F.array_append(
        F.transform(transition_hashes, lambda x: ~x.isin(frequent_hashes)), True
    )
    candidate_paths = F.flatten(F.transform(_transition_start_positions(), _paths_from))
    return find_frequent_items(
        clickstreams.withColumn("stops", stop_flags), candidate_paths, "path"
    ).select("path", F.size(F.split("path", " ")).alias("path_length"), "sessions")


def session_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entries, exits and bounces per URL in the stored log."""
    return count_entries_and_exits(ACCESS_LINES.read(spark, data_dir))


def url_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct URL-to-URL transitions within the stored log's sessions."""
    return count_transitions(ACCESS_LINES.read(spark, data_dir))


def frequent_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find click paths that occur in at least 0.5% of the stored log's clickstreams."""
    return find_frequent_paths(ACCESS_LINES.read(spark, data_dir))
