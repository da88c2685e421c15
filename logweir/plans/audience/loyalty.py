"""Returning devices and cohort retention. Both count distinct devices, so redeliveries have no effect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import SECONDS_PER_MINUTE, from_seconds, interval_start
from logweir.functions.measures import coalesce_zero
from logweir.operators.sequences import with_running_sum
from logweir.sources.page_views import views
from logweir.sources.tables import PAGE_VIEW_MESSAGES
from logweir.storage.scratch import materialize
from logweir.storage.tables import Snapshot
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output, cached
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import tumbling_counts

DEVICE_COUNTS_SCHEMA = "window_end timestamp_ntz, new_devices bigint, returning_devices bigint, total_devices bigint"


def _count_devices(device_windows: DataFrame, previous_total: int) -> DataFrame:
    counts = device_windows.groupBy("window_end").agg(
        F.count_if("is_new").alias("new_devices"),
        F.count_if(~F.col("is_new")).alias("returning_devices"),
    )
    day = F.col("window_end").cast("date")
    running_totals = with_running_sum(
        counts, [], ["window_end"], F.col("new_devices"), "so_far", day
    )
    return running_totals.withColumn(
        "total_devices", F.col("so_far") + previous_total
    ).drop("so_far")


def start_new_and_returning(
    source: Feed,
    output: Output,
    *,
    window_seconds: int = SECONDS_PER_MINUTE,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Count new, returning and cumulative unique devices per window.

    Streaming deduplication keeps every device in Spark's state store and emits one first-seen marker
    for each, so a trigger never scans all devices. A marker stays pending in the state table until
    the device's first window closes.
    """
    state = output.state("device string")
    is_marker = F.col("window_end").isNull()
    window_spec = Window.partitionBy("device").orderBy(F.asc_nulls_first("window_end"))
    flags = {
        "is_new": F.lag(is_marker, default=False).over(window_spec),
        "is_waiting": is_marker & F.lead("window_end").over(window_spec).isNull(),
    }

    def merge_batch(batch_df: DataFrame, previous: Snapshot, trigger_id: int) -> None:
        previous_total = previous.notes.get("devices", 0)
        with cached(
            batch_df.unionByName(previous.rows, True).withColumns(flags)
        ) as flagged_df:
            counts = _count_devices(flagged_df.filter(~is_marker), previous_total)
            total = (
                output.append(counts, trigger_id).agg(F.max("total_devices")).first()[0]
            )
            pending_devices = flagged_df.filter("is_waiting").select("device")
            state.commit(pending_devices, trigger_id, devices=total or previous_total)

    view_stream = views(source.timed())
    device_windows = tumbling_counts(
        view_stream, ["device"], {"views": F.count("*")}, window_seconds
    )
    first_seen_markers = view_stream.select("device").dropDuplicates()
    combined_df = device_windows.drop("views").unionByName(
        first_seen_markers, allowMissingColumns=True
    )
    late_aware_output = output.keeping_late(source.deadlines(window_seconds))
    return late_aware_output.start_merge(
        combined_df, source.trigger(trigger_seconds), state, merge_batch
    )


def cohort_retention(messages: DataFrame, period_seconds: int = 1_800) -> DataFrame:
    """Group devices into cohorts by the period of their first view and compute retention per period."""
    period = interval_start("ts", period_seconds).alias("period")
    device_periods = views(messages).select("device", period).distinct()
    cohort = F.min("period").over(Window.partitionBy("device"))
    active_counts = (
        device_periods.withColumn("cohort", cohort).groupBy("cohort", "period").count()
    )
    active_counts = materialize(active_counts, "cohorts")

    cohorts = active_counts.filter(F.col("period") == F.col("cohort")).select(
        "cohort",
        F.col("count").alias("cohort_devices"),
        active_counts.agg(F.max("period")).scalar().alias("last_period"),
    )
    cohort_periods = F.sequence("cohort", "last_period", F.lit(period_seconds))
    cohort_spine = cohorts.select(
        "*", F.posexplode(cohort_periods).alias("periods_later", "period")
    )
    return cohort_spine.join(active_counts, ["cohort", "period"], "left").select(
        from_seconds("cohort").alias("cohort_start"),
        "periods_later",
        "cohort_devices",
        coalesce_zero("count").alias("active_devices"),
        (coalesce_zero("count") / F.col("cohort_devices")).alias("retention"),
    )


def new_returning_devices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored page views and count new, returning and cumulative devices per minute."""
    output = replay_tables(spark, data_dir, start_new_and_returning, PAGE_VIEW_MESSAGES)
    return output.read(DEVICE_COUNTS_SCHEMA)


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention of each 30-minute device cohort in every subsequent 30-minute period."""
    return cohort_retention(PAGE_VIEW_MESSAGES.read(spark, data_dir))
