"""Collect invalid rows from the structured feeds in one quarantine table for repair and replay."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweir.sources import access_log, activity, page_views
from logweir.sources.tables import (
    ACCESS_LINES,
    ACTIVITY_MESSAGES,
    MESSAGE_ID,
    PAGE_VIEW_MESSAGES,
    union_feeds,
    deduplicate_messages,
)
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.tables import SnapshotTable

QUARANTINE_SCHEMA = "feed string, partition_no bigint, row_no bigint, ts timestamp_ntz, reason string, raw string"


class ReconciliationError(RuntimeError):
    """Raised when accepted and rejected row counts do not add up to the input count."""


def _validate_lines(lines: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("line").isNull(), "null_value")
        .when(~F.col("is_valid"), "bad_line")
        .when(~F.col("has_url"), "bad_request")
    )
    return access_log.parse(lines).select(
        F.lit(None).cast("bigint").alias("partition_no"),
        F.col("seq").alias("row_no"),
        "ts",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("raw"),
    )


def _validate_messages(parsed: DataFrame) -> DataFrame:
    raw = F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    validated = deduplicate_messages(
        parsed.select(*MESSAGE_ID, "ts", "reason", raw.alias("raw"))
    )
    return validated.withColumnRenamed("msg_offset", "row_no")


def write_quarantine(
    access_lines: DataFrame,
    page_view_messages: DataFrame,
    activity_messages: DataFrame,
    path: str,
) -> DataFrame:
    """Write each invalid line or message once with its ``reason``, and return the stored table.

    Raises ``ReconciliationError`` if a feed's accepted and quarantined row counts do not add up
    to an independent count of its input.
    """
    validated_feeds = {
        ACCESS_LINES.name: _validate_lines(access_lines),
        PAGE_VIEW_MESSAGES.name: _validate_messages(
            page_views.parse(page_view_messages)
        ),
        ACTIVITY_MESSAGES.name: _validate_messages(activity.parse(activity_messages)),
    }
    inputs = {
        ACCESS_LINES.name: access_lines.select(),
        PAGE_VIEW_MESSAGES.name: page_view_messages.select(*MESSAGE_ID)
        .distinct()
        .select(),
        ACTIVITY_MESSAGES.name: activity_messages.select(*MESSAGE_ID)
        .distinct()
        .select(),
    }
    is_accepted = F.col("reason").isNull()
    count_exprs = [F.count_if(F.col("feed") == feed).alias(feed) for feed in inputs]
    accepted_count_exprs = [
        F.count_if(is_accepted & (F.col("feed") == feed)).alias(feed) for feed in inputs
    ]

    accepted_counts = Observation()
    rejected = (
        union_feeds(validated_feeds)
        .observe(accepted_counts, *accepted_count_exprs)
        .filter(~is_accepted)
    )
    quarantine = (
        SnapshotTable(access_lines.sparkSession, path, QUARANTINE_SCHEMA)
        .replace(rejected)
        .rows
    )

    quarantined_counts = quarantine.agg(*count_exprs).first()
    input_counts = union_feeds(inputs).agg(*count_exprs).first()
    for feed in inputs:
        if accepted_counts.get[feed] + quarantined_counts[feed] != input_counts[feed]:
            raise ReconciliationError(
                f"{feed}: {input_counts[feed]} received, but {accepted_counts.get[feed]} accepted "
                f"and {quarantined_counts[feed]} quarantined"
            )
    return quarantine


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid rows from the stored access log and both topics, with rejection reasons."""
    return write_quarantine(
        ACCESS_LINES.read(spark, data_dir),
        PAGE_VIEW_MESSAGES.read(spark, data_dir),
        ACTIVITY_MESSAGES.read(spark, data_dir),
        create_scratch_folder(spark, "quarantine"),
    )
