"""Load raw feeds into typed tables.

Tables are partitioned by arrival hour. Rows that fail parsing are quarantined with ``is_valid``
set to false, and only they retain their raw text. A batch load upserts valid and invalid rows by
key into the affected hourly partitions in one write, so a row is never both valid and quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import epoch_micros, from_micros, format_hour
from logweir.sources import access_log, activity, page_views
from logweir.sources.tables import (
    ACCESS_LINES,
    ACTIVITY_MESSAGES,
    ARRIVAL_HOUR,
    LINES_SCHEMA,
    MESSAGE_ID,
    PAGE_VIEW_MESSAGES,
    deduplicate_messages,
)
from logweir.storage import files
from logweir.storage.hourly import HourlyTable
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.tables import cluster_by_partition, read_table, replace_partitions
from logweir.streaming.feeds import Feed
from logweir.streaming.output import RESULTS_TABLE, Output, cached
from logweir.streaming.replay import replay_tables

ACCESS_LOG_SCHEMA = (
    "seq bigint, ts timestamp_ntz, is_valid boolean, ip string, client string, uid string, "
    "log_ts timestamp_ntz, request string, url string, status int, bytes bigint, "
    "referer string, agent string"
)
_MESSAGE_METADATA_SCHEMA = "partition_no bigint, msg_offset bigint, ts timestamp_ntz"
PAGE_VIEWS_SCHEMA = f"{_MESSAGE_METADATA_SCHEMA}, device string, page string"
EVENTS_SCHEMA = ", ".join(
    [_MESSAGE_METADATA_SCHEMA, *(f"{name} string" for name in activity.FIELDS)]
)
REJECTED_MESSAGES_SCHEMA = (
    f"{_MESSAGE_METADATA_SCHEMA}, reason string, msg_value string"
)

_VALID_PARTITION = "is_valid=true"
_INVALID_PARTITION = "is_valid=false"


def _read_validity_partition(
    spark: SparkSession, path: str, schema: str, is_valid: bool
) -> DataFrame:
    df = read_table(spark, path, f"{schema}, is_valid boolean")
    return df.filter(F.col("is_valid") == is_valid).drop("is_valid")


def open_access_log_table(spark: SparkSession, path: str) -> HourlyTable:
    """Open an access-log table with its full storage schema."""
    return HourlyTable(
        spark, path, f"{ACCESS_LOG_SCHEMA}, is_repaired boolean, line string", ["seq"]
    )


def to_typed_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines for storage in an access-log table."""
    storage_cols = {
        "is_repaired": F.lit(False),
        "line": F.when(~F.col("is_valid"), F.col("line")),
    }
    return access_log.parse(lines).withColumns(storage_cols)


def write_access_log_table(lines: DataFrame, path: str) -> DataFrame:
    """Load access-log lines and return the table, including invalid lines.

    Lines are upserted by ``seq``. Loading new hourly partitions requires no shuffle.
    """
    open_access_log_table(lines.sparkSession, path).merge(to_typed_lines(lines))
    return read_table(lines.sparkSession, path, ACCESS_LOG_SCHEMA)


def read_invalid_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines that failed parsing from an access-log table."""
    return _read_validity_partition(spark, path, LINES_SCHEMA, is_valid=False)


def _deduplicate_parsed_messages(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages, retaining the raw value only for rejected ones."""
    is_valid = F.col("reason").isNull()
    storage_cols = {
        "is_valid": is_valid,
        "msg_value": F.when(~is_valid, F.col("msg_value")),
    }
    return deduplicate_messages(parsed.drop("msg_key").withColumns(storage_cols))


def write_page_view_table(messages: DataFrame, path: str) -> DataFrame:
    """Deduplicate and upsert page-view messages, and return the table's valid rows."""
    typed = cluster_by_partition(
        _deduplicate_parsed_messages(page_views.parse(messages)),
        ARRIVAL_HOUR,
        format_hour("ts"),
    )
    storage_schema = (
        f"{PAGE_VIEWS_SCHEMA}, is_valid boolean, reason string, msg_value string"
    )
    HourlyTable(messages.sparkSession, path, storage_schema, MESSAGE_ID).merge(typed)
    return _read_validity_partition(
        messages.sparkSession, path, PAGE_VIEWS_SCHEMA, is_valid=True
    )


def read_rejected_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read rejected messages and their rejection reasons from a page-view or activity table."""
    return _read_validity_partition(
        spark, path, REJECTED_MESSAGES_SCHEMA, is_valid=False
    )


def _drop_already_loaded(messages: DataFrame, path: str, trigger_id: int) -> DataFrame:
    """Drop messages already written by earlier micro-batches.

    Duplicates share the same ``ts``, so only this batch's timestamp range is scanned.
    """
    spark = messages.sparkSession
    min_micros, max_micros, hours = messages.agg(
        epoch_micros(F.min("ts")),
        epoch_micros(F.max("ts")),
        F.collect_set(ARRIVAL_HOUR),
    ).first()
    partition_paths = [
        files.join(path, validity_partition, f"{ARRIVAL_HOUR}={hour}")
        for validity_partition in (_VALID_PARTITION, _INVALID_PARTITION)
        for hour in hours
    ]
    partition_paths = [
        folder for folder in partition_paths if files.exists(spark, folder)
    ]
    if not partition_paths:
        return messages
    reader = spark.read.schema(f"{_MESSAGE_METADATA_SCHEMA}, trigger bigint").option(
        "basePath", path
    )
    in_time_range = F.col("ts").between(
        from_micros(F.lit(min_micros)), from_micros(F.lit(max_micros))
    )
    existing = reader.parquet(*partition_paths).filter(
        in_time_range & (F.col("trigger") < trigger_id)
    )
    return messages.join(existing, list(MESSAGE_ID), "left_anti")


def start_activity_table(
    source: Feed, output: Output, *, trigger_seconds: int = 10
) -> StreamingQuery:
    """Stream shop messages into a typed table with exactly-once semantics.

    Redeliveries are deduplicated against the table itself. A watermark would be cheaper, but it
    would silently drop first deliveries from a lagging partition.
    """
    path = output.folder(RESULTS_TABLE)

    def process_batch(batch: DataFrame, trigger_id: int) -> None:
        with cached(
            _deduplicate_parsed_messages(batch).withColumn(
                ARRIVAL_HOUR, format_hour("ts")
            )
        ) as messages:
            new_messages = _drop_already_loaded(messages, path, trigger_id)
            with_trigger_id = new_messages.withColumn("trigger", F.lit(trigger_id))
            replace_partitions(
                with_trigger_id, path, "is_valid", ARRIVAL_HOUR, "trigger"
            )

    messages = activity.parse(source.rows())
    return output.start_batches(
        messages, source.trigger(trigger_seconds), process_batch
    )


def read_activity_table(output: Output) -> DataFrame:
    """Read the valid events loaded so far."""
    return output.read(EVENTS_SCHEMA, files.join(RESULTS_TABLE, _VALID_PARTITION))


def access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored access log into a typed table, flagging invalid lines."""
    lines = ACCESS_LINES.read(spark, data_dir)
    return write_access_log_table(lines, create_scratch_folder(spark, "access-log"))


def page_view_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored page-view messages into a deduplicated, typed table."""
    messages = PAGE_VIEW_MESSAGES.read(spark, data_dir)
    return write_page_view_table(messages, create_scratch_folder(spark, "page-views"))


def activity_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored shop messages into a deduplicated, typed table."""
    return read_activity_table(
        replay_tables(spark, data_dir, start_activity_table, ACTIVITY_MESSAGES)
    )
