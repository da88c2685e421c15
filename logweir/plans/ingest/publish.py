"""Publish typed shop events as activity feed messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.clock import from_instant
from logweir.sources import activity
from logweir.sources.tables import ACTIVITY_RECORDS, MESSAGES_SCHEMA
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.tables import read_table


def publish_to_topic(
    records: DataFrame,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write records to a Kafka topic as unkeyed messages, with at-least-once delivery."""
    values = activity.encode(records).select(F.col("msg_value").alias("value"))
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        **(options or {}),
    }
    values.write.format("kafka").options(**kafka_options).save()


def publish_to_folder(records: DataFrame, path: str) -> DataFrame:
    """Append records to a Parquet folder that emulates the topic, and return all its messages.

    The folder uses the message table schema, so any shop job can consume it. It emulates a single
    partition with ``record_id`` as the offset, so an ID must not be published twice.
    """
    messages = activity.encode(records).select(
        F.lit(0).cast("bigint").alias("partition_no"),
        F.col("record_id").alias("msg_offset"),
        from_instant(F.current_timestamp()).alias("ts"),
        F.lit(None).cast("string").alias("msg_key"),
        "msg_value",
    )
    messages.write.mode("append").parquet(path)
    published = read_table(records.sparkSession, path, MESSAGES_SCHEMA)
    return published.select(F.col("msg_offset").alias("record_id"), "msg_value")


def activity_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored shop records to a folder and read them back as messages."""
    records = ACTIVITY_RECORDS.read(spark, data_dir)
    return publish_to_folder(records, create_scratch_folder(spark, "activity-topic"))
