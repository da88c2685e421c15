"""Parse tab-separated page-view messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import pushdown_barrier, split_fields
from logweir.sources.tables import deduplicate_messages

# Zero-based positions of the two fields that are used.
_DEVICE_FIELD = 1
_PAGE_FIELD = 3


def parse(messages: DataFrame) -> DataFrame:
    """Parse ``device`` and ``page`` from each message, with a rejection ``reason`` if invalid."""
    fields = F.col("_fields")
    reason = F.when(F.col("msg_value").isNull(), "null_value").when(
        F.size(fields) <= _PAGE_FIELD, "too_few_fields"
    )
    parsed_columns = {
        "device": F.get(fields, _DEVICE_FIELD),
        "page": F.get(fields, _PAGE_FIELD),
        "reason": reason,
    }
    with_fields = messages.withColumn(
        "_fields", pushdown_barrier(split_fields(F.col("msg_value"), "\t"))
    )
    return with_fields.withColumns(parsed_columns).drop("_fields")


def views(messages: DataFrame) -> DataFrame:
    """Return valid messages as typed rows, without deduplicating redeliveries."""
    if "msg_value" not in messages.columns:
        return messages
    return (
        parse(messages)
        .filter(F.col("reason").isNull())
        .drop("msg_key", "msg_value", "reason")
    )


def get_unique_views(messages: DataFrame) -> DataFrame:
    """Return valid messages as typed rows, deduplicating redeliveries."""
    return deduplicate_messages(views(messages))
