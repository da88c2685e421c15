"""Decode and encode comma-separated shop activity messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import MICROS_PER_SECOND, epoch_micros
from logweir.functions.text import pushdown_barrier, split_fields
from logweir.sources.tables import deduplicate_messages

# Message fields in order, and the actions that the reports recognise.
FIELDS = ("time_text", "referrer", "action", "visitor", "page", "product")
SALE = "sale"
ADD_TO_CART = "add_to_cart"
PAGE_VIEW = "page_view"

COUNTERS = ("sales", "add_to_carts", "page_views", "events")


def is_action(*actions: str) -> Column:
    """Return whether an event's action exactly matches one of ``actions``."""
    return F.col("action").isin(*actions)


def has_product() -> Column:
    """Return whether an event has a product; events on listing pages do not."""
    return F.col("product") != ""


def action_counts() -> dict[str, Column]:
    """Return the aggregations for ``COUNTERS``. Unknown actions count in ``events`` only."""
    return {
        "sales": F.count_if(is_action(SALE)),
        "add_to_carts": F.count_if(is_action(ADD_TO_CART)),
        "page_views": F.count_if(is_action(PAGE_VIEW)),
        "events": F.count("*"),
    }


def parse(messages: DataFrame) -> DataFrame:
    """Parse each message into the six ``FIELDS``, with a rejection ``reason`` if it is invalid.

    There is no quoting or trimming. The trailing newline is stripped from ``product`` after the
    fields are counted, so a lone newline counts as an empty sixth field.
    """
    fields = F.col("_fields")
    parsed_columns = {name: F.get(fields, index) for index, name in enumerate(FIELDS)}
    parsed_columns["product"] = F.regexp_replace(parsed_columns["product"], r"\n\z", "")
    parsed_columns["reason"] = (
        F.when(F.col("msg_value").isNull(), "null_value")
        .when(F.size(fields) < len(FIELDS), "too_few_fields")
        .when(F.size(fields) > len(FIELDS), "too_many_fields")
    )
    with_fields = messages.withColumn(
        "_fields", pushdown_barrier(split_fields(F.col("msg_value"), ","))
    )
    return with_fields.withColumns(parsed_columns).drop("_fields")


def events(messages: DataFrame) -> DataFrame:
    """Return valid messages as typed rows, without deduplicating redeliveries."""
    if "msg_value" not in messages.columns:
        return messages
    return (
        parse(messages)
        .filter(F.col("reason").isNull())
        .drop("msg_key", "msg_value", "reason")
    )


def get_unique_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Return deduplicated valid events, keeping only the given ``fields`` to shrink the shuffle."""
    unused_fields = [name for name in FIELDS if name not in fields]
    return deduplicate_messages(events(messages).drop(*unused_fields))


def _format_message_time(utc_ts: Column) -> Column:
    """Format a timestamp for the feed: 12-hour clock without AM/PM, and unpadded milliseconds."""
    time_parts = [(F.hour(utc_ts) + 11) % 12 + 1, F.minute(utc_ts), F.second(utc_ts)]
    millis = F.floor(F.pmod(epoch_micros(utc_ts), F.lit(MICROS_PER_SECOND)) / 1_000)
    return F.concat(
        utc_ts.cast("date").cast("string"),
        F.lit(" "),
        F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in time_parts]),
        F.lit("."),
        millis.cast("string"),
    )


def encode(records: DataFrame) -> DataFrame:
    """Encode typed records as ``record_id`` and ``msg_value``. Null fields become empty strings."""
    fields = [_format_message_time(F.col("event_ts")), *FIELDS[1:]]
    payload = F.concat_ws(",", *[F.coalesce(field, F.lit("")) for field in fields])
    return records.select(
        "record_id", F.concat(payload, F.lit("\n")).alias("msg_value")
    )
