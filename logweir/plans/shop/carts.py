"""Detect abandoned carts: cart adds with no sale for the same visitor and product before a timeout.

A stream-stream join would pair every cart add of a shared account with every one of its sales.
Instead, the last 30 minutes of cart adds and sales are buffered in the state table, and each
expired cart add is checked against a single aggregate of the sales around its timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import (
    MICROS_PER_SECOND,
    interval_literal,
    epoch_micros,
    from_micros,
    interval_start,
)
from logweir.operators.skew import with_group_totals
from logweir.sources import activity
from logweir.sources.activity import ADD_TO_CART, SALE, has_product, is_action
from logweir.sources.tables import ACTIVITY_MESSAGES, MESSAGE_ID, deduplicate_messages
from logweir.storage.keyed import Keys
from logweir.storage.tables import Snapshot
from logweir.streaming.feeds import Feed
from logweir.streaming.output import LATE_TABLE, Output, cached
from logweir.streaming.replay import replay_tables

_CART_BASE_SCHEMA = (
    "partition_no bigint, msg_offset bigint, visitor string, product string"
)
ABANDONED_CARTS_SCHEMA = f"{_CART_BASE_SCHEMA}, cart_ts timestamp_ntz"
RECENT_EVENTS_SCHEMA = f"{_CART_BASE_SCHEMA}, action string, ts timestamp_ntz"


def find_unconverted_cart_adds(events: DataFrame, patience_seconds: int) -> DataFrame:
    """Return cart adds with no matching sale in ``[ts, ts + patience_seconds]``.

    Events are bucketed into periods of that length. Conversion depends only on the last sale in
    the cart add's period and the first in the next, so each sale is also copied to the preceding
    period.
    """
    period_start = interval_start("ts", patience_seconds)
    periods = F.when(
        is_action(SALE), F.array(period_start, period_start - patience_seconds)
    ).otherwise(F.array(period_start))
    bucketed = events.select(
        "*", F.posexplode(periods).alias("periods_ahead", "period")
    )
    sale_aggs = {
        "last_sale": (
            F.max,
            F.when(is_action(SALE) & (F.col("periods_ahead") == 0), F.col("ts")),
        ),
        "next_sale": (F.min, F.when(F.col("periods_ahead") == 1, F.col("ts"))),
    }
    with_sale_times = with_group_totals(
        bucketed, ["visitor", "product", "period"], sale_aggs, MESSAGE_ID
    )
    deadline = F.col("ts") + interval_literal(patience_seconds)
    is_converted = (F.col("last_sale") >= F.col("ts")) | (
        F.col("next_sale") <= deadline
    )
    return with_sale_times.filter(
        is_action(ADD_TO_CART) & ~is_converted.eqNullSafe(True)
    ).select(events.columns)


def start_abandoned_carts(
    source: Feed,
    output: Output,
    *,
    patience_seconds: int = 1_800,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Write each abandoned cart add once, after the feed's watermark passes its deadline.

    Cart adds and sales that arrive after their own deadline, mostly redeliveries, are written to
    the late-data table.
    """
    state = output.keyed_state(RECENT_EVENTS_SCHEMA, *MESSAGE_ID)
    retention_micros = (patience_seconds + source.lateness_seconds) * MICROS_PER_SECOND

    def merge_batch(events: DataFrame, previous: Snapshot, trigger_id: int) -> None:
        cart_and_sale_events = events.filter(
            has_product() & is_action(ADD_TO_CART, SALE)
        )
        cutoff_micros = (
            events.agg(epoch_micros(F.max("ts"))).first()[0] - retention_micros
        )
        if "horizon" in previous.notes:
            is_late = F.col("ts") < from_micros(F.lit(previous.notes["horizon"]))
            output.append(cart_and_sale_events.filter(is_late), trigger_id, LATE_TABLE)
            cart_and_sale_events = cart_and_sale_events.filter(~is_late)
            cutoff_micros = max(cutoff_micros, previous.notes["horizon"])

        with cached(deduplicate_messages(cart_and_sale_events)) as new_events:
            new_keys = Keys.of(new_events, *MESSAGE_ID)
            recent_events = new_keys.replace(previous.rows, new_events)
            is_expired = is_action(ADD_TO_CART) & (
                F.col("ts") < from_micros(F.lit(cutoff_micros))
            )
            with cached(recent_events.filter(is_expired)) as expired_adds:
                sales = Keys.of(expired_adds, "visitor", "product").select(
                    recent_events.filter(is_action(SALE))
                )
                abandoned = find_unconverted_cart_adds(
                    expired_adds.unionByName(sales), patience_seconds
                ).drop("action")
                output.append(abandoned.withColumnRenamed("ts", "cart_ts"), trigger_id)
            state.update(
                previous,
                new_keys,
                new_events,
                trigger_id,
                {"ts": cutoff_micros},
                horizon=cutoff_micros,
            )

    stream = activity.events(source.rows()).drop("time_text", "referrer", "page")
    return output.start_merge(
        stream, source.trigger(trigger_seconds), state, merge_batch
    )


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart adds in the stored topic with no matching sale in the next 30 minutes."""
    return replay_tables(
        spark, data_dir, start_abandoned_carts, ACTIVITY_MESSAGES
    ).read(ABANDONED_CARTS_SCHEMA)
