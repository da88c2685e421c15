"""Per-page traffic and conversion metrics from the page-view and activity topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import SECONDS_PER_MINUTE
from logweir.functions.measures import sums
from logweir.sources import activity, page_views
from logweir.sources.activity import ADD_TO_CART, SALE, is_action
from logweir.sources.tables import (
    ACTIVITY_MESSAGES,
    MESSAGE_ID,
    PAGE_VIEW_MESSAGES,
    deduplicate_messages,
)
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import tumbling, with_window_end

PAGE_CONVERSION_SCHEMA = (
    "window_end timestamp_ntz, page string, views bigint, unique_devices bigint, "
    "add_to_carts bigint, sales bigint, cart_rate double"
)


def start_page_conversion(
    view_source: Feed,
    activity_source: Feed,
    output: Output,
    *,
    window_seconds: int = SECONDS_PER_MINUTE,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Report views, unique devices, cart adds and sales per page and window.

    The topics are unioned, so pages present in only one of them need no outer join. A window closes
    once both topics' watermarks have passed its end. Only page views have a device.
    """
    common_cols = ["event_time", *MESSAGE_ID, "page"]
    views = page_views.views(view_source.timed(name="page_views")).select(
        *common_cols, "device"
    )
    cart_and_sale_events = (
        activity.events(activity_source.timed(name="activity"))
        .filter(is_action(ADD_TO_CART, SALE))
        .select(*common_cols, "action")
    )
    conversion_metrics = (
        deduplicate_messages(
            views.unionByName(cart_and_sale_events, allowMissingColumns=True)
        )
        .groupBy(tumbling(window_seconds), "page", "device")
        .agg(
            F.count("device").alias("views"),
            F.count_if(is_action(ADD_TO_CART)).alias("add_to_carts"),
            F.count_if(is_action(SALE)).alias("sales"),
        )
        .groupBy("window", "page")
        .agg(
            *sums(["views"]),
            F.count("device").alias("unique_devices"),
            *sums(["add_to_carts", "sales"]),
        )
        .withColumn("cart_rate", F.try_divide("add_to_carts", "views"))
    )
    output = output.keeping_late(
        view_source.deadlines(None), activity_source.deadlines(None)
    )
    return output.start_table(
        with_window_end(conversion_metrics), view_source.trigger(trigger_seconds)
    )


def page_conversion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, cart adds and sales per page and minute from the two stored topics."""
    output = replay_tables(
        spark, data_dir, start_page_conversion, PAGE_VIEW_MESSAGES, ACTIVITY_MESSAGES
    )
    return output.read(PAGE_CONVERSION_SCHEMA)
