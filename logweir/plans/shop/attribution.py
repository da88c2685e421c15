"""First-touch and last-touch attribution of sales to referrers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.clock import interval_literal
from logweir.operators.sequences import with_running_sum
from logweir.sources.activity import PAGE_VIEW, SALE, is_action, get_unique_events
from logweir.sources.tables import ACTIVITY_MESSAGES, MESSAGE_ID
from logweir.storage.scratch import materialize


def attribute_sales(messages: DataFrame, lookback_seconds: int = 1_800) -> DataFrame:
    """Return each sale's touch count and first and last referrer within the lookback window.

    A *touch* is a page view with a referrer. To avoid a range join between sales and touches, a
    running count of each visitor's touches is evaluated at both window boundaries. This gives the
    touch count and the sequence numbers used as join keys for the first and last referrer.
    """
    is_touch = is_action(PAGE_VIEW) & (F.col("referrer") != "")
    events = get_unique_events(messages, "visitor", "action", "referrer", "product")
    events = events.filter(is_touch | is_action(SALE)).withColumn("is_touch", is_touch)

    lookback_bounds = F.array(
        F.col("ts") - interval_literal(lookback_seconds), F.col("ts")
    )
    timestamps = F.when(is_touch, F.array("ts")).otherwise(lookback_bounds)
    timeline = events.withColumn("ts", F.explode(timestamps))
    # Boundaries sort before touches with the same timestamp, making the window half-open.
    order_cols = ["ts", "is_touch", *MESSAGE_ID]
    running_counts = with_running_sum(
        timeline.drop("action"),
        ["visitor"],
        order_cols,
        F.col("is_touch").cast("int"),
        "number",
    )
    running_counts = materialize(running_counts, "touches")

    sales = (
        running_counts.filter(~F.col("is_touch"))
        .groupBy(*MESSAGE_ID, "visitor", "product")
        .agg(
            F.max("ts").alias("sale_ts"),
            (F.min("number") + 1).alias("first"),
            F.max("number").alias("last"),
        )
        .withColumn("touches", F.col("last") - F.col("first") + 1)
    )
    for position in ("first", "last"):
        touches = running_counts.filter("is_touch").select(
            "visitor",
            F.col("number").alias(position),
            F.col("referrer").alias(f"{position}_referrer"),
        )
        sales = sales.join(touches, ["visitor", position], "left")

    def null_if_no_touches(name: str) -> Column:
        return F.when(F.col("touches") > 0, F.col(name)).alias(name)

    return sales.select(
        *MESSAGE_ID,
        "sale_ts",
        "visitor",
        "product",
        "touches",
        null_if_no_touches("first_referrer"),
        null_if_no_touches("last_referrer"),
    )


def sale_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each stored sale to the first and last referrer in a 30-minute lookback window."""
    return attribute_sales(ACTIVITY_MESSAGES.read(spark, data_dir))
