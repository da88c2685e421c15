"""Page dwell time, measured as the time until the same device's next page view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.clock import MICROS_PER_SECOND, epoch_micros
from logweir.functions.measures import coalesce_zero
from logweir.operators.quantiles import values_at_positions
from logweir.operators.sequences import with_next
from logweir.sources.page_views import get_unique_views
from logweir.sources.tables import MESSAGE_ORDER, PAGE_VIEW_MESSAGES
from logweir.storage.scratch import materialize


def compute_dwell_times(
    messages: DataFrame, max_dwell_seconds: int = 1_800
) -> DataFrame:
    """Compute the mean and exact median dwell time per page.

    A view is timed only if the device's next view follows within ``max_dwell_seconds``.
    """
    views_with_next = with_next(
        get_unique_views(messages), ["device"], MESSAGE_ORDER, ["ts"]
    )
    gap_micros = epoch_micros("next.ts") - epoch_micros("ts")
    dwell = F.when(
        gap_micros <= max_dwell_seconds * MICROS_PER_SECOND, gap_micros
    ).alias("dwell")
    histogram = materialize(views_with_next.groupBy("page", dwell).count(), "dwell")

    has_dwell = F.col("dwell").isNotNull()
    totals = histogram.groupBy("page").agg(
        F.sum("count").alias("views"),
        F.sum(F.when(has_dwell, F.col("count"))).alias("timed_views"),
        F.sum(F.col("dwell").cast("decimal(18, 0)") * F.col("count")).alias(
            "all_micros"
        ),
    )
    median_positions = {
        "lower": lambda size: F.floor((size + 1) / 2),
        "upper": lambda size: F.floor(size / 2) + 1,
    }
    medians = values_at_positions(
        histogram.filter(has_dwell), "page", "dwell", median_positions
    )
    return totals.join(medians, "page", "left").select(
        "page",
        "views",
        coalesce_zero("timed_views").alias("timed_views"),
        (
            F.col("all_micros").cast("double")
            / F.col("timed_views")
            / MICROS_PER_SECOND
        ).alias("mean_dwell_s"),
        ((F.col("lower") + F.col("upper")) / (2 * MICROS_PER_SECOND)).alias(
            "median_dwell_s"
        ),
    )


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median dwell time per page, in seconds, for the stored page views."""
    return compute_dwell_times(PAGE_VIEW_MESSAGES.read(spark, data_dir))
