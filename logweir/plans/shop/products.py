"""Product sales analytics: best sellers, conversion funnels and co-purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import from_seconds
from logweir.operators.cooccurrence import count_cooccurrences
from logweir.operators.ranking import top_n_per_step
from logweir.operators.skew import with_group_totals
from logweir.sources.activity import (
    ADD_TO_CART,
    PAGE_VIEW,
    SALE,
    action_counts,
    events,
    has_product,
    is_action,
)
from logweir.sources.tables import ACTIVITY_MESSAGES
from logweir.storage.scratch import materialize
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import SlidingCounts

TOP_PRODUCTS_SCHEMA = (
    "window_end timestamp_ntz, rank int, product string, "
    "sales bigint, add_to_carts bigint, page_views bigint"
)


def start_top_products(
    source: Feed,
    output: Output,
    *,
    window_seconds: int = 300,
    slide_seconds: int = 10,
    top: int = 10,
) -> StreamingQuery:
    """Stream the best-selling products per sliding window, with their cart adds and page views."""
    aggregations = {
        name: expr for name, expr in action_counts().items() if name != "events"
    }

    def write_ranking(runs: DataFrame, trigger_id: int) -> None:
        runs_with_sales = runs.filter(F.col("sales") > 0)
        top_products = top_n_per_step(
            runs_with_sales, [F.desc("sales"), "product"], top, slide_seconds
        )
        ranking = top_products.select(
            from_seconds("at").alias("window_end"), "rank", "product", *aggregations
        )
        output.report(ranking, trigger_id, "top products", ["rank"], limit=top)

    product_events = events(source.timed()).filter(has_product())
    counts = SlidingCounts(
        product_events, ["product"], aggregations, window_seconds, slide_seconds
    )
    return counts.start_incremental(source, output, write_ranking)


def compute_funnels(messages: DataFrame) -> DataFrame:
    """Count the visitors who viewed, added to cart and bought each product, in that order.

    A cart add is part of a completed funnel if and only if it falls between the first view and the
    last sale, which avoids sorting each visitor's events.
    """

    def get_action_timestamp(action: str) -> Column:
        return F.when(is_action(action), F.col("ts"))

    group_keys = ["visitor", "product"]
    funnel_bounds = {
        "first_view": (F.min, "first_view"),
        "last_sale": (F.max, "last_sale"),
    }
    steps = (
        events(messages)
        .filter(has_product())
        .groupBy(*group_keys, get_action_timestamp(ADD_TO_CART).alias("cart_add"))
        .agg(
            F.min(get_action_timestamp(PAGE_VIEW)).alias("first_view"),
            F.max(get_action_timestamp(SALE)).alias("last_sale"),
        )
    )
    steps_with_bounds = with_group_totals(
        materialize(steps, "funnel-steps"), group_keys, funnel_bounds, ["cart_add"]
    )
    viewers = steps_with_bounds.dropna(subset="first_view")
    carted = F.col("cart_add") > F.col("first_view")
    bought = carted & (F.col("cart_add") < F.col("last_sale"))
    return (
        viewers.groupBy(*group_keys)
        .agg(F.some(carted).alias("carted"), F.some(bought).alias("bought"))
        .groupBy("product")
        .agg(
            F.count("*").alias("viewed"),
            F.count_if("carted").alias("carted"),
            F.count_if("bought").alias("bought"),
        )
        .withColumn("conversion", F.col("bought") / F.col("viewed"))
    )


def find_co_purchases(messages: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Find product pairs with shared buyers; ``lift`` is the ratio of observed to expected overlap."""
    sales = events(messages).filter(has_product() & is_action(SALE))
    baskets = materialize(sales.select("visitor", "product").distinct(), "baskets")
    total_buyers = baskets.agg(F.count_distinct("visitor").cast("double")).scalar()
    lift_denominator = F.col("size_a").cast("double") * F.col("size_b")
    return count_cooccurrences(baskets, "visitor", "product", min_buyers).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("buyers_both"),
        F.col("size_a").alias("buyers_a"),
        F.col("size_b").alias("buyers_b"),
        (F.col("shared") * total_buyers / lift_denominator).alias("lift"),
    )


def top_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored topic's ten best sellers per five-minute window, sliding every ten seconds."""
    return replay_tables(spark, data_dir, start_top_products, ACTIVITY_MESSAGES).read(
        TOP_PRODUCTS_SCHEMA
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view-to-cart-to-sale funnel for each product in the stored topic."""
    return compute_funnels(ACTIVITY_MESSAGES.read(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with at least two shared buyers in the stored topic."""
    return find_co_purchases(ACTIVITY_MESSAGES.read(spark, data_dir))
