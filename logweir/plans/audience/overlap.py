"""Audience overlap between pages, based on shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.cooccurrence import symmetrize_pairs, count_cooccurrences
from logweir.operators.ranking import top_n_per_group
from logweir.sources.page_views import views
from logweir.sources.tables import PAGE_VIEW_MESSAGES
from logweir.storage.scratch import materialize


def find_similar_pages(
    messages: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each page's ``top_n`` most similar pages by exact Jaccard similarity of their device sets."""
    audiences = materialize(
        views(messages).select("device", "page").distinct(), "audiences"
    )
    union_size = F.col("size") + F.col("other_size") - F.col("shared")
    page_pairs = symmetrize_pairs(
        count_cooccurrences(audiences, "device", "page", min_shared)
    ).select(
        F.col("item").alias("page"),
        F.col("other").alias("other_page"),
        F.col("shared").alias("shared_devices"),
        (F.col("shared") / union_size).alias("similarity"),
    )
    top_pairs = top_n_per_group(
        page_pairs, ["page"], [F.desc("similarity"), "other_page"], top_n
    )
    return top_pairs.select(
        "page", "rank", "other_page", "shared_devices", "similarity"
    )


def page_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pages with the most similar audience for each page in the stored page views."""
    return find_similar_pages(PAGE_VIEW_MESSAGES.read(spark, data_dir))
