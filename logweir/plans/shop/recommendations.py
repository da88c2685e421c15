"""Recommend unseen products using item-based nearest neighbours (Deshpande and Karypis, 2004).

Products are similar if the same visitors interact with them. A candidate's score is the sum of its
similarities to the products in the visitor's history that have it as a nearest neighbour. Unscored
products are ranked last, by popularity, so every visitor gets a full list.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.cooccurrence import symmetrize_pairs, count_cooccurrences
from logweir.operators.ranking import rank_overall, top_n_per_group
from logweir.operators.skew import salted_join
from logweir.operators.timeline import holdout_start
from logweir.sources.activity import events, has_product
from logweir.sources.tables import ACTIVITY_MESSAGES
from logweir.storage.models import ModelStore
from logweir.storage.scratch import materialize, create_scratch_folder

_INTERACTION_KEY = ["visitor", "product"]
# A single shared visitor is not enough evidence that two products are similar.
_MIN_COMMON_VISITORS = 2


def nearest_products(interactions: DataFrame, neighbours: int) -> DataFrame:
    """Find each product's nearest neighbours by exact cosine similarity of their visitor sets."""
    pairs = symmetrize_pairs(
        count_cooccurrences(interactions, "visitor", "product", _MIN_COMMON_VISITORS)
    )
    cosine = F.col("shared") / F.sqrt(
        F.col("size").cast("double") * F.col("other_size")
    )
    similarities = pairs.select(
        F.col("item").alias("product"), "other", cosine.alias("similarity")
    )
    top_neighbours = top_n_per_group(
        similarities, ["product"], [F.desc("similarity"), "other"], neighbours
    )
    return top_neighbours.drop("rank")


def _get_popular_unseen_products(interactions: DataFrame, top: int) -> DataFrame:
    """Return each visitor's ``top`` unseen products, ranked by visitor count.

    For a visitor who has seen n products, only the first n + ``top`` ranks need to be considered.
    """
    popularity = interactions.groupBy("product").count()
    ranking = rank_overall(popularity, [-F.col("count"), F.col("product")])
    ranking = materialize(
        ranking.select("product", F.col("rank").alias("place")), "product-chart"
    )
    ranks = F.explode(F.sequence(F.lit(1), F.col("count") + top)).alias("place")
    candidate_ranks = interactions.groupBy("visitor").count().select("visitor", ranks)
    unseen = salted_join(candidate_ranks, ranking, "place", ["visitor"]).join(
        interactions, _INTERACTION_KEY, "left_anti"
    )
    return top_n_per_group(unseen, ["visitor"], ["place"], top).select(
        "visitor", "rank", "product"
    )


def _recommend(
    interactions: DataFrame, top_neighbours: DataFrame, popular: DataFrame, top: int
) -> DataFrame:
    similarities = salted_join(
        interactions, top_neighbours, "product", ["visitor"]
    ).select("visitor", F.col("other").alias("product"), "similarity")
    # Decimal sums are independent of row order, which keeps ties deterministic.
    score = F.sum(F.col("similarity").cast("decimal(8, 7)"))
    candidates = (
        similarities.unionByName(popular, allowMissingColumns=True)
        .groupBy(*_INTERACTION_KEY)
        .agg(score.alias("score"), F.min("rank").alias("place"))
        .join(interactions, _INTERACTION_KEY, "left_anti")
    )
    order_by = [F.desc_nulls_last("score"), F.asc_nulls_last("place"), "product"]
    return top_n_per_group(candidates, ["visitor"], order_by, top).select(
        "visitor", "rank", "product"
    )


def _count_visitors(interactions: DataFrame) -> int:
    return interactions.select("visitor").distinct().count()


def train_recommendations(
    messages: DataFrame,
    path: str,
    *,
    holdout_seconds: int = 3_600,
    top: int = 10,
    neighbours: int = 20,
) -> DataFrame:
    """Build and save recommendations from pre-holdout events, then evaluate them on the holdout.

    A visitor who interacted with previously unseen products in the holdout counts as a hit if at
    least one of those products was recommended.
    """
    store = ModelStore(messages.sparkSession, path)
    time_bounds = [F.min("ts").alias("first"), F.max("ts").alias("last")]
    interactions = materialize(
        events(messages).groupBy(*_INTERACTION_KEY).agg(*time_bounds),
        "product-contacts",
    )
    is_training = F.col("first") < holdout_start(interactions, holdout_seconds, "last")
    training_set = interactions.filter(has_product() & is_training).select(
        *_INTERACTION_KEY
    )

    top_neighbours = store.write_table(
        "nearest_products", nearest_products(training_set, neighbours)
    )
    popular = materialize(
        _get_popular_unseen_products(training_set, top), "popular-products"
    )
    recommendations = store.write_table(
        "recommendations", _recommend(training_set, top_neighbours, popular, top)
    )

    holdout_set = interactions.filter(has_product() & ~is_training).join(
        training_set, "visitor", "left_semi"
    )
    num_test_visitors = _count_visitors(holdout_set)

    def compute_hit_rate(predictions: DataFrame) -> float | None:
        return (
            _count_visitors(holdout_set.join(predictions, _INTERACTION_KEY))
            / num_test_visitors
            if num_test_visitors
            else None
        )

    metrics = {
        "testable_visitors": num_test_visitors,
        "served_share": compute_hit_rate(recommendations),
        "popularity_served_share": compute_hit_rate(popular),
    }
    store.report("recommendations", metrics)
    return recommendations


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per visitor, training on all but the stored topic's last hour."""
    messages = ACTIVITY_MESSAGES.read(spark, data_dir)
    return train_recommendations(
        messages, create_scratch_folder(spark, "recommendations")
    )
