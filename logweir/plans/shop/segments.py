"""Behavioural segmentation of visitors using k-means on log-transformed action counts."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.measures import named
from logweir.sources.activity import action_counts, get_unique_events
from logweir.sources.tables import ACTIVITY_MESSAGES
from logweir.storage.models import ModelStore
from logweir.storage.scratch import materialize, create_scratch_folder

SEGMENTS_TABLE = "segments"

_COUNT_COLUMNS = ("sales", "add_to_carts", "page_views")
_RESTARTS = 3


def _count_visitor_actions(messages: DataFrame) -> DataFrame:
    events_by_visitor = get_unique_events(messages, "visitor", "action").groupBy(
        "visitor"
    )
    return events_by_visitor.agg(*named(action_counts())).select(
        "visitor", *_COUNT_COLUMNS
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid closest to a row's log-transformed counts."""

    def squared_distance(centroid: list[float]) -> Column:
        return reduce(
            add,
            [
                (F.log1p(name) - coordinate) ** 2
                for name, coordinate in zip(_COUNT_COLUMNS, centroid)
            ],
        )

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_centroids(points: DataFrame, segments: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, sorted from least to most active."""
    features = F.array(*[F.log1p(name) for name in _COUNT_COLUMNS])
    first_points = [row[0] for row in points.select(features).take(segments + 1)]
    if len(first_points) <= segments:
        return sorted(first_points, key=sum)
    weighted_points = points.select(
        array_to_vector(features).alias("features"), "visitors"
    )
    k_means = KMeans(
        k=segments, weightCol="visitors", initMode="random", maxIter=100, tol=1e-3
    )
    models = [k_means.setSeed(seed).fit(weighted_points) for seed in range(_RESTARTS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )


def train_visitor_segments(
    messages: DataFrame, path: str, *, segments: int = 4
) -> DataFrame:
    """Segment the visitors and save each segment's centroid and size.

    Visitors with identical counts are clustered as one weighted point, so the k-means input grows
    very slowly with the number of visitors.
    """
    visitor_counts = materialize(_count_visitor_actions(messages), "visitor-counts")
    points = materialize(
        visitor_counts.groupBy(*_COUNT_COLUMNS).agg(F.count("*").alias("visitors")),
        "points",
    )
    centroids = _fit_centroids(points, segments)

    points_by_segment = points.groupBy(_nearest_centroid(centroids).alias("segment"))
    centroid = F.get(F.lit(centroids).cast("array<array<double>>"), "segment")
    segment_summaries = points_by_segment.agg(
        F.sum("visitors").alias("visitors")
    ).withColumn("centre", centroid)
    ModelStore(messages.sparkSession, path).write_table(
        SEGMENTS_TABLE, segment_summaries
    )
    return visitor_counts.withColumn("segment", _nearest_centroid(centroids))


def assign_visitor_segments(messages: DataFrame, path: str) -> DataFrame:
    """Assign each visitor in new messages to the nearest saved segment."""
    saved_segments = sorted(
        ModelStore(messages.sparkSession, path).read_table(SEGMENTS_TABLE).collect()
    )
    segment_ids = F.lit([row.segment for row in saved_segments]).cast("array<int>")
    segment = F.get(
        segment_ids, _nearest_centroid([row.centre for row in saved_segments])
    )
    return _count_visitor_actions(messages).withColumn("segment", segment)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored topic's visitors into four segments, numbered from least to most active."""
    messages = ACTIVITY_MESSAGES.read(spark, data_dir)
    return train_visitor_segments(messages, create_scratch_folder(spark, "segments"))
