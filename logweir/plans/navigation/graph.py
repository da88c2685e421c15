"""Graph analysis of observed transitions between URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.graphs import Graph, breadth_first_depths, solve_linear_system
from logweir.operators.skew import with_group_totals
from logweir.plans.addresses.sessions import DEFAULT_SESSION_CONFIG, SessionConfig
from logweir.plans.navigation.moves import get_clicks_with_previous_url
from logweir.sources.tables import ACCESS_LINES
from logweir.storage.scratch import materialize

# A score's relative error is roughly this tolerance times the length of the walks to its URL.
_TOLERANCE = 1e-5


def _build_navigation_graph(
    lines: DataFrame, rules: SessionConfig
) -> tuple[DataFrame, DataFrame]:
    """Return URL nodes with their ``clicks``, and edges with transition counts as ``weight``."""
    click_counts = (
        get_clicks_with_previous_url(lines, rules).groupBy("from_url", "url").count()
    )
    click_counts = materialize(
        click_counts.toDF("source", "target", "weight"), "arrivals"
    )
    nodes = click_counts.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("clicks")
    )
    return nodes, click_counts.dropna(subset="source")


def compute_url_pagerank(
    lines: DataFrame,
    rules: SessionConfig = DEFAULT_SESSION_CONFIG,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank as the stationary distribution of a random walk over URL transitions.

    With probability ``damping``, the walk follows an outgoing edge, weighted by transition count.
    Otherwise, or at a dangling node, it teleports to a random URL.
    """
    nodes, edges = _build_navigation_graph(lines, rules)
    edges = with_group_totals(
        edges, ["source"], {"leaving": (F.sum, "weight")}, ["target"]
    )
    transition_probs = edges.withColumn(
        "weight", damping * F.col("weight") / F.col("leaving")
    )
    # Teleportation is uniform, so its rate only scales the result and need not be tracked.
    raw_scores = solve_linear_system(
        Graph.build(nodes, transition_probs), F.lit(1), _TOLERANCE
    )
    score = F.col("value") / raw_scores.agg(F.sum("value")).scalar()
    return raw_scores.select(F.col("node").alias("url"), score.alias("score"))


def compute_click_depths(
    lines: DataFrame, rules: SessionConfig = DEFAULT_SESSION_CONFIG, home_url: str = "/"
) -> DataFrame:
    """Compute the shortest path length from ``home_url`` to each reachable URL.

    A path may combine transitions from different sessions.
    """
    graph = Graph.build(*_build_navigation_graph(lines, rules))
    depths = breadth_first_depths(graph, F.col("node") == home_url)
    return depths.select(F.col("node").alias("url"), "depth", "clicks")


def url_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each URL in the stored log."""
    return compute_url_pagerank(ACCESS_LINES.read(spark, data_dir))


def url_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click depth from the home page for each reachable URL in the stored log."""
    return compute_click_depths(ACCESS_LINES.read(spark, data_dir))
