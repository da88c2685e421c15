"""Iterative graph algorithms. Only a few metrics per iteration are collected to the driver."""

from dataclasses import dataclass
from itertools import combinations_with_replacement, count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.storage.scratch import IterationMaterializer, materialize

# Number of steps batched into one query plan before the lineage is truncated.
_SEARCH_STEPS = 6
_SOLVER_STEPS = 10
# Maximum number of consecutive batches without progress.
_SOLVER_PATIENCE = 20


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm stalls before reaching its tolerance."""


@dataclass(frozen=True)
class Graph:
    """A directed graph, materialized for iterative message passing.

    ``nodes`` are assigned a numeric ``id``. The outgoing edges of high-degree nodes are split into
    ``shards`` to avoid skew when joining on the source. Each node also has a self-loop, flagged
    ``is_own``, that carries its state forward without a second join.
    """

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def build(
        cls, nodes: DataFrame, edges: DataFrame, edges_per_shard: int = 1_000_000
    ) -> "Graph":
        """Build a graph from nodes (unique ``node``) and edges (``source``, ``target``, ``weight``).

        Both inputs are scanned twice. Self-loop weights are summed into each node's ``loop_weight``.
        """
        is_self_loop = F.col("source") == F.col("target")
        out_stats_df = edges.groupBy(F.col("source").alias("node")).agg(
            F.ceil(F.count("*") / edges_per_shard).alias("shards"),
            F.sum(F.when(is_self_loop, F.col("weight")))
            .cast("double")
            .alias("loop_weight"),
        )
        nodes = nodes.join(out_stats_df, "node", "left").fillna(
            {"shards": 1, "loop_weight": 0.0}
        )
        # Repartition and sort so that row order, and hence the ids, is stable across task retries.
        sorted_df = nodes.repartition("node").sortWithinPartitions("node")
        nodes = materialize(
            sorted_df.withColumn("id", F.monotonically_increasing_id()), "nodes"
        )

        sources_df = nodes.select(F.col("node").alias("source"), "id", "shards")
        targets_df = nodes.select(
            F.col("node").alias("target"), F.col("id").alias("to")
        )
        shard = F.pmod(F.xxhash64("to"), F.col("shards")).alias("shard")
        non_loops_df = (
            edges.filter(~is_self_loop)
            .join(sources_df, "source")
            .join(targets_df, "target")
        )
        non_loops_df = non_loops_df.select(
            "id", shard, "to", F.col("weight").cast("double"), F.lit(False)
        )
        self_loops_df = nodes.select("id", F.lit(0), "id", F.lit(0.0), F.lit(True))
        links_df = non_loops_df.union(self_loops_df).toDF(
            "id", "shard", "to", "weight", "is_own"
        )
        return cls(nodes, materialize(links_df, "links"))

    def step(
        self, state_df: DataFrame, send_condition: str, **updates: str
    ) -> DataFrame:
        """Send each node's state along edges matching ``send_condition`` and aggregate by target.

        ``state_df`` must have ``id`` and ``shards``. Columns not in ``updates`` keep their values.
        Conditions and aggregates are SQL strings, which are much faster to build in a loop than
        Column objects.
        """
        replicated_df = state_df.selectExpr(
            "*", "explode(sequence(0, shards - 1)) AS shard"
        )
        messages_df = replicated_df.join(self.links, ["id", "shard"]).filter(
            f"is_own OR ({send_condition})"
        )
        aggregates = {
            name: _own_value_sql(name) for name in state_df.columns if name != "id"
        } | updates
        return (
            messages_df.groupBy("to")
            .agg(*map(F.expr, aggregates.values()))
            .toDF("id", *aggregates)
        )

    def named(self, state_df: DataFrame, value: Column) -> DataFrame:
        """Join ``value`` from ``state_df`` onto the original nodes and drop the internal columns."""
        return self.nodes.join(state_df.select("id", value), "id").drop(
            "id", "shards", "loop_weight"
        )


def _own_value_sql(name: str) -> str:
    return f"max(if(is_own, {name}, NULL))"


def breadth_first_depths(graph: Graph, is_root: Column) -> DataFrame:
    """Add ``depth``, the minimum number of hops from any root, or null if the node is unreachable."""
    state_df = graph.nodes.select("id", "shards", F.when(is_root, 0).alias("depth"))
    materializer = IterationMaterializer("depths")
    for start_depth in count(0, _SEARCH_STEPS):
        for depth in range(start_depth, start_depth + _SEARCH_STEPS):
            min_depth_sql = f"min(if(is_own, depth, {depth + 1}))"
            state_df = graph.step(state_df, f"depth = {depth}", depth=min_depth_sql)
        state_df, metrics = materializer.advance(state_df, deepest=F.max("depth"))
        if metrics["deepest"] != start_depth + _SEARCH_STEPS:
            return graph.named(state_df, F.col("depth"))


def _extrapolation_weights(dot_products: list[float]) -> list[float]:
    """Compute extrapolation weights for a batch of iterates from the dot products of their deltas.

    The weights sum to 1 and minimize the norm of the combined delta. If that barely improves on
    averaging uncorrelated deltas, as when values are still propagating along a chain, extrapolating
    would undo progress, so all weight goes to the last iterate.
    """
    upper = np.zeros((_SOLVER_STEPS, _SOLVER_STEPS))
    upper[np.triu_indices(_SOLVER_STEPS)] = dot_products
    gram = upper + np.triu(upper, 1).T
    identity = np.eye(_SOLVER_STEPS)
    weights = np.linalg.solve(
        gram + 1e-12 * np.trace(gram) * identity, np.ones(_SOLVER_STEPS)
    )
    weights /= weights.sum()
    should_extrapolate = weights @ gram @ weights < 0.8 * gram[-1, -1] / _SOLVER_STEPS
    return (weights if should_extrapolate else identity[-1]).tolist()


def solve_linear_system(graph: Graph, base: Column, tolerance: float) -> DataFrame:
    """Solve for each node's ``value``: its ``base`` plus the weighted sum of its sources' values.

    Bases and weights must be non-negative, and flow around cycles must decay, as in an absorbing
    random walk. Iterates until no value's relative change exceeds ``tolerance``. Between batches of
    steps, reduced rank extrapolation (Eddy, 1979) restarts from the combination of iterates with
    the smallest residual, which also handles cycles that decay very slowly.

    There is no iteration limit. ``ConvergenceError`` is raised only after ``_SOLVER_PATIENCE``
    consecutive batches that neither reach a new node nor improve on the smallest total change
    since a new node was last reached.
    """
    gain = 1 / F.when(F.col("loop_weight") < 1, 1 - F.col("loop_weight")).otherwise(1)
    constant_cols = ["id", "shards", "base", "gain"]
    state_df = graph.nodes.withColumns({"base": base.cast("double"), "gain": gain})
    state_df = state_df.select(
        *constant_cols, (F.col("base") * F.col("gain")).alias("x0")
    )

    iterate_cols = [f"x{step}" for step in range(_SOLVER_STEPS + 1)]
    last_col = iterate_cols[-1]
    deltas = [
        f"try_divide({next_col} - {prev_col}, {last_col})"
        for prev_col, next_col in pairwise(iterate_cols)
    ]
    dot_products_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(deltas, 2)
    )
    metric_exprs = {
        "change": F.expr(f"max(abs({deltas[-1]}))"),
        "gram": F.expr(f"array({dot_products_sql})"),
    }
    metric_exprs |= {
        "reached": F.count_if(F.col(last_col) > 0),
        "moved": F.expr(f"sum(abs({last_col} - x0))"),
    }

    materializer = IterationMaterializer("flow")
    best_progress, stalled_batches = (0, 0.0), 0
    while stalled_batches < _SOLVER_PATIENCE:
        for prev_col, next_col in pairwise(iterate_cols):
            update_sql = f"{_own_value_sql('gain')} * ({_own_value_sql('base')} + sum(weight * {prev_col}))"
            state_df = graph.step(state_df, f"{prev_col} > 0", **{next_col: update_sql})
        state_df, metrics = materializer.advance(state_df, **metric_exprs)
        if (metrics["change"] or 0) <= tolerance:
            return graph.named(state_df, F.col(last_col).alias("value"))
        if (metrics["reached"], -metrics["moved"] * (1 + tolerance)) > best_progress:
            best_progress = (metrics["reached"], -metrics["moved"])
            stalled_batches = 0
        else:
            stalled_batches += 1
        weights = _extrapolation_weights(metrics["gram"])
        extrapolated = sum(
            weight * F.col(name) for weight, name in zip(weights, iterate_cols[1:])
        )
        state_df = state_df.select(
            *constant_cols,
            F.when(extrapolated > 0, extrapolated)
            .otherwise(F.col(last_col))
            .alias("x0"),
        )
    raise ConvergenceError(f"values keep changing by more than {tolerance}")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to its ``component`` representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the lowest hash until no edges remain. The graph shrinks by a constant factor per
    iteration, so a long chain takes O(log n) iterations and a star takes just one.
    """
    materializer = IterationMaterializer("contracted-edges")
    mappings = []
    for seed in count():
        endpoints_df = edges.select(
            "a", "b", F.explode(F.array("a", "b")).alias("node")
        )
        candidates = [
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("into"))
            for endpoint in "ab"
        ]
        mapping_df = endpoints_df.groupBy("node").agg(
            F.min(F.least(*candidates))["into"].alias("component")
        )
        mappings.append(materialize(mapping_df, "merges"))

        for endpoint in "ab":
            lookup_df = mappings[-1].withColumnRenamed("node", endpoint)
            edges = (
                edges.join(lookup_df, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        canonical_df = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        remaining_df = canonical_df.filter(F.col("a") != F.col("b")).distinct()
        edges, metrics = materializer.advance(remaining_df, edges=F.count("*"))
        if not metrics["edges"]:
            break

    components_df = mappings.pop()
    for prev_mapping_df in reversed(mappings):
        joined_df = prev_mapping_df.join(
            components_df.toDF("component", "final"), "component", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(components_df, "components")
