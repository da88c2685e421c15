"""Tests comparing graph algorithms and graph-based jobs with reference implementations."""

from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.operators import graphs
from logweir.plans.addresses.identity import identity_clusters
from logweir.plans.navigation.graph import (
    compute_click_depths,
    url_click_depth,
    url_importance,
)
from logweir.plans.shop.page_value import page_sale_probability
from tests.support import run_duckdb_query, make_lines_df, log_line, collect_sorted_rows


def build(spark, edges, **graph_options):
    nodes = sorted({(node,) for edge in edges for node in edge[:2]})
    return graphs.Graph.build(
        spark.createDataFrame(nodes, "node int"),
        spark.createDataFrame(edges, "source int, target int, weight double"),
        **graph_options,
    )


def compute_depths(root, adjacency):
    depths, queue = {root: 0}, [root]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in depths:
                depths[neighbour] = depths[node] + 1
                queue.append(neighbour)
    return depths


def build_adjacency(pairs):
    adjacency = defaultdict(list)
    for source, target in pairs:
        adjacency[source].append(target)
    return adjacency


def test_bfs_depths_with_sharded_hub_and_chain(spark):
    edges = [(0, n, 1.0) for n in range(100, 130)] + [
        (n, n + 1, 1.0) for n in range(12)
    ]
    edges += [(12, 0, 1.0), (5, 5, 1.0), (-1, 0, 1.0)]
    depths_df = graphs.breadth_first_depths(
        build(spark, edges, edges_per_shard=4), F.col("node") == 0
    )
    assert dict(collect_sorted_rows(depths_df)) == {
        -1: None,
        **compute_depths(0, build_adjacency(e[:2] for e in edges)),
    }


def test_linear_solver_converges_on_cycle_with_gain_near_one(spark):
    edges = [(0, 1, 0.999_99), (1, 0, 1.0), (1, 2, 0.5), (2, 2, 0.5), (3, 3, 1.0)]
    constant_term = F.when(F.col("node") == 0, 1e-5).otherwise(0)
    solution_df = graphs.solve_linear_system(
        build(spark, edges, edges_per_shard=1), constant_term, 1e-9
    )
    assert dict(collect_sorted_rows(solution_df)) == pytest.approx(
        {0: 1, 1: 0.999_99, 2: 0.999_99, 3: 0}, rel=1e-4
    )


def test_linear_solver_converges_on_chain_without_extra_iterations(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_SOLVER_PATIENCE", 1)
    chain = build(spark, [(n, n + 1, 0.5) for n in range(25)])
    with patch.object(
        graphs.Graph, "step", autospec=True, side_effect=graphs.Graph.step
    ) as step_spy:
        solution_df = graphs.solve_linear_system(
            chain, (F.col("node") == 0).cast("int"), 1e-9
        )
    assert step_spy.call_count == 30
    assert collect_sorted_rows(solution_df) == [(n, 0.5**n) for n in range(26)]


def test_linear_solver_raises_on_divergence(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_SOLVER_PATIENCE", 1)
    with pytest.raises(graphs.ConvergenceError):
        graphs.solve_linear_system(
            build(spark, [(0, 1, 2.0), (1, 0, 2.0)]), F.lit(1), 1e-9
        )


def test_connected_components_of_long_chain_and_star(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, -n) for n in range(2, 60)]
        + [(500, 500)]
    )
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    nodes_by_component = build_adjacency(
        collect_sorted_rows(components_df, "component", "node")
    )
    assert sorted(nodes_by_component.values()) == [
        list(range(-59, 0)),
        list(range(201)),
        [500],
    ]


def test_url_importance_matches_stationary_distribution(spark, data_dir):
    clicks = run_duckdb_query(
        data_dir, "SELECT from_url, url FROM session_clicks", "session_clicks"
    ).fetchall()
    index = {url: n for n, url in enumerate({url for _, url in clicks})}
    transition_counts = np.zeros((len(index), len(index)))
    for source, target in clicks:
        if source is not None:
            transition_counts[index[source], index[target]] += 1
    transition_counts[transition_counts.sum(axis=1) == 0] = 1
    damped_matrix = (
        0.85 * transition_counts / transition_counts.sum(axis=1, keepdims=True)
    )
    pagerank = np.linalg.solve(
        np.eye(len(index)) - damped_matrix.T, np.full(len(index), 0.15 / len(index))
    )
    scores = dict(collect_sorted_rows(url_importance(spark, data_dir)))
    assert scores == pytest.approx(dict(zip(index, pagerank)), rel=2e-4)


def test_url_click_depth_matches_shortest_path_length(spark, data_dir):
    clicks = run_duckdb_query(
        data_dir, "SELECT from_url, url FROM session_clicks", "session_clicks"
    ).fetchall()
    depths = compute_depths("/", build_adjacency(clicks))
    click_counts = Counter(url for _, url in clicks)
    expected = sorted((url, depths.get(url), n) for url, n in click_counts.items())
    assert collect_sorted_rows(url_click_depth(spark, data_dir)) == expected


def test_click_depths_are_null_without_home_page_click(spark):
    lines_df = make_lines_df(spark, [(0, log_line(url="/a")), (1, log_line(url="/b"))])
    assert collect_sorted_rows(compute_click_depths(lines_df)) == [
        ("/a", None, 1),
        ("/b", None, 1),
    ]


def test_identity_clusters_link_users_transitively_by_shared_ip(spark, data_dir):
    query = "SELECT DISTINCT uid, ip FROM access_log_table WHERE ip IS NOT NULL AND uid <> '-'"
    uid_ip_pairs = run_duckdb_query(data_dir, query, "access_log_table").fetchall()
    edges = [(("uid", uid), ("ip", ip)) for uid, ip in uid_ip_pairs]
    adjacency = build_adjacency(edges + [(b, a) for a, b in edges])
    expected = []
    for uid in sorted({uid for uid, _ in uid_ip_pairs}):
        cluster = build_adjacency(compute_depths(("uid", uid), adjacency))
        expected.append(
            (uid, min(cluster["uid"]), len(cluster["uid"]), len(cluster["ip"]))
        )
    assert collect_sorted_rows(identity_clusters(spark, data_dir)) == expected


def test_page_sale_probability_matches_absorbing_markov_chain(spark, data_dir):
    query = """
        SELECT page, lead(page) OVER (PARTITION BY visitor, visit ORDER BY step), sale IS NOT NULL
        FROM (
            SELECT *, min(step) FILTER (action = 'sale') OVER (PARTITION BY visitor, visit) AS sale
            FROM visit_events
        )
        WHERE action = 'page_view' AND (sale IS NULL OR step < sale)
    """
    transitions = run_duckdb_query(data_dir, query, "visit_events").fetchall()
    view_counts = Counter(page for page, _, _ in transitions)
    index = {page: n for n, page in enumerate(view_counts)}
    coefficients = np.diag([float(n) for n in view_counts.values()])
    sales = np.zeros(len(view_counts))
    for page, next_page, has_sale in transitions:
        if next_page is None:
            sales[index[page]] += has_sale
        else:
            coefficients[index[page], index[next_page]] -= 1
    predecessors = build_adjacency(
        (has_sale if next_page is None else next_page, page)
        for page, next_page, has_sale in transitions
    )
    distance_to_sale = compute_depths(True, predecessors)

    result = collect_sorted_rows(page_sale_probability(spark, data_dir))
    assert {page: n for page, n, _ in result} == view_counts
    probabilities = {page: probability for page, _, probability in result}
    assert probabilities == pytest.approx(
        dict(zip(index, np.linalg.solve(coefficients, sales))), rel=1e-4
    )
    assert all(
        (probability > 0) == (page in distance_to_sale)
        for page, probability in probabilities.items()
    )
