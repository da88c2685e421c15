import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm import reports
from logweir.llm.neighbours import GraphIndex
from logweir.llm.proximity_graph import GraphConfig, robust_prune
from tests.llm.corpus import read_stored_rows
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def recall(
    results: list[tuple], ids: np.ndarray, vectors: np.ndarray, k: int = 20
) -> float:
    """Validate ranks and scores, then return mean recall@k against the exact nearest neighbours."""
    vectors_by_id = dict(zip(ids, vectors.astype(np.float64)))
    recalls = []
    for query_id in ids[ids % 20 == 0]:
        scores = (vectors * vectors_by_id[query_id]).sum(axis=1)
        expected_ids = [
            vec_id for vec_id in ids[np.lexsort([ids, -scores])] if vec_id != query_id
        ][:k]
        _, ranks, actual_ids, actual_scores = zip(
            *[row for row in results if row[0] == query_id]
        )
        assert ranks == tuple(range(1, k + 1)) and query_id not in actual_ids
        assert actual_scores == pytest.approx(
            [vectors_by_id[query_id] @ vectors_by_id[vec_id] for vec_id in actual_ids],
            rel=1e-12,
        )
        assert np.lexsort([actual_ids, -np.array(actual_scores)]).tolist() == list(
            range(k)
        )
        recalls.append(len(set(expected_ids) & set(actual_ids)) / k)
    return float(np.mean(recalls))


def test_nearest_embeddings_report_reaches_90_percent_recall(spark, large_dir):
    ids, vectors = map(
        np.array, zip(*read_stored_rows(large_dir, "embeddings", "vec_id", "embedding"))
    )
    assert (
        recall(
            collect_sorted_rows(reports.nearest_embeddings(spark, large_dir)),
            ids,
            vectors,
        )
        >= 0.9
    )


def test_recall_across_shards_with_varying_norms_duplicates_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6_000, 32)) * rng.lognormal(0, 0.5, (6_000, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(0, 0.01, (1_000, 32))
    vectors = vectors.astype(np.float32)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = GraphIndex.build(df, shard_rows=2_000)
    assert index.nodes.select(F.explode("vec_ids")).distinct().count() == 6_000
    results = collect_sorted_rows(
        index.search(df.filter("vec_id % 20 = 0"), 20, block_rows=200)
    )
    assert recall(results, np.arange(6_000), vectors) >= 0.95


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (12, [2.0, 5.0]),
        (12, [2.0, 5.0]),
        (11, [2.0]),
        (13, [-1.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), (None, [9.0, 9.0]), *valid_rows], SCHEMA
    )
    df = df.withColumns(dict.fromkeys(["shard", "block", "score"], F.lit("clashing")))
    results = GraphIndex.build(df, shard_rows=1).search(df.filter("vec_id <= 10"), 20)
    assert collect_sorted_rows(results) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, -1.0),
    ]


def test_search_returns_no_rows_without_queries_or_candidates(spark):
    df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    for candidates, queries in [(df.limit(0), df), (df, df.limit(0)), (df, df)]:
        assert GraphIndex.build(candidates).search(queries, 5).isEmpty()


@pytest.mark.parametrize("relaxation, kept", [(1.0, [1, 3]), (1.2, [1, 3, 4])])
def test_robust_prune_drops_occluded_edges_and_relaxation_keeps_long_edges(
    relaxation, kept
):
    collinear_points = np.array([[0], [1], [2], [-3], [20]], np.float32)
    config = GraphConfig(degree=4, relaxation=relaxation)
    edges = robust_prune(
        collinear_points, np.array([0]), np.array([[4, 3, -1, 2, 1]]), config
    )[0]
    assert edges[edges >= 0].tolist() == kept
