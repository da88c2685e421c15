"""Approximate maximum inner product search over a sharded graph index.

Vectors are hash-partitioned by id, so shards are balanced regardless of the vector distribution.
Each shard has its own graph. Queries are sent to every shard in blocks, and the top results from
each shard are merged.

Inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Rows are dropped if the
id is null, or if the vector is null, all zero, or has a null or non-finite component. Rows are
deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    ranges,
    find_run_offsets,
)
from logweir.llm.frames import stored
from logweir.llm.proximity_graph import (
    BATCH_SIZE,
    GraphConfig,
    beam_search,
    build_graph,
    select_entry_points,
)
from logweir.operators.ranking import top_n_per_group
from logweir.session import register_package_pickle_by_value

_NODE_SCHEMA = "shard int, node int, vec_ids array<bigint>, embedding array<double>, edges array<int>"
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _clean_embeddings(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists(vector, lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _assign_partitions(
    df: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a partition id in ``partition_col``, and the partition count."""
    valid_df = _clean_embeddings(df)
    num_partitions = max(ceil(valid_df.count() / rows_per_partition), 1)
    return (
        valid_df.withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int"),
        ),
        num_partitions,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _list_array_to_matrix(
    list_array: pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    list_array = list_array.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = list_array.flatten()
    return matrix


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _build_shard_index(rows: pa.Table, config: GraphConfig) -> pa.Table:
    """Build a shard's graph. Duplicate vectors share a node that lists their ids in ascending order."""
    rows = rows.sort_by("vec_id")
    unique_vectors, inverse = np.unique(
        _list_array_to_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[np.argsort(permutation)]
    nodes = permutation[inverse]
    ids = rows["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")]
    return pa.table(
        {
            "shard": rows["shard"][: len(vectors)],
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(nodes)), ids
            ),
            "embedding": _matrix_to_list_array(vectors),
            "edges": _matrix_to_list_array(build_graph(vectors, config)),
        }
    )


class _ShardIndex:
    """Shard index that searches in single precision and rescores with the original vectors."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        self._vectors = _list_array_to_matrix(nodes["embedding"])
        self._edges = _list_array_to_matrix(nodes["edges"], np.int32)
        self._points = (self._vectors / np.abs(self._vectors).max()).astype(np.float32)
        self._starts = select_entry_points(self._vectors)
        id_lists = nodes["vec_ids"].combine_chunks()
        self._ids = id_lists.flatten().to_numpy()
        self._id_bounds = counts_to_offsets(id_lists.value_lengths().to_numpy())

    def best(self, queries: pa.Table, k: int, beam_width: int) -> pa.Table:
        query_vectors, dimensions = (
            _list_array_to_matrix(queries["embedding"]),
            self._vectors.shape[1],
        )
        scales = np.abs(query_vectors).max(axis=1, keepdims=True)
        query_vectors = np.pad(query_vectors, [(0, 0), (0, dimensions)])[:, :dimensions]
        scaled_queries = (query_vectors / scales).astype(np.float32)
        zero_costs = np.zeros(len(self._points), np.float32)
        candidates, _ = beam_search(
            self._points,
            zero_costs,
            self._edges,
            self._starts,
            scaled_queries,
            beam_width,
        )
        scores = np.column_stack(
            [
                (query_vectors * self._vectors[nodes]).sum(axis=1)
                for nodes in candidates.T
            ]
        )

        # Ties are broken by lowest id, so only a node's first k + 1 ids can be in a query's top k.
        counts = np.where(
            candidates >= 0, np.minimum(np.diff(self._id_bounds)[candidates], k + 1), 0
        ).ravel()
        ids = self._ids[ranges(self._id_bounds[candidates].ravel(), counts)]
        candidate_indices = counts_to_row_indices(counts)
        query_ids = queries["vec_id"].to_numpy()[candidate_indices // beam_width]
        scores = scores.ravel()[candidate_indices]
        order = np.lexsort([ids, -scores, query_ids])
        order = order[ids[order] != query_ids[order]]
        order = order[ranges(0, np.diff(find_run_offsets(query_ids[order]))) < k]
        return pa.table(
            [query_ids[order], ids[order], scores[order]], schema=_MATCH_SCHEMA
        )


@dataclass(frozen=True)
class GraphIndex:
    """A vector index. To persist it, write ``nodes``; to restore it, pass them to the constructor."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        config: GraphConfig = GraphConfig(),
        shard_rows: int = 8_192,
    ) -> "GraphIndex":
        """Index all valid rows in shards of about ``shard_rows`` rows.

        Each shard must fit in one task's memory. Query cost grows with the number of shards, so
        make them as large as memory allows.
        """

        def index_shard(rows: pa.Table) -> pa.Table:
            return _build_shard_index(rows, config)

        register_package_pickle_by_value()
        sharded, _ = _assign_partitions(vectors, "shard", shard_rows)
        return cls(
            stored(
                sharded.groupBy("shard").applyInArrow(index_shard, _NODE_SCHEMA),
                "graph-index",
            )
        )

    def search(
        self, queries: DataFrame, k: int, beam_width: int = 128, block_rows: int = 8_192
    ) -> DataFrame:
        """Return the approximate top ``k`` matches for each query.

        The columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the inner
        product in double precision, with ties broken by lowest id. A query's own id is excluded
        from its results. A larger ``beam_width`` improves recall but takes longer.
        """

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(nodes) and len(query_block)):
                return _MATCH_SCHEMA.empty_table()
            shard = _ShardIndex(nodes)
            starts = range(0, len(query_block), BATCH_SIZE)
            batches = [query_block.slice(start, BATCH_SIZE) for start in starts]
            return pa.concat_tables(
                shard.best(batch, k, max(beam_width, k + 1)) for batch in batches
            )

        register_package_pickle_by_value()
        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        query_blocks, num_blocks = _assign_partitions(queries, "block", block_rows)
        grouped_nodes = self.nodes.withColumn(
            "block", _explode_range(num_blocks)
        ).groupBy("shard", "block")
        grouped_queries = query_blocks.withColumn(
            "shard", _explode_range(num_shards)
        ).groupBy("shard", "block")
        matches = grouped_nodes.cogroup(grouped_queries).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        ranked = top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")
