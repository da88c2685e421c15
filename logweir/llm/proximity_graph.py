"""A directed proximity graph for one shard, built with robust pruning (Subramanya et al., 2019).

Points are inserted in batches. A greedy search finds candidate neighbours for each point, and
pruning keeps the nearest ones not already covered by a selected neighbour. Adjacency lists are rows
of node ids padded with -1. All searches in a batch run in lockstep so they can be vectorized in NumPy.
"""

from dataclasses import dataclass

import numpy as np

from logweir.llm.arrays import ranges, find_run_offsets, sorted_unique

BATCH_SIZE = 256

_NUM_ENTRY_POINTS = 16
_EXPANSIONS_PER_STEP = 4
# A beam entry packs a sortable cost, a node id and an "expanded" flag (lowest bit) into one int64.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Each node keeps up to ``degree`` neighbours from those visited by a search of width ``build_beam``.
    An edge is pruned if a selected neighbour is at least ``relaxation`` times closer to its target.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def _encode_entries(costs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = costs.view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def beam_search(
    points: np.ndarray,
    base_costs: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` lowest-cost nodes found and all expanded nodes for each query.

    A node's cost is its base cost minus its inner product with the query.
    """
    num_points = len(points)
    rows = np.arange(len(queries))[:, None]
    beam = np.full((len(queries), beam_width), _EMPTY_ENTRY)
    is_seen = np.zeros(len(queries) * num_points, bool)
    frontier = (rows * num_points + entry_points).ravel()
    expanded_by_step = []
    while True:
        frontier = sorted_unique(frontier[~is_seen[frontier]])
        is_seen[frontier] = True
        query, node = np.divmod(frontier, num_points)
        products = np.einsum("ij,ij->i", queries.take(query, 0), points.take(node, 0))
        counts = np.bincount(query, minlength=1)
        candidates = np.full((len(queries), counts.max()), _EMPTY_ENTRY)
        candidates[query, ranges(0, counts)] = _encode_entries(
            base_costs[node] - products, node
        )
        beam = np.sort(np.hstack([beam, candidates]), axis=1)[:, :beam_width]

        is_unexpanded = beam & 1 == 0
        rank = np.cumsum(is_unexpanded, axis=1)
        query, slot = np.nonzero(is_unexpanded & (rank <= _EXPANSIONS_PER_STEP))
        if not len(query):
            return _decode_node_ids(beam), np.hstack(expanded_by_step)
        beam[query, slot] |= 1
        expanded = _decode_node_ids(beam[query, slot])
        expanded_by_step.append(
            np.full((len(queries), _EXPANSIONS_PER_STEP), -1, np.int32)
        )
        expanded_by_step[-1][query, rank[query, slot] - 1] = expanded
        neighbours = edges[expanded]
        frontier = (query[:, None] * num_points + neighbours)[neighbours >= 0]


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select neighbours for each of ``nodes`` from its row of distinct ``candidates``.

    Each step picks the nearest candidate that is not closer to an already selected neighbour. The
    relaxed criterion applies only when none is left, so a dense cluster cannot displace the edges
    that lead out of it.
    """
    rows = np.arange(len(nodes))
    deltas = points[candidates] - points[nodes, None]
    sq_dists = np.einsum("ijk,ijk->ij", deltas, deltas)
    products = deltas @ deltas.transpose(0, 2, 1)
    strict, relaxed = np.where(candidates >= 0, [sq_dists, sq_dists], np.inf)
    neighbours = np.full((len(nodes), config.degree), -1, np.int32)
    for slot in range(config.degree):
        selected = strict.argmin(axis=1)
        selected = np.where(
            strict[rows, selected] < np.inf, selected, relaxed.argmin(axis=1)
        )
        neighbours[:, slot] = np.where(
            relaxed[rows, selected] < np.inf, candidates[rows, selected], -1
        )
        edge_sq_dist = sq_dists[rows, selected, None]
        sq_dists_to_selected = sq_dists + edge_sq_dist - 2 * products[rows, selected]
        sq_dists_to_selected[sq_dists < edge_sq_dist] = np.inf
        sq_dists_to_selected[rows, selected] = 0
        strict[sq_dists_to_selected <= sq_dists] = np.inf
        relaxed[sq_dists_to_selected * config.relaxation**2 <= sq_dists] = np.inf
    return neighbours


def _prune_edge_lists(
    points: np.ndarray,
    nodes: np.ndarray,
    edges: np.ndarray,
    max_degree: int,
    config: GraphConfig,
):
    """Fit the adjacency lists of ``nodes`` into ``max_degree`` columns, pruning longer lists."""
    edges = np.sort(edges, axis=1)[:, ::-1]
    overflow_rows = np.flatnonzero((edges >= 0).sum(axis=1) > max_degree)
    for start in range(0, len(overflow_rows), BATCH_SIZE):
        rows = overflow_rows[start : start + BATCH_SIZE]
        candidates = edges[rows][:, (edges[rows] >= 0).any(axis=0)]
        edges[rows] = -1
        edges[rows, : config.degree] = robust_prune(
            points, nodes[rows], candidates, config
        )
    return edges[:, :max_degree]


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, sources: np.ndarray, config: GraphConfig
):
    """Add the reverse of every edge from ``sources``, at most ``degree`` per target in each batch."""
    row, slot = np.nonzero(edges[sources] >= 0)
    order = np.argsort(edges[sources[row], slot], kind="stable")
    targets = edges[sources[row], slot][order]
    sources = sources[row][order]
    batch_ids, slots = np.divmod(
        ranges(0, np.diff(find_run_offsets(targets))), config.degree
    )
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        nodes, rows = np.unique(targets[in_batch], return_inverse=True)
        incoming = np.full((len(nodes), config.degree), -1, np.int32)
        incoming[rows, slots[in_batch]] = sources[in_batch]
        merged_edges = np.hstack([edges[nodes], incoming])
        edges[nodes] = _prune_edge_lists(
            points, nodes, merged_edges, edges.shape[1], config
        )


def _mobius_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply a sphere inversion so that Euclidean neighbours can be used for inner product search.

    Vectors of equal norm keep their relative positions (Zhou, Tan, Xu and Li, 2019).
    """
    scaled = vectors / np.median(np.abs(vectors).max(axis=1))
    sq_norms = np.einsum("ij,ij->i", scaled, scaled)
    return (scaled / np.maximum(sq_norms, 1e-12)[:, None]).astype(np.float32)


def select_entry_points(vectors: np.ndarray) -> np.ndarray:
    """Select some arbitrary nodes plus those with the largest norms, which most often score highest."""
    top_norm_nodes = np.argsort(np.linalg.norm(vectors, axis=1), kind="stable")[
        -_NUM_ENTRY_POINTS:
    ]
    return np.union1d(top_norm_nodes, np.arange(len(top_norm_nodes)))


def build_graph(vectors: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build adjacency lists for ``vectors``, which must be distinct and in random order.

    Each node also gets an edge to its successor, so that all nodes stay reachable after pruning.
    """
    points = _mobius_transform(vectors)
    nodes = np.arange(len(vectors), dtype=np.int32)
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    # Allocate extra capacity to avoid pruning a list every time an edge is added.
    edges = np.full((len(points), config.degree * 3 // 2), -1, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = nodes[
            num_inserted : num_inserted + min(num_inserted // 2 + 1, BATCH_SIZE)
        ]
        partial_graph = (
            points[:num_inserted],
            half_sq_norms,
            edges,
            nodes[: min(num_inserted, _NUM_ENTRY_POINTS)],
        )
        _, visited = beam_search(*partial_graph, points[new_nodes], config.build_beam)
        edges[new_nodes, : config.degree] = robust_prune(
            points, new_nodes, visited, config
        )
        _add_reverse_edges(points, edges, new_nodes, config)
        num_inserted += len(new_nodes)
    return np.column_stack(
        [
            _prune_edge_lists(points, nodes, edges, config.degree, config),
            np.roll(nodes, -1),
        ]
    )
