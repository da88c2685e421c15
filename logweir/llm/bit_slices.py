"""Bit-sliced Hamming radius search over 64-bit fingerprints, 64 comparisons at a time.

Fingerprints are transposed into *bit planes*, each holding one bit position of every fingerprint.
A *block* is one machine word of a plane and covers 64 fingerprints, one per *lane*. Distance
counters are also bit-sliced: each word holds one bit position of 64 counters.
"""

from collections.abc import Iterator

import numpy as np

from logweir.llm.arrays import counts_to_offsets, ranges, find_run_offsets

_LANES = 64
_ALL = np.iinfo(np.uint64).max
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 16_384


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, _LANES)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    transposed = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view(np.uint64)


def _lane_mask_below(limits: np.ndarray) -> np.ndarray:
    return ~(np.uint64(_ALL) << np.clip(limits, 0, _LANES).astype(np.uint64))


def _match_lanes(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Return, per block, a bitmask of the lanes in ``masks`` within ``radius`` of its probe."""
    # Bias the counters so that they overflow exactly when the distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = np.zeros((counter_bits, len(blocks)), np.uint64)
    counters[[i for i in range(counter_bits) if bias >> i & 1]] = _ALL
    matches = np.zeros_like(masks)
    active = np.arange(len(blocks))

    for bit in range(0, 64, 2):
        low_diff, high_diff = (
            planes[pos][blocks] ^ -(probes >> pos & 1) for pos in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes and propagates only one carry.
        partial_sum = counters[0] ^ low_diff
        carry = (counters[0] & low_diff) | (partial_sum & high_diff)
        counters[0] = partial_sum ^ high_diff
        for counter_plane in counters[1:]:
            counter_plane ^= carry
            carry &= ~counter_plane
        masks = masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            keep = np.flatnonzero(masks)
            active, probes, blocks, masks = (
                active[keep],
                probes[keep],
                blocks[keep],
                masks[keep],
            )
            counters = counters[:, keep]
    matches[active] = masks
    return matches


def iter_near_pairs(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs within ``radius`` in each run of equal bucket IDs."""
    planes = _to_bit_planes(fingerprints)
    bucket_offsets = find_run_offsets(bucket_ids)
    starts = np.arange(1, len(bucket_ids) + 1)
    stops = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    block_counts = np.where(
        starts < stops, (stops - 1) // _LANES - starts // _LANES + 1, 0
    )
    batch_offsets = find_run_offsets(
        counts_to_offsets(block_counts)[:-1] // _BLOCKS_PER_BATCH
    )
    for batch in np.split(np.arange(len(bucket_ids)), batch_offsets[1:-1]):
        probes = np.repeat(batch, block_counts[batch])
        blocks = ranges(starts[batch] // _LANES, block_counts[batch])
        base = blocks * _LANES
        candidate_masks = _lane_mask_below(stops[probes] - base) & ~_lane_mask_below(
            starts[probes] - base
        )
        matches = _match_lanes(
            planes, fingerprints[probes], blocks, candidate_masks, radius
        )
        match_indices = np.flatnonzero(matches)
        rows, lanes = np.nonzero(_unpack_bits(matches[match_indices]))
        yield probes[match_indices[rows]], base[match_indices[rows]] + lanes


def find_spanning_edges(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (fingerprint, root) edges for the connected components of ``iter_near_pairs``.

    Uses union-find, so the result has fewer edges than there are fingerprints.
    """
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for pairs in iter_near_pairs(fingerprints, bucket_ids, radius):
        edges = roots[nodes[np.stack(pairs)]]
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edges = roots[edges]
    non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
    return distinct[non_roots], distinct[roots[non_roots]]
