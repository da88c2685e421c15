"""In-memory suffix selection and subtree search for duplicate substring detection.

The suffix tree is sparse. Every window of words has one *anchor*: the start of its minimizer, the
n-gram of ``head_words`` words with the smallest hash. Only suffixes that start at an anchor are
indexed. No duplicates are missed, because equal windows have their anchors at the same offset, so
their suffixes share a deep node.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.arrays import (
    counts_to_row_indices,
    ranges,
    find_run_offsets,
    splitmix64,
)
from logweir.llm.words import Words, hash_ngrams

MAX_HEAD_WORDS = 8


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_anchored_suffixes(
    words: Words, window: int, head_words: int
) -> dict[str, np.ndarray]:
    """Return the suffixes to index, each with the number of consecutive ``windows`` it anchors.

    The windows start at word ``first`` of the text at index ``text``, ``lead`` words before the
    suffix. ``head`` hashes the suffix's first words, one byte per word starting from the most
    significant byte, so equal word prefixes give equal byte prefixes.
    """
    hashes = words.hashes()
    priorities = hash_ngrams(hashes, head_words) >> 32 << 32
    priorities |= np.arange(len(priorities), dtype=np.uint64)
    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = ranges(words.bounds[:-1], window_counts)
    anchors = _sliding_minima(priorities, window - head_words + 1)[starts].astype(
        np.uint32
    )

    run_offsets = find_run_offsets(anchors)
    anchors = anchors[run_offsets[:-1]]
    starts = starts[run_offsets[:-1]]
    text_ids = counts_to_row_indices(window_counts)[run_offsets[:-1]]
    heads, prefix_hashes = np.zeros((2, len(anchors)), np.uint64)
    for position in range(head_words):
        prefix_hashes = splitmix64(prefix_hashes + hashes[anchors + position])
        heads |= prefix_hashes >> 56 << (56 - 8 * position)
    return {
        "text": text_ids,
        "head": heads.view(np.int64),
        "first": (starts - words.bounds[text_ids]).astype(np.int32),
        "lead": (anchors - starts).astype(np.int32),
        "windows": np.diff(run_offsets).astype(np.int32),
    }


@dataclass(frozen=True)
class Subtree:
    """A compressed trie, stored as sorted ``leaves`` and a longest common prefix (LCP) array.

    ``branch_depths`` holds each leaf's LCP length with the previous leaf. An internal node of depth
    ``d`` is a maximal run of leaves that share a prefix of at least ``d`` symbols.
    """

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def build(cls, paths: np.ndarray) -> "Subtree":
        """Build a trie from the rows of a symbol matrix."""
        leaves = np.argsort(paths.view(f"S{paths[0].nbytes}").ravel())
        paths = paths[leaves]
        mismatches = paths[1:] != paths[:-1]
        lcp_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), paths.shape[1]
        )
        return cls(leaves, np.concatenate([[0], lcp_lengths]))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of the first node on each path with a depth of at least ``depth``."""
        nodes = np.empty_like(self.leaves)
        nodes[self.leaves] = np.cumsum(self.branch_depths < depth)
        return nodes


def _build_paths(
    symbols: np.ndarray, starts: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
):
    paths = symbols.take(starts[:, None] + offsets, mode="clip")
    paths[np.arange(len(offsets)) >= lengths[:, None]] = -1
    return paths


def find_unique_windows(
    excerpts: pa.Array, leads: np.ndarray, occurrence_counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and window indices of the windows that occur once in a group of suffixes.

    An excerpt is the single-spaced text of the windows that a suffix anchors, and
    ``occurrence_counts`` gives its frequency. Suffixes below an internal node of depth ``d`` share
    their first ``d`` words. A second trie, built on the preceding words in reverse, shows how far a
    match extends to the left. A window that starts ``lookback`` words before its anchor is a
    duplicate if a match extends that far left and its node is at least ``window - lookback`` deep.
    """
    words = pc.split_pattern(excerpts, " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    lengths = words.value_lengths().to_numpy()
    anchors = words.offsets.to_numpy()[:-1] + leads
    offsets = np.arange(window, dtype=np.int32)
    forward_tree = Subtree.build(
        _build_paths(symbols, anchors, offsets, lengths - leads)
    )
    backward_tree = Subtree.build(_build_paths(symbols, anchors, -1 - offsets, leads))

    is_unique = np.zeros((len(leads), window), bool)
    for lookback in range(leads.max() + 1):
        candidate_rows = np.flatnonzero(
            (lookback <= leads) & (leads - lookback + window <= lengths)
        )
        window_keys = forward_tree.nodes_at(window - lookback) * (
            len(leads) + 1
        ) + backward_tree.nodes_at(lookback)
        _, group_ids = np.unique(window_keys[candidate_rows], return_inverse=True)
        unique_rows = candidate_rows[
            np.bincount(group_ids, occurrence_counts[candidate_rows])[group_ids] == 1
        ]
        is_unique[unique_rows, leads[unique_rows] - lookback] = True
    return np.nonzero(is_unique)
