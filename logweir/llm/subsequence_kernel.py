"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmark words.

Similarity is based on shared three-character subsequences, which need not be contiguous. Each
skipped character applies a decay factor, so an insertion weakens a match without breaking it. Words
are padded with a boundary character at each end. Gap length is capped, which makes the cost linear
in word length and lets the subsequences be enumerated and looked up in an inverted index.
"""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.arrays import (
    counts_to_offsets,
    strings_to_buffer,
    counts_to_row_indices,
    ranges,
    find_run_offsets,
)

DECAY = 0.9
MAX_GAP = 3

_CODE_POINT_BITS = 21


def _extract_subsequences(words: pa.Array) -> np.ndarray:
    """Return three rows: each occurrence's word index, bit-packed subsequence and total gap."""
    lengths = pc.utf8_length(words).to_numpy()
    offsets = counts_to_offsets(lengths + 2)
    characters = np.zeros(offsets[-1], np.int64)
    code_points = strings_to_buffer(words)[0].decode().encode("utf-32-le")
    characters[ranges(offsets[:-1] + 1, lengths)] = np.frombuffer(code_points, "<u4")
    word_ids = counts_to_row_indices(lengths + 2)
    chars_remaining = offsets[word_ids + 1] - np.arange(len(characters)) - 1

    occurrences = []
    for first_gap, second_gap in product(range(MAX_GAP + 1), repeat=2):
        total_gap = first_gap + second_gap
        starts = np.flatnonzero(chars_remaining >= total_gap + 2)
        codes = (
            characters[starts] << _CODE_POINT_BITS | characters[starts + first_gap + 1]
        )
        codes = codes << _CODE_POINT_BITS | characters[starts + total_gap + 2]
        occurrences.append(
            np.stack([word_ids[starts], codes, np.full(len(starts), total_gap)])
        )
    return np.hstack(occurrences)


def _build_unit_vectors(
    words: pa.Array, known_codes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build L2-normalized sparse vectors in COO format.

    Returns word indices, feature indices, weights and the subsequence code of each feature.
    Subsequences in ``known_codes`` get the lowest feature indices.
    """
    word_ids, codes, total_gaps = _extract_subsequences(words)
    encoded = pa.array(np.concatenate([known_codes, codes])).dictionary_encode()
    feature_ids = encoded.indices.to_numpy()[len(known_codes) :].astype(np.int64)
    entries = np.sort((word_ids << 32 | feature_ids) << 4 | total_gaps)
    run_starts = find_run_offsets(entries >> 4)[:-1]
    weights = np.add.reduceat((DECAY ** np.arange(16))[entries & 15], run_starts)
    word_ids = entries[run_starts] >> 36
    feature_ids = entries[run_starts] >> 4 & 0xFFFFFFFF
    weights /= np.sqrt(np.bincount(word_ids, weights * weights))[word_ids]
    return word_ids, feature_ids, weights, encoded.dictionary.to_numpy()


class LandmarkIndex:
    """An inverted index from subsequences to the landmark (reference) words that contain them."""

    def __init__(self, words: list[str]):
        self.words = pa.array(words, pa.large_string())
        known_codes = np.empty(0, np.int64)
        landmark_ids, feature_ids, weights, self._subsequences = _build_unit_vectors(
            self.words, known_codes
        )
        order = np.argsort(feature_ids, kind="stable")
        self._landmark = landmark_ids[order]
        self._weights = weights[order]
        self._bounds = find_run_offsets(feature_ids[order])

    def likeness(self, words: pa.Array) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, with values from 0 to 1 (identical words)."""
        word_ids, feature_ids, weights, _ = _build_unit_vectors(
            words, self._subsequences
        )
        matched = np.flatnonzero(feature_ids < len(self._subsequences))
        starts = self._bounds[feature_ids[matched]]
        counts = self._bounds[feature_ids[matched] + 1] - starts
        postings = ranges(starts, counts)
        flat_indices = (
            np.repeat(word_ids[matched] * len(self.words), counts)
            + self._landmark[postings]
        )
        products = np.repeat(weights[matched], counts) * self._weights[postings]
        cosines = np.bincount(flat_indices, products, len(words) * len(self.words))
        # The fourth power is still a valid kernel and suppresses chance similarity of unrelated words.
        return np.square(np.square(cosines, dtype=float)).reshape(
            len(words), len(self.words)
        )
