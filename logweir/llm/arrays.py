"""NumPy and Arrow helpers for vectorized operations on ragged arrays.

A ragged array is a flat array plus *offsets*: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values.

    Several times faster than the hash-based ``np.unique`` for mostly distinct integers.
    """
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a pseudo-random permutation of the unsigned 64-bit integers."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def strings_to_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of a string array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def buffer_to_strings(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Zero-copy inverse of ``strings_to_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each exceeding ``slice_bytes`` by at most one string."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(starts // slice_bytes).tolist())
    )


class StringFunctionCache:
    """Memoizes an expensive string function across batches, computing each distinct input once.

    The cache is cleared when its size exceeds ``max_bytes``.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._results = self._compute(self._known)

    def __call__(self, keys: pa.Array) -> pa.Array:
        num_cached = len(self._known)
        # Dictionary indices follow first-occurrence order, so cached keys keep their indices.
        encoded = pa.concat_arrays([self._known, keys]).dictionary_encode()
        self._known = encoded.dictionary
        new_keys = self._known[num_cached:]
        new_results = [
            self._compute(new_keys[chunk]) for chunk in iter_slices(new_keys, 16 << 10)
        ]
        self._results = pa.concat_arrays([self._results, *new_results])
        results = self._results.take(encoded.indices[num_cached:])
        if self._known.nbytes + self._results.nbytes > self._max_bytes:
            self._forget()
        return results
