"""Compact fingerprints for estimating the Jaccard similarity of two texts' shingle sets.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once: part of the hash
selects a bin, and each bin keeps its minimum hash. Empty bins are filled from non-empty ones by
optimal densification (Shrivastava, 2017). Only the lowest bits of each bin are stored, as in b-bit
MinHash (Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    ranges,
    splitmix64,
)
from logweir.llm.frames import make_text_udf
from logweir.llm.words import Words, hash_ngrams

_EMPTY_BIN = np.iinfo(np.uint64).max


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and row index. Short texts are zero-padded to one full shingle."""
    text_offsets = counts_to_offsets(words.counts + width)
    padded = np.zeros(text_offsets[-1], np.uint64)
    padded[ranges(text_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, 1)
    return hash_ngrams(padded, width)[
        ranges(text_offsets[:-1], counts)
    ], counts_to_row_indices(counts)


def densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin of the same row in its probe sequence.

    The sequence depends only on the bin index, so it is the same for all texts. Every row must have
    a non-empty bin. When few empty bins remain, each tries multiple probes per iteration.
    """
    num_bins = min_hashes.shape[1]
    is_occupied = min_hashes != _EMPTY_BIN
    dense = min_hashes.copy()
    rows, empty_bins = np.nonzero(~is_occupied)
    attempt = 0
    while len(rows):
        attempts = attempt + np.arange(np.clip(50_000 // len(rows), 1, 64))
        probe_table = (
            splitmix64(attempts * num_bins + np.arange(num_bins)[:, None]) % num_bins
        )
        probes = probe_table.astype(np.int64)[empty_bins]
        hits = is_occupied[rows[:, None], probes]
        found = hits.any(axis=1)
        source_bins = probes[found, hits[found].argmax(axis=1)]
        dense[rows[found], empty_bins[found]] = min_hashes[rows[found], source_bins]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        attempt = attempts[-1] + 1
    return dense


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bins`` bins of ``bits`` bits each, over shingles of ``shingle_words`` words.

    The defaults produce 128-byte fingerprints and estimate similarity with a standard error of
    about 0.03.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bins * self.bits % 32:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins * bits a multiple of 32"
            )

    def of_batch(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for a batch of texts."""
        hashes, rows = _hash_shingles(
            Words.of(pc.ascii_lower(texts)), self.shingle_words
        )
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        bin_indices = ((hashes >> 32) * self.bins >> 32).astype(np.int64)
        np.minimum.at(min_hashes, rows * self.bins + bin_indices, hashes >> 1)
        dense = densify(min_hashes.reshape(-1, self.bins))
        # Rehash with the bin index so bins filled from one source have independent collisions.
        values = splitmix64(dense + np.arange(self.bins, dtype=np.uint64)).astype(
            np.uint8
        )
        low_bits = np.unpackbits(values.ravel()).reshape(-1, 8)[:, -self.bits :]
        packed = np.packbits(low_bits.reshape(len(texts), -1), axis=1)
        return pa.array(map(bytes, packed), pa.binary())

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a deterministic binary fingerprint of the full text.

        Spacing and ASCII case are ignored. A text shorter than one shingle is treated as a single
        shingle, so null, empty and blank texts match each other and nothing else.
        """
        return make_text_udf(self.of_batch, "binary")(text)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        Corrects for bins with different minimum hashes colliding with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = sum(1 << offset for offset in range(0, 32, self.bits))

        def xor_chunks(position: Column) -> Column:
            hex_chunks = [
                F.hex(F.substring(column, position, 4)) for column in (left, right)
            ]
            left_bits, right_bits = [
                F.conv(chunk, 16, 10).cast("bigint") for chunk in hex_chunks
            ]
            return left_bits.bitwiseXOR(right_bits)

        def add_mismatches(acc: Column, diff: Column) -> Column:
            any_bit_set = diff
            for shift in range(1, self.bits):
                any_bit_set = any_bit_set.bitwiseOR(F.shiftright(diff, shift))
            return acc + F.bit_count(any_bit_set.bitwiseAND(low_bit_mask))

        positions = F.sequence(F.lit(1), F.lit(self.bins * self.bits // 8), F.lit(4))
        mismatches = F.aggregate(
            F.transform(positions, xor_chunks), F.lit(0), add_mismatches
        )
        expected_random_mismatches = self.bins * (1 - 0.5**self.bits)
        estimate = F.greatest(1 - mismatches / expected_random_mismatches, F.lit(0.0))
        return F.when(F.isnotnull(left) & F.isnotnull(right), estimate)
