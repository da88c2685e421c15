"""Build and pool word vectors using random indexing (Kanerva, Kristoferson and Holst, 2000).

Each word has a fixed sparse random *index vector* of +1 and -1 for each context window position.
A word's vector is the sum of the index vectors in its windows over the whole corpus. Runs of
punctuation count as words and case is preserved, since both are strong quality signals. Words are
hashed into a fixed number of rows, so the embedding table's size does not depend on the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.llm.arrays import counts_to_row_indices, splitmix64, iter_slices
from logweir.llm.words import WHITESPACE_PUNCT_SPLIT_TABLE, Words
from logweir.session import register_package_pickle_by_value

_NONZEROS = 2
_NUM_BLOCKS = 256
_SLICE_BYTES = 1 << 20
_WORDS_PER_BATCH = 4_096
# With a lag of 2, repetitions like "a a a" and "a . a ." both produce zero differences.
_STRIDE = 2


def _hash_words_to_rows(
    texts: pa.Array, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, WHITESPACE_PUNCT_SPLIT_TABLE)
    return ((words.hashes() >> 32) * num_rows >> 32).astype(np.int64), words.bounds


@dataclass(frozen=True)
class RandomIndexing:
    """Builds a ``rows`` by ``dimensions`` embedding table using ``reach`` context words per side."""

    rows: int = 65_536
    dimensions: int = 64
    reach: int = 1

    def index_vectors(self, position: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return per-row dimensions and signs for each non-zero index vector entry at ``position``."""
        seeds = splitmix64(np.arange(_NONZEROS) + _NONZEROS * (position + self.reach))
        hashes = splitmix64(seeds[:, None] + np.arange(self.rows, dtype=np.uint64))
        signs = (hashes >> 63).astype(np.int32) * 2 - 1
        return list(zip((hashes % self.dimensions).astype(np.int16), signs))

    def context_sums(self, batches: Iterator[pa.Array]) -> np.ndarray:
        """For each table row, sum the index vectors of its words and their neighbours within a text."""
        sums = np.zeros(self.rows * self.dimensions, np.int32)
        entries_by_position = {
            position: self.index_vectors(position)
            for position in range(-self.reach, self.reach + 1)
        }
        for texts in batches:
            word_ids, offsets = _hash_words_to_rows(texts, self.rows)
            text_indices = counts_to_row_indices(np.diff(offsets))
            for position, entries in entries_by_position.items():
                right_indices = np.arange(abs(position), len(word_ids))
                right_indices = right_indices[
                    text_indices[abs(position) :] == text_indices[: len(right_indices)]
                ]
                pair = word_ids[right_indices - abs(position)], word_ids[right_indices]
                centres, neighbours = pair if position > 0 else pair[::-1]
                for dimensions, signs in entries:
                    flat_indices = centres * self.dimensions + dimensions[neighbours]
                    np.add.at(sums, flat_indices, signs[neighbours])
        return sums.reshape(self.rows, self.dimensions)

    def word_vectors(self, docs: DataFrame) -> np.ndarray:
        """Build the table of L2-normalized word vectors from ``text``. Unused rows are zero.

        Each task computes partial sums for its partition, which are then merged block by block.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            columns = (batch["text"].fill_null("") for batch in batches)
            text_slices = (
                texts[row_slice]
                for texts in columns
                for row_slice in iter_slices(texts, _SLICE_BYTES)
            )
            for block_id, block in enumerate(
                np.array_split(self.context_sums(text_slices), _NUM_BLOCKS)
            ):
                if block.any():
                    yield pa.record_batch(
                        {"block": [block_id], "sums": [block.tobytes()]}
                    )

        def merge_and_normalize(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            buffers = (value.as_py() for batch in batches for value in batch["sums"])
            total = sum(
                np.frombuffer(buffer, np.int32).astype(np.int64) for buffer in buffers
            )
            total = total.reshape(-1, self.dimensions)
            normalized = total / np.maximum(
                np.linalg.norm(total, axis=1, keepdims=True), 1
            )
            yield pa.record_batch(
                {"block": key, "vectors": [normalized.astype(np.float32).tobytes()]}
            )

        register_package_pickle_by_value()
        partial_sums = docs.select("text").mapInArrow(
            sum_partition, "block bigint, sums binary"
        )
        vector_blocks = partial_sums.groupBy("block").applyInArrow(
            merge_and_normalize, "block bigint, vectors binary"
        )
        table = np.zeros((self.rows, self.dimensions), np.float32)
        blocks = np.array_split(table, _NUM_BLOCKS)
        for block_id, vectors in vector_blocks.collect():
            blocks[block_id].flat = np.frombuffer(vectors, np.float32)
        return table


def _pool_word_vectors(word_ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    total, sum_squares, sum_sq_diffs = np.zeros((3, vectors.shape[1]))
    for start in range(0, len(word_ids), _WORDS_PER_BATCH):
        with_overlap = vectors.take(
            word_ids[start : start + _WORDS_PER_BATCH + _STRIDE], axis=0
        )
        batch = with_overlap[:_WORDS_PER_BATCH]
        diffs = with_overlap[_STRIDE:] - with_overlap[:-_STRIDE]
        total += np.einsum("ij->j", batch)
        sum_squares += np.einsum("ij,ij->j", batch, batch)
        sum_sq_diffs += np.einsum("ij,ij->j", diffs, diffs)
    count = max(len(word_ids), 1)
    variance = np.maximum(sum_squares / count - (total / count) ** 2, 0)
    return np.concatenate(
        [total / count, np.sqrt(variance), np.sqrt(sum_sq_diffs / count)]
    )


def embed_texts(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Embed each text as the mean, standard deviation and RMS lagged difference of its word vectors."""
    word_ids, offsets = _hash_words_to_rows(texts, len(vectors))
    return np.stack(
        [
            _pool_word_vectors(text_word_ids, vectors)
            for text_word_ids in np.split(word_ids, offsets[1:-1])
        ]
    )
