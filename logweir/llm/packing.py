"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full-window chunks plus a remainder.
Chunks are placed longest first, each into the open sequence with the smallest sufficient capacity.

Each task tokenizes its own documents and packs them in batches of a few thousand windows. This needs
about as little padding as packing the whole corpus at once, and avoids shuffling any tokens.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    ranges,
    iter_slices,
)
from logweir.llm.frames import WorkerSingleton
from logweir.llm.tokenizing import SLICE_BYTES, Encoder, Vocabulary
from logweir.session import register_package_pickle_by_value

_CHUNK_SCHEMA = (
    "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "token_ids binary"
)
_TOKEN_ID_BYTES = 4


class CapacitySegmentTree:
    """A segment tree of open sequences, with leaves indexed by remaining capacity."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._open_below = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = {}

    def _count(self, capacity: int, change: int) -> None:
        node = self._leaves + capacity
        while node:
            self._open_below[node] += change
            node //= 2

    def add(self, sequence_id: int, capacity: int) -> None:
        self._sequences.setdefault(capacity, []).append(sequence_id)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as ``(sequence_id, capacity)``, or None if nothing fits."""
        node = self._leaves + length
        while not self._open_below[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open_below[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._count(capacity, -1)
        return self._sequences[capacity].pop(), capacity


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based sequence id and offset. Equal lengths keep their input order."""
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    open_sequences = CapacitySegmentTree(window)
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for chunk_idx, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids[chunk_idx], offsets[chunk_idx] = sequence_id, window - capacity
        if capacity > length:
            open_sequences.add(sequence_id, capacity - length)
    return sequence_ids, offsets


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for row_slice in iter_slices(batch["text"], SLICE_BYTES):
        ids, offsets = encoder(batch["text"][row_slice].fill_null(""))
        ids_with_eod = np.insert(ids, offsets[1:], end_id)
        id_lists = pa.LargeListArray.from_arrays(
            offsets + np.arange(len(offsets)), ids_with_eod
        )
        # take() copies the rows, so buffered batches do not keep the text in memory.
        rows = batch.drop_columns("text").take(
            np.arange(row_slice.start, row_slice.stop)
        )
        yield rows.append_column("ids", id_lists)


def _rebatch_by_tokens(
    batches: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(buffered["ids"].values) for buffered in buffer) >= pool_tokens:
            combined, buffer = pa.concat_batches(buffer), []
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_batch(
    batch: pa.RecordBatch, window: int, first_sequence_id: int
) -> pa.RecordBatch:
    doc_tokens = batch["ids"].value_lengths().to_numpy()
    chunk_counts = -(-doc_tokens // window)
    doc_indices = counts_to_row_indices(chunk_counts)
    starts = ranges(0, chunk_counts) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    sequence_ids, offsets = best_fit_decreasing(lengths, window)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths) * _TOKEN_ID_BYTES),
        batch["ids"].values.buffers()[1],
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids + first_sequence_id,
            "offset": offsets,
            "token_ids": token_ids.cast(pa.binary()),
        }
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    window: int = 2_048,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack into sequences of up to ``window`` tokens.

    Returns one row per chunk: ``doc_id``, the chunk's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its ``token_ids``
    as little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Null or empty text yields only ``end_id``. Duplicate rows are packed once per occurrence, and a
    null ``doc_id`` is preserved. Other columns are ignored.
    """
    encoder = WorkerSingleton(docs.sparkSession, Encoder, *astuple(vocabulary))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            sub_batch
            for batch in batches
            for sub_batch in _tokenize_batch(batch, encoder.get(), end_id)
        )
        next_sequence_id = 0
        for token_batch in _rebatch_by_tokens(tokenized, pool_tokens):
            chunks = _pack_batch(
                token_batch,
                window,
                max(next_sequence_id, token_batch["partition"][0].as_py() << 32),
            )
            next_sequence_id = chunks["sequence_id"].to_numpy().max() + 1
            yield chunks

    register_package_pickle_by_value()
    input_df = docs.select("doc_id", "text", F.spark_partition_id().alias("partition"))
    # Sort within partitions so that a retried task builds identical sequences.
    sorted_df = input_df.sortWithinPartitions("doc_id", "text")
    id_type = input_df.schema[0].dataType.simpleString()
    return sorted_df.mapInArrow(pack_partition, f"doc_id {id_type}, {_CHUNK_SCHEMA}")


def assemble_sequences(
    chunks: DataFrame, window: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``token_ids`` padded to ``window``.

    Also includes ``piece_lengths``, which a trainer needs to mask attention across documents.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(token_ids, window * _TOKEN_ID_BYTES, padding).alias("token_ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )
