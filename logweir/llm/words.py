"""Word tokenization and hashing. Words are split on ASCII whitespace (U+0009 to U+000D, U+0020)."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.llm.arrays import counts_to_offsets, strings_to_buffer, ranges, splitmix64

# Lookup tables from byte to character class. A word is a run of bytes in the same nonzero class.
WHITESPACE_SPLIT_TABLE = bytes(
    chr(byte) not in string.whitespace for byte in range(256)
)
WHITESPACE_PUNCT_SPLIT_TABLE = bytes(
    byte_class + (chr(byte) in string.punctuation)
    for byte, byte_class in enumerate(WHITESPACE_SPLIT_TABLE)
)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim, returning an empty string for null."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete n-gram of ``ngram_size`` consecutive words."""
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= 0xD1342543DE82EF95
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    return splitmix64(ngram_hashes)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: byte spans in ``data``, with per-text word offsets in ``bounds``."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> "Words":
        data, text_offsets = strings_to_buffer(texts)
        byte_classes = np.frombuffer(data.translate(split_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & (byte_classes > 0))
        stops = np.flatnonzero(is_boundary[1:] & (byte_classes > 0)) + 1
        return cls(data, starts, stops, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        uint64_windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )

        def hash_chunks(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            remaining_bytes = (stops - starts).astype(np.uint64)
            chunks = uint64_windows[starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
            return splitmix64(chunks + remaining_bytes * 0xD1342543DE82EF95)

        hashes = hash_chunks(self.starts, self.stops)
        long_words = np.flatnonzero(self.stops - self.starts > 8)
        num_extra_chunks = (self.stops[long_words] - self.starts[long_words] - 1) // 8
        starts = np.repeat(self.starts[long_words], num_extra_chunks) + 8 * ranges(
            1, num_extra_chunks
        )
        extra_hashes = hash_chunks(
            starts, np.repeat(self.stops[long_words], num_extra_chunks)
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, counts_to_offsets(num_extra_chunks)[:-1]
        )
        return hashes
