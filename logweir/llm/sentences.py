"""Split texts into sentences, each represented as a set of de-obfuscated words."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.arrays import (
    counts_to_offsets,
    strings_to_buffer,
    counts_to_row_indices,
    ranges,
    sorted_unique,
    buffer_to_strings,
)
from logweir.llm.words import Words

MAX_SENTENCE_WORDS = 32


def _spelled_out_mask(words: pa.Array, is_text_start: np.ndarray) -> np.ndarray:
    """Flag words that continue a run of at least three single characters, as in "f o o l"."""
    is_single_char = pc.utf8_length(words).to_numpy() == 1
    continues_run = is_single_char & np.roll(is_single_char, 1) & ~is_text_start
    return continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1))


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove everything except letters, combining marks and numbers."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


@dataclass(frozen=True)
class Sentences:
    """Sorted (sentence, word) pairs: sentence ``sentence[i]`` contains ``vocabulary[word[i]]``.

    ``text_bounds`` holds each text's sentence offsets. A sentence ends at ``.``, ``!``, ``?`` or a
    line break, or after ``MAX_SENTENCE_WORDS``. It may be empty, because a word spelled out across
    sentence boundaries, as in "o. a. f.", belongs to the sentence in which it starts.
    """

    vocabulary: pa.Array
    sentence: np.ndarray
    word: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        words = Words.of(pc.ascii_lower(texts))
        data = np.frombuffer(words.data + b" ", np.uint8)
        spans = buffer_to_strings(words.data, np.append(words.starts, len(words.data)))
        trimmed = pc.ascii_trim(spans, string.punctuation + string.whitespace)

        is_start = np.zeros(len(trimmed) + 1, bool)
        is_start[words.bounds] = True
        merged_offsets = np.flatnonzero(
            np.append(~_spelled_out_mask(trimmed, is_start[:-1]), True)
        )
        is_start[1:] |= np.isin(data[words.stops - 1], list(b".!?"))
        is_start[1:] |= np.isin(data[words.stops], list(b"\r\n"))
        is_sentence_start = (
            ranges(0, np.diff(np.flatnonzero(is_start))) % MAX_SENTENCE_WORDS == 0
        )
        sentence_offsets = counts_to_offsets(is_sentence_start)

        word_bytes, byte_offsets = strings_to_buffer(trimmed)
        encoded = buffer_to_strings(
            word_bytes, byte_offsets[merged_offsets]
        ).dictionary_encode()
        pairs = sorted_unique(
            (sentence_offsets[merged_offsets[:-1] + 1] - 1) << 32
            | encoded.indices.to_numpy()
        )
        return cls(
            encoded.dictionary,
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            sentence_offsets[words.bounds],
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values in each sentence."""
        # Fixed-point rounding makes the sums exact, so they do not depend on the rest of the batch.
        quantized = np.round(word_values * 2**32) / 2**32
        return np.bincount(self.sentence, quantized[self.word], self.text_bounds[-1])

    def leaders(self, scores: np.ndarray, k: int) -> np.ndarray:
        """Return each text's top ``k`` sentence indices by descending score, padded with -1."""
        order = np.append(
            np.lexsort([-scores, counts_to_row_indices(np.diff(self.text_bounds))]), -1
        )
        positions = self.text_bounds[:-1, None] + np.arange(k)
        return order[np.where(positions < self.text_bounds[1:, None], positions, -1)]
