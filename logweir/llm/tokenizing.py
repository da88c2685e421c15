"""Encode texts with a ``tokenizers`` vocabulary file, using a cache lookup for most words.

A BPE tokenizer splits text into pre-tokens and never merges across them. Texts are therefore split
into *fragments* at guaranteed pre-token boundaries, and each distinct fragment is encoded once.
"""

import json
import os
import re
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logweir.llm.arrays import StringFunctionCache, strings_to_buffer, buffer_to_strings

SLICE_BYTES = 4 << 20

# Pre-splitting is safe for two pre-tokenizers: the standard byte-level one, and this pattern.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_UNSURE, _SPACE, _NEWLINE, _LETTER, _MARK, _OTHER_VISIBLE = range(6)


def _classify_byte(byte: int) -> int:
    """Return a byte's class, or ``_UNSURE`` if it may be in a special token or Unicode whitespace."""
    character = chr(byte)
    if character in "<|>_" or byte in (0xC2, 0xE1, 0xE2, 0xE3):
        return _UNSURE
    if character in string.ascii_letters:
        return _LETTER
    if character in string.punctuation:
        return _MARK
    if character in string.digits or byte >= 0xC0:
        return _OTHER_VISIBLE
    return {" ": _SPACE, "\n": _NEWLINE}.get(character, _UNSURE)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _supports_presplitting(definition: dict) -> bool:
    normalizers = _get_component_steps(definition["normalizer"], "normalizers")
    pre_tokenizers = _get_component_steps(definition["pre_tokenizer"], "pretokenizers")
    for token in definition["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or not re.fullmatch(r"<\|\w+\|>", token["content"]):
            return False
    if pre_tokenizers == [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}]:
        return all(step in _WORD_NORMALIZERS for step in normalizers)
    return pre_tokenizers == [_BYTE_LEVEL | {"use_regex": True}] and not normalizers


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, so the file is only needed on the submitting machine."""

    definition: str
    can_cut: bool

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load ``filename`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
        return cls(definition, _supports_presplitting(json.loads(definition)))

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return fragments that can be encoded independently, and each text's fragment offsets.

        Texts are left unsplit if the tokenizer is not known to support pre-splitting.
        """
        data, text_offsets = strings_to_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.can_cut:
            byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
            previous_classes = np.roll(byte_classes, 1) * ~is_boundary[:-1]
            next_is_visible = (np.roll(byte_classes, -1) >= _LETTER) & ~is_boundary[1:]
            ends_line = (byte_classes == _NEWLINE) & (previous_classes >= _LETTER)
            ends_word = (byte_classes == _MARK) & (previous_classes == _LETTER)
            is_boundary[:-1] |= (
                (byte_classes == _SPACE) & next_is_visible | ends_word | ends_line
            )
            is_boundary[1:] |= ends_line & next_is_visible
        boundaries = np.flatnonzero(is_boundary)
        return buffer_to_strings(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )


class Encoder:
    """A caching encoder that matches the tokenizer's full-text ids, without adding special tokens."""

    def __init__(self, definition: str, can_presplit: bool):
        self._vocabulary = Vocabulary(definition, can_presplit)
        encode = self._vocabulary.tokenizer().encode

        def encode_fragments(fragments: pa.Array) -> pa.Array:
            ids = [
                encode(text, add_special_tokens=False).ids
                for text in fragments.to_pylist()
            ]
            return pa.array(ids, pa.list_(pa.uint32()))

        self._ids_of = StringFunctionCache(encode_fragments)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        fragments, fragment_offsets = self._vocabulary.fragments(texts)
        ids = self._ids_of(fragments)
        # Arrow's allocator would otherwise hold on to the lookup's hash tables.
        pa.default_memory_pool().release_unused()
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[fragment_offsets]
