"""Exact token counting that runs BPE merges only where needed.

A vocabulary entry does not always encode to one token, because the merge rules may never produce
it. Each entry is therefore encoded once before the job to find those that round-trip to a single
token. A pre-token that matches one of them counts as 1. Only the others go through BPE merging,
once per distinct value per worker.
"""

from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from logweir.llm.arrays import StringFunctionCache, counts_to_offsets
from logweir.llm.frames import WorkerSingleton, make_text_udf
from logweir.llm.tokenizing import SLICE_BYTES, Vocabulary


def find_single_token_texts(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each text that encodes to a single token on its own to its vocabulary entry."""
    single_tokens = {}
    for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        text = tokenizer.decode([token_id])
        if tokenizer.encode(text, add_special_tokens=False).ids == [token_id]:
            single_tokens[text] = token
    return single_tokens


class _FragmentTokenCounter:
    """Counts tokens, one pre-token at a time, in fragments that miss the single-token lookup."""

    def __init__(self, tokenizer: Tokenizer, single_token_entries: set[str]):
        self._tokenizer = tokenizer
        self._whole = single_token_entries
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._splitter = (
            None if tokenizer.normalizer is not None else tokenizer.pre_tokenizer
        )
        self._merge = tokenizer.model.tokenize

    def _count(self, text: str) -> int:
        if self._splitter is None or any(token in text for token in self._special):
            return len(self._tokenizer.encode(text, add_special_tokens=False))
        pre_tokens = self._splitter.pre_tokenize_str(text)
        return sum(
            1 if word in self._whole else len(self._merge(word))
            for word, _ in pre_tokens
        )

    def __call__(self, fragments: pa.Array) -> pa.Array:
        return pa.array(map(self._count, fragments.to_pylist()), pa.int32())


class TokenCounter:
    """Counts the tokens of each text in a batch."""

    def __init__(
        self, definition: str, can_presplit: bool, single_tokens: dict[str, str]
    ):
        self._vocabulary = Vocabulary(definition, can_presplit)
        self._whole = pa.array(list(single_tokens), pa.large_string())
        self._merged = StringFunctionCache(
            _FragmentTokenCounter(
                self._vocabulary.tokenizer(), set(single_tokens.values())
            ),
            24 << 20,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        fragments, offsets = self._vocabulary.fragments(texts)
        needs_merging = pc.invert(pc.is_in(fragments, self._whole))
        counts = np.ones(len(fragments), np.int32)
        counts[np.asarray(needs_merging)] = self._merged(
            fragments.filter(needs_merging)
        )
        return pa.array(np.diff(counts_to_offsets(counts)[offsets]))


def with_token_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    precomputed_tokens: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text``, without a shuffle.

    No BOS or EOS token is added, and a special token's string inside a text counts as that token.
    A null or empty text has 0 tokens. Every row is counted independently, including duplicates.
    Pass ``precomputed_tokens`` to reuse a result of ``find_single_token_texts``, which takes about
    a second to compute.
    """
    single_tokens = precomputed_tokens or find_single_token_texts(
        vocabulary.tokenizer()
    )
    counter = WorkerSingleton(
        docs.sparkSession, TokenCounter, *astuple(vocabulary), single_tokens
    )
    count_tokens = make_text_udf(
        lambda texts: counter.get()(texts), "bigint", SLICE_BYTES
    )
    return docs.withColumn("n_tokens", count_tokens("text"))
