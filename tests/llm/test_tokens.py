"""Test token counting and sequence packing against the tokenizer's output on unsplit texts."""

import json
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from logweir.llm import packing, reports
from logweir.llm.token_counts import (
    TokenCounter,
    find_single_token_texts,
    with_token_counts,
)
from logweir.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    read_stored_rows,
)
from tests.support import collect_sorted_rows

BYTE_LEVEL = Vocabulary.read("byte_bpe_50k.json")
WORD_LEVEL = Vocabulary.read("word_bpe_49k.json")
TOKENIZERS = {
    vocabulary: vocabulary.tokenizer() for vocabulary in (BYTE_LEVEL, WORD_LEVEL)
}

_CHARACTERS = " \n\t\r'.,!<|>_1sA\xe9\xa0\x85\u0301\u2003\u3000\u03a3"
_PARTS = [*_CHARACTERS, "  ", "the", "ll", "<|endoftext|>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.lists(st.sampled_from(_PARTS), max_size=14).map("".join) | st.text()
)


def encode_text(vocabulary: Vocabulary, text: str | None) -> list[int]:
    return TOKENIZERS[vocabulary].encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL], ids=["bytes", "words"])
def tools(request):
    vocabulary = request.param
    single_token_texts = find_single_token_texts(TOKENIZERS[vocabulary])
    return (
        vocabulary,
        Encoder(*astuple(vocabulary)),
        TokenCounter(*astuple(vocabulary), single_token_texts),
    )


@settings(max_examples=400, deadline=None)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_fragment_encoding_and_counts_match_full_text_tokenization(tools, texts):
    vocabulary, encoder, counter = tools
    assert vocabulary.can_cut
    expected = [encode_text(vocabulary, text) for text in texts]
    ids, offsets = encoder(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected
    assert counter(pa.array(texts, pa.string())).to_pylist() == list(map(len, expected))


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    # Synthetic vocabulary: "ab" merges first, so the ("a", "bc") merge never applies.
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("a", "b"), ("b", "c"), ("a", "bc")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = Vocabulary.read("tiny.json", str(tmp_path))
    assert set(find_single_token_texts(vocabulary.tokenizer())) == set(token_to_id) - {
        "abc"
    }
    counts_df = with_token_counts(documents(spark, [(0, "abc bc abc")]), vocabulary)
    assert collect_sorted_rows(counts_df, "n_tokens") == [(5,)]


def test_texts_are_not_split_when_tokenizer_adds_prefix_space(tmp_path):
    definition = json.loads(BYTE_LEVEL.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    fragments, _ = Vocabulary.read("prefixed.json", str(tmp_path)).fragments(
        pa.array(["a, b"])
    )
    assert fragments.to_pylist() == ["a, b"]


def test_token_counts_handle_edge_case_rows_and_preserve_extra_columns(spark):
    counts_df = with_token_counts(
        documents(spark, make_edge_case_rows(), "n_tokens"), BYTE_LEVEL
    )
    expected = Counter(
        (doc_id, len(encode_text(BYTE_LEVEL, text)))
        for doc_id, text in make_edge_case_rows()
    )
    assert Counter(collect_sorted_rows(counts_df, "doc_id", "n_tokens")) == expected
    assert extra_columns_preserved(counts_df)


def test_token_count_report_matches_tokenizer(spark, sample_dir):
    expected = []
    for doc_id, text in sorted(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ):
        count = len(encode_text(BYTE_LEVEL, text))
        expected.append((doc_id, len((text or "").encode()), count, count > 1_024))
    assert collect_sorted_rows(reports.token_counts(spark, sample_dir)) == expected


@pytest.mark.parametrize("window", [1, 7, 16, 100])
def test_segment_tree_best_fit_matches_linear_search(window):
    lengths = np.array(random.Random(window).choices(range(1, window + 1), k=400))
    sequence_ids, offsets = packing.best_fit_decreasing(lengths, window)
    packed_lengths = defaultdict(int)
    for i in np.argsort(-lengths, kind="stable"):
        candidates = [
            used for used in packed_lengths.values() if used + lengths[i] <= window
        ]
        assert (
            offsets[i] == packed_lengths[sequence_ids[i]] == max(candidates, default=0)
        )
        packed_lengths[sequence_ids[i]] += lengths[i]


def get_packed_lengths(pieces: list, window: int) -> list[int]:
    """Return each sequence's token count, asserting no gaps, overlaps or overflow."""
    packed_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == packed_lengths[piece.sequence_id]
        packed_lengths[piece.sequence_id] += piece.length
    assert max(packed_lengths.values()) <= window
    return list(packed_lengths.values())


def expected_pieces(rows: list[tuple], window: int):
    for doc_id, text in rows:
        ids = np.array([*encode_text(WORD_LEVEL, text), 1], "<u4")
        for start in range(0, len(ids), window):
            piece = ids[start : start + window]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def test_packing_edge_case_rows_assigns_each_token_to_exactly_one_piece(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "SLICE_BYTES", 200)
    docs = documents(spark, make_edge_case_rows(), "offset").repartition(3)
    packed_df = packing.pack_documents(
        docs, WORD_LEVEL, end_id=1, window=64, pool_tokens=300
    ).coalesce(1)
    pieces = packed_df.collect()
    actual = [(p.doc_id, p.start, p.length, p.doc_tokens, p.token_ids) for p in pieces]
    assert Counter(actual) == Counter(expected_pieces(make_edge_case_rows(), 64))

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    assert len(sequences) == len(get_packed_lengths(pieces, 64))
    for piece in pieces:
        sequence_bytes = sequences[piece.sequence_id].token_ids
        assert sequence_bytes.startswith(piece.token_ids, 4 * piece.offset)
    for row in sequences.values():
        used = sum(row.piece_lengths)
        assert np.frombuffer(row.token_ids, "<u4")[used:].tolist() == [7] * (64 - used)


def test_packing_report_has_low_padding_and_no_shuffle(spark, sample_dir, capsys):
    report = reports.packed_pieces(spark, sample_dir)
    report.explain()
    assert "Exchange" not in capsys.readouterr().out
    pieces = report.collect()
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 2_048)
    ]
    actual = [(p.doc_id, p.start, p.length, p.doc_tokens, p.ids_crc32) for p in pieces]
    assert sorted(actual) == sorted(expected)
    assert np.mean(get_packed_lengths(pieces, 2_048)) > 0.99 * 2_048
