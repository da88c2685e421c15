import numpy as np
import pyarrow as pa
import pytest

from logweir.llm.fingerprints import MinHash, densify
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)


def jaccard(left: str, right: str) -> float:
    def get_shingles(text: str) -> set:
        words = split_words(text)
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    return len(get_shingles(left) & get_shingles(right)) / len(
        get_shingles(left) | get_shingles(right)
    )


def estimate_similarities(spark, minhash: MinHash, pairs: list[tuple]) -> list[float]:
    texts = spark.createDataFrame(pairs, "a string, b string")
    fingerprints = texts.select(
        *[minhash.fingerprint(column).alias(column) for column in "ab"]
    )
    return [
        row[0] for row in fingerprints.select(minhash.similarity("a", "b")).collect()
    ]


@pytest.mark.parametrize(
    "bits, words", [(1, 600), (2, 30), (4, 12), (4, 3_000), (8, 100)]
)
def test_jaccard_estimates_are_unbiased_for_sparse_and_dense_bins(spark, bits, words):
    pairs = [
        tuple(
            f"{make_random_text(n, words)} {make_random_text(1_000 * side + n, words * n // 200)}"
            for side in (1, 2)
        )
        for n in range(200)
    ]
    errors = np.array(estimate_similarities(spark, MinHash(bits=bits), pairs)) - [
        jaccard(*p) for p in pairs
    ]
    assert abs(errors.mean()) < 0.015
    assert errors.std() < 0.06


def test_similarity_of_equal_empty_short_and_unrelated_texts(spark):
    pairs = [
        ("A  b\nc", "a b c"),
        (None, " "),
        ("a b", "a b c"),
        ("", "a"),
        ("a b", "b a"),
    ]
    same, both_empty, *unrelated = estimate_similarities(spark, MinHash(), pairs)
    assert same == both_empty == 1
    assert all(0 <= estimate < 0.08 for estimate in unrelated)


def test_similarity_is_null_for_null_fingerprint(spark):
    fingerprints = spark.createDataFrame([(bytes(128), None)], "a binary, b binary")
    assert fingerprints.select(MinHash().similarity("a", "b")).first()[0] is None


def test_fingerprint_depends_only_on_full_text(spark):
    minhash = MinHash()
    fingerprints = documents(spark, make_edge_case_rows()).select(
        "text", minhash.fingerprint("text")
    )
    for text, fingerprint in fingerprints.collect():
        assert len(fingerprint) == 128
        assert (
            minhash.of_batch(pa.array([*["tiny"] * 300, text or ""]))[-1].as_py()
            == fingerprint
        )
    prefix = make_random_text(0, 60_000)
    assert (
        estimate_similarities(
            spark, minhash, [(prefix, f"{prefix} {make_random_text(1, 60_000)}")]
        )[0]
        < 0.6
    )


def test_densify_fills_empty_bins_uniformly_from_non_empty_bins():
    minima = np.full((1, 256), 2**64 - 1, np.uint64)
    minima[0, :4] = range(4)
    dense = densify(minima)[0]
    assert dense[:4].tolist() == [0, 1, 2, 3]
    assert np.bincount(dense.astype(int)).min() > 40


def test_rejects_unsupported_bit_width():
    with pytest.raises(ValueError, match="bits"):
        MinHash(bits=3)
