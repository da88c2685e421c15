import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm.arrays import StringFunctionCache, iter_slices
from logweir.llm.frames import SaltedGroups
from logweir.llm.words import Words, normalize_whitespace, word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words


@settings(deadline=None)
@given(st.lists(st.text("ab\x00\xe9\xa0 \n\x0b", max_size=40), min_size=1, max_size=6))
def test_words_and_hashes_are_consistent_with_reference_split(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.data[a:b].decode() for a, b in zip(words.starts, words.stops)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_spark_word_splitting_matches_reference(spark):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    actual_df = docs.select("text", word_count("text"), normalize_whitespace("text"))
    for text, count, normalized in actual_df.collect():
        assert (count, normalized) == (
            len(split_words(text)),
            " ".join(split_words(text)),
        )


def test_slices_cover_all_texts_and_have_bounded_size():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fgh", "ijklm", "n"])
    batches = [texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 5)]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(filter(None, batch[:-1]))) < 5 for batch in batches)


def test_cache_computes_each_key_once_until_full():
    computed_keys = []

    def compute_lengths(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.array(map(len, keys.to_pylist()), pa.int64())

    cache = StringFunctionCache(compute_lengths, max_bytes=100)
    for keys in (["a", "bb", "a"], ["bb", "c" * 99], ["a"]):
        assert cache(pa.array(keys, pa.large_string())).to_pylist() == list(
            map(len, keys)
        )
    assert computed_keys == ["a", "bb", "c" * 99, "a"]


def test_salted_join_uses_many_salts_for_hot_key_and_one_for_unique_keys(spark):
    skewed_df = spark.range(6_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    groups = SaltedGroups(skewed_df, "key", ["id"])
    summaries = groups.summarize()
    salt_counts = np.array(
        [len(row.key_salts) for row in summaries.orderBy("key").collect()]
    )
    assert salt_counts[0] > 500 and (salt_counts[1:] == 1).all()
    assert groups.join(summaries).count() == 6_000
