import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from logweir.llm import reports
from logweir.llm.substrings import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
    with_prefixes,
)
from logweir.llm.suffix_trees import Subtree
from logweir.session import defaults
from logweir.sql import build_query
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force(rows: list[tuple], window: int) -> Counter:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    results = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[
            doc_id,
            len(words),
            len(removed_positions),
            remaining_words,
            frozenset(removed_positions),
        ] += 1
    return results


def outcome(rows: list) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(split_words(row.text)),
            frozenset(pos for span in row.removed_spans for pos in range(*span)),
        )
        for row in rows
    )


@pytest.mark.parametrize(
    "window, group_suffixes", [(1, 50), (12, 8), (35, 30), (35, 50_000)]
)
def test_dedup_matches_brute_force_for_any_suffix_tree_partitioning(
    spark, window, group_suffixes
):
    rng = random.Random(window)
    shared_words = make_random_text(0, 300).split()
    texts = [make_random_text(n, 80, vocabulary=2) for n in range(30)] + [
        "la " * 36,
        "x y " * 40,
        "lo " * 35,
    ]
    for n in range(60):
        start = rng.randrange(260)
        excerpt = " ".join(
            shared_words[start : start + rng.choice([11, 12, 34, 35, 36, 70])]
        )
        texts.append(
            f"{make_random_text(100 + n, rng.randrange(50))}\n{excerpt}\t{make_random_text(200 + n, 30)}"
        )
        texts.append(
            f"{make_random_text(300 + n, 20)} {make_random_text(1, rng.choice([30, 50]))} {make_random_text(400 + n, 9)}"
        )
    rows = list(enumerate(texts))
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, rows), SubstringDedupConfig(window, group_suffixes)
    )
    assert outcome(deduplicated_df.collect()) == brute_force(rows, window)


def test_dedup_handles_edge_case_rows_and_preserves_extra_columns(spark):
    docs = documents(
        spark, make_edge_case_rows(), "suffixes", "unique", "cut", "n_words"
    )
    deduplicated_df = remove_duplicate_substrings(docs).cache()
    assert outcome(deduplicated_df.collect()) == brute_force(make_edge_case_rows(), 35)
    assert extra_columns_preserved(deduplicated_df, "suffixes", "unique", "cut")
    assert set(
        collect_sorted_rows(deduplicated_df.filter("n_removed = 0"), "doc_id", "text")
    ) < set(make_edge_case_rows())


def test_dedup_preserves_surrounding_whitespace_and_runs_a_single_pass(spark):
    rows = [(0, " a\n\nx y  z\tb c "), (1, "x\ny z"), (2, "a b c")]
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, rows), SubstringDedupConfig(window=3)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (0, " a\n\nb c "),
        (1, ""),
        (2, "a b c"),
    ]


def test_prefixes_are_extended_only_for_oversized_groups(spark):
    suffix_counts = {
        0x01AA00: 6,
        0x01BB00: 4,
        0x02AA01: 6,
        0x02AA02: 6,
        0x02BB00: 2,
        0x030000: 11,
    }
    heads_df = spark.createDataFrame(
        [(h << 40, n) for h, n in suffix_counts.items()], ["head", "suffixes"]
    )
    actual = collect_sorted_rows(
        with_prefixes(heads_df, SubstringDedupConfig(group_suffixes=10)),
        "head",
        "prefix",
    )
    assert [prefix for _, prefix in actual] == [
        "01",
        "01",
        "02AA01",
        "02AA02",
        "02BB",
        None,
    ]


def test_subtree_paths_share_nodes_along_common_prefix():
    tree = Subtree.build(
        np.array([[1, 2, 3], [0, 2, 3], [1, 2, 0], [1, 2, 3]], np.int32)
    )
    assert [len(set(tree.nodes_at(depth))) for depth in range(4)] == [1, 2, 2, 3]
    assert tree.nodes_at(3)[0] == tree.nodes_at(3)[3]


def test_repeated_passages_report_matches_sql_and_shuffles_text_once(
    spark, sample_dir, capsys
):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report = reports.repeated_passages(spark, sample_dir)
        actual = sorted(map(tuple, report.collect()))
    assert actual == sorted(connection.sql(build_query("repeated_passages")).fetchall())
    report.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("struct<doc_id:bigint,text") == 1
