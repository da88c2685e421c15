from collections import Counter

import pytest

import corpus_pipeline
from logweir.llm import recipe, reports
from logweir.llm.__main__ import main
from logweir.llm.frames import stored
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    write_corpus,
)
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = make_random_text(1, 60, 300)
    long_text = make_random_text(2, 4_000, 300)
    clean = [(n, make_random_text(n, 120, 300), "ab"[n % 2]) for n in range(100, 300)]
    # Synthetic low-quality documents, duplicates and documents sharing a passage.
    low_quality = [
        (n, make_random_text(n, 120, 300).replace(" ", "$$$ "), "a")
        for n in range(300, 360)
    ]
    duplicates = [
        (400, long_text, "a"),
        (401, long_text, "b"),
        (402, f"{long_text} ba", "b"),
    ]
    with_passage = [
        (n, f"{make_random_text(n, 99, 300)} {n}\n{passage}", "a") for n in (410, 411)
    ]
    rows = [*clean, *low_quality, *duplicates, *with_passage, (412, passage, "b")]
    data_dir = write_corpus(
        tmp_path, rows, [(n, int(n < 300), 0) for n in range(100, 360, 2)]
    )

    results = [recipe.read(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, deduplicated, trimmed = [
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in results[:4]
    ]
    assert set(raw) - set(filtered) == set(range(300, 360))
    assert set(filtered) - set(deduplicated) == {401, 402}
    assert trimmed == {
        n: text.removesuffix(passage) for n, text in deduplicated.items() if n != 412
    }
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted_rows(results[3], "text", "n_chars")
    )

    mixed = results[4].collect()
    chunks = results[5].collect()
    assert all(row.text == trimmed[row.doc_id] for row in mixed)
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["a"] < 70 and source_counts["b"] > 150
    packed_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert packed_counts == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_of_edge_case_rows(spark, tmp_path, name, stage):
    extra_columns = ["score", "fingerprint", "n_removed", "size", "copies"]
    docs = documents(spark, make_edge_case_rows(), *extra_columns)
    result = stored(
        stage(spark, docs, write_corpus(tmp_path, [], [(3, None, None)])), name
    )
    assert result.dtypes == docs.dtypes and extra_columns_preserved(
        result, *extra_columns
    )
    assert {0, 3, 20, None} <= {row.doc_id for row in result.collect()}


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        reports.toxicity_scores,
        reports.token_counts,
        reports.simhash_groups,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_cli_writes_report(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, "two words")], [])
    main(["token_counts", f"--data={data_dir}", f"--output={tmp_path}/counts"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/counts")) == [
        (1, 9, 2, False)
    ]
