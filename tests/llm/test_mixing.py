import math
import random
from collections import Counter, defaultdict

import pytest

from logweir.llm import mixing, recipe, reports
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    split_words,
)
from tests.support import collect_sorted_rows


def allocate_targets(sizes: dict, weights: dict) -> dict:
    targets, uncapped = {}, set(sizes)
    while uncapped:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in set(sizes) - uncapped
        )
        for source in uncapped:
            targets[source] = (
                remaining_budget
                * weights[source]
                / sum(weights[name] for name in uncapped)
            )
        over_cap = {
            source for source in uncapped if targets[source] > 3 * sizes[source]
        }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped = uncapped - over_cap if over_cap else set()
    return targets


def assert_valid_mixture(input_rows: list[tuple], report_rows: list[tuple]) -> None:
    """Validate a mixture report against (id, text, source) rows. Both must be sorted by id."""
    rows_by_source = defaultdict(list)
    for (doc_id, text, source), row in zip(input_rows, report_rows, strict=True):
        assert row[:2] == (doc_id, len(split_words(text)))
        rows_by_source[source].append(row[1:])
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    totals = {
        source: sum(size for size, *_ in rows_by_source[source])
        for source in rows_by_source
    }
    targets = allocate_targets(
        totals, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    for source, target in targets.items():
        rate = target / (totals[source] or 1)
        for size, source_size, reported_target, sampled_words in rows_by_source[source]:
            assert (source_size, reported_target) == (
                totals[source],
                pytest.approx(target),
            )
            assert sampled_words in (size * math.floor(rate), size * math.ceil(rate))
        sizes, *_, sampled_words = zip(*rows_by_source[source])
        assert abs(sum(sampled_words) - target) <= max(sizes)


def test_source_mix_report_meets_all_targets(spark, sample_dir):
    rows = sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text", "source"))
    assert_valid_mixture(
        rows, collect_sorted_rows(reports.source_mix(spark, sample_dir))
    )


def test_upsampling_caps_cascade_and_mix_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    counts = {"hot": 900, "\uff5e": 4, "\U0001f600": 110, "": 200, None: 30, "Z": 65}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, make_random_text(n, rng.choice([0, 5, 5, 5, 9, 40])), source)
        for n, source in enumerate(sources)
    ]
    rows.append((len(rows), None, "wordless"))
    docs = documents(spark, rows, "target")

    def run_mix(num_partitions: int, seed: int = 0) -> list[tuple]:
        weights = recipe.assign_cyclic_weights(docs)
        with_copies = mixing.with_copy_counts(
            docs.repartition(num_partitions), weights, seed=seed
        )
        report = with_copies.selectExpr("*", "size * copies AS taken")
        return collect_sorted_rows(
            report, "doc_id", "size", "source_size", "target", "taken"
        )

    actual = run_mix(1)
    assert_valid_mixture(rows, actual)
    assert actual == run_mix(7) != run_mix(7, seed=1)


def test_mix_replicates_edge_case_rows_unchanged_and_drops_unweighted_sources(spark):
    included_rows = [(doc_id, text, "wanted") for doc_id, text in make_edge_case_rows()]
    excluded_rows = [(99, "a " * 10**6, "other"), (98, "b", None)]
    docs = documents(spark, included_rows + excluded_rows, "size", "copies")
    weights = spark.createDataFrame(
        [("wanted", 1.0), (None, -1.0)], ["source", "weight"]
    )
    mixed = mixing.mix(docs, weights, max_copies=2).cache()
    assert mixed.columns == docs.columns and extra_columns_preserved(
        mixed, "size", "copies"
    )
    assert Counter(collect_sorted_rows(mixed, "doc_id", "text", "source")) == Counter(
        included_rows * 2
    )


def test_duplicate_rows_are_sampled_individually(spark):
    docs = documents(spark, [(1, "a b", "only")] * 1_000)
    assert (
        mixing.mix(docs, recipe.assign_cyclic_weights(docs), share=0.25).count() == 250
    )
