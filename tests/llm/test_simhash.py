import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from logweir.llm import bit_slices, reports, simhash
from logweir.llm.simhash import SimHash
from logweir.session import defaults
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    split_words,
)
from tests.support import collect_sorted_rows


def fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(hashes: list[int], radius: int = 3) -> list[frozenset]:
    """Return each hash's connected component as indexes, linking within Hamming ``radius``."""
    array = np.array(hashes, np.uint64)
    reachable = np.bitwise_count(array[:, None] ^ array) <= radius
    while not np.array_equal(
        expanded := reachable.astype("f") @ reachable.astype("f") > 0, reachable
    ):
        reachable = expanded
    return [frozenset(np.flatnonzero(row).tolist()) for row in reachable]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    hashes = [fingerprint(text) for _, text in rows]
    return [
        (
            doc_id,
            value,
            min({rows[member][0] for member in members} - {None}, default=None),
        )
        for (doc_id, _), value, members in zip(rows, hashes, components(hashes))
    ]


def make_near_duplicate_hashes(count: int) -> list[int]:
    """Generate distinct hashes in chains and clusters, at Hamming distances near the threshold."""
    rng = random.Random(count)
    hashes = {0: None, 2**64 - 1: None}
    while len(hashes) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 30]))
        )
        hashes[rng.choice(list(hashes)) ^ flip_mask] = None
    return list(hashes)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9, 64])
def test_bit_sliced_pairs_match_popcount_reference(radius):
    hashes = make_near_duplicate_hashes(300) + [0]
    cells = np.repeat(range(5), [1, 2, 63, 64, 171])
    hashes[-2] = 0
    pair_batches = bit_slices.iter_near_pairs(
        np.array(hashes, np.uint64), cells, radius
    )
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (a, b)
        for a in range(len(hashes))
        for b in range(a + 1, len(hashes))
        if cells[a] == cells[b] and (hashes[a] ^ hashes[b]).bit_count() <= radius
    ]


def test_large_clique_reduces_to_spanning_tree():
    hashes = np.array([1 << a | 1 << b for a in range(64) for b in range(a)], np.uint64)
    endpoints = bit_slices.find_spanning_edges(hashes, np.zeros(len(hashes)), 4)
    assert len(endpoints[0]) == len(hashes) - 1 and len(set(endpoints[1])) == 1


@pytest.mark.parametrize(
    "rules", [SimHash(tile_size=16), SimHash(max_distance=2, key_parts=1)]
)
def test_clustering_preserves_edges_across_buckets_tiles_and_batches(spark, rules):
    hashes = make_near_duplicate_hashes(600)
    signed_hashes = np.array(hashes, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(zip(signed_hashes)), "fingerprint bigint"
    )
    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        component_by_hash = dict(
            simhash.cluster_fingerprints(fingerprints_df, rules).collect()
        )
    groups = {
        frozenset(
            i
            for i, value in enumerate(signed_hashes)
            if component_by_hash.get(value) == component
        )
        for component in set(component_by_hash.values())
    }
    assert groups == {
        group for group in components(hashes, rules.max_distance) if len(group) > 1
    }


def test_simhash_report_matches_brute_force(spark, sample_dir):
    expected = expected_groups(
        sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]
    assert (
        collect_sorted_rows(reports.simhash_groups(spark, sample_dir)) == expected_hex
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    near_duplicates = [(40 + n, f"{make_random_text(9, 3_000)} {n}") for n in range(5)]
    rows = [*make_edge_case_rows(), (None, make_random_text(1, 60)), *near_duplicates]
    docs = documents(spark, rows, "fingerprint")
    groups = simhash.find_near_duplicate_groups(docs).collect()
    assert Counter((a, b % 2**64, c) for a, b, c in groups) == Counter(
        expected_groups(rows)
    )

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and extra_columns_preserved(
        deduplicated_df, "fingerprint"
    )
    expected_ids = [None, -5, 0, 3, 4, 5, 6, 7, 20, 21, 30, 30, 40]
    assert [
        doc_id for doc_id, in collect_sorted_rows(deduplicated_df, "doc_id")
    ] == expected_ids
