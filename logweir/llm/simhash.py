"""Near-duplicate detection with SimHash (Charikar, 2002) and exact Hamming distance search.

Fingerprints are deduplicated, then bucketed by several bit masks, chosen so that any two within the
distance threshold share a bucket (Manku, Jain and Das Sarma, 2007). Each bucket is compared using
bit slicing and reduced locally to a spanning forest, so no step materializes all pairs of a large
group. The forests are then merged into connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logweir.llm.bit_slices import find_spanning_edges
from logweir.llm.frames import SaltedGroups, row_key, stored, make_text_udf
from logweir.operators.graphs import connected_components
from logweir.operators.ranking import top_n_per_group
from logweir.session import register_package_pickle_by_value

_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most ``max_distance`` bits.

    The last two settings affect only performance. A bucket is keyed by ``key_parts`` out of
    ``max_distance + key_parts`` parts of the fingerprint; higher values give more, smaller buckets.
    A bucket larger than ``tile_size`` is split into tiles, compared pairwise in separate tasks.
    """

    shingle_words: int = 3
    max_distance: int = 3
    key_parts: int = 2
    tile_size: int = 4_096

    def of_text(self, text: bytes) -> int:
        """Return the fingerprint of a UTF-8 text as a signed 64-bit integer."""
        words = text.lower().split()
        shifted = [
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a ``bigint`` column with the bits set in over half of the XXH64 shingle hashes.

        Only ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle.
        Null texts and texts without words have the fingerprint 0.
        """

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(self.of_text, texts.cast(pa.binary()).to_pylist()), pa.int64()
            )

        return make_text_udf(fingerprint_batch, "bigint")(text)

    def key_masks(self) -> list[int]:
        """Return signed bit masks such that any two matching fingerprints agree on at least one."""
        num_parts = self.max_distance + self.key_parts
        part_masks = [
            sum(1 << bit for bit in range(part, 64, num_parts))
            for part in range(num_parts)
        ]
        masks = [sum(subset) for subset in combinations(part_masks, self.key_parts)]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_cells(fingerprints: DataFrame, rules: SimHash) -> DataFrame:
    """Replicate distinct fingerprints into bounded cells so each matching pair shares a ``cell``."""
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in rules.key_masks()
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    buckets = SaltedGroups(bucketed, "bucket", ["fingerprint"])
    candidates = buckets.join(buckets.summarize(size=F.count("*")).filter("size > 1"))
    num_tiles = F.ceil(F.col("size") / rules.tile_size)
    tile_id = F.pmod(F.xxhash64("fingerprint"), num_tiles)
    tile_pairs = candidates.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    cell = F.xxhash64("bucket", F.least(tile_id, "other"), F.greatest(tile_id, "other"))
    return tile_pairs.select(cell.alias("cell"), "fingerprint")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows so that no cell spans two batches. The input must be sorted by cell."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def cluster_fingerprints(
    fingerprints: DataFrame, rules: SimHash = SimHash()
) -> DataFrame:
    """Return the ``component`` of each ``fingerprint`` that has a match. Input must be distinct."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, values in _rebatch_by_cell(batches):
            a, b = find_spanning_edges(
                values.view(np.uint64), cells, rules.max_distance
            )
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    register_package_pickle_by_value()
    cells = (
        _assign_cells(fingerprints, rules)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    edges = stored(
        cells.mapInArrow(find_edges, "a bigint, b bigint").distinct(), "simhash-links"
    )
    return connected_components(edges).toDF("fingerprint", "component")


def _group_by_fingerprint(
    docs: DataFrame, rules: SimHash
) -> tuple[SaltedGroups, DataFrame]:
    """Return the rows grouped by fingerprint, and each group's ``first`` row and ``component``."""
    id_hash, text_hash = row_key()
    row = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.col("doc_id").alias("doc_id"),
        id_hash.alias("id_hash"),
        text_hash.alias("text_hash"),
    )
    hashed = docs.select(
        row.alias("row"), rules.fingerprint("text").alias("fingerprint")
    )
    by_fingerprint = SaltedGroups(stored(hashed, "simhashes"), "fingerprint", ["row"])
    fingerprints = stored(
        by_fingerprint.summarize(first=F.min("row")), "simhash-classes"
    )
    clustered = fingerprints.join(
        cluster_fingerprints(fingerprints, rules), "fingerprint", "left"
    )
    return by_fingerprint, clustered.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, rules: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Texts without words are matched like any other, and duplicate rows are preserved. Rows with null
    ids are matched too, but ``component_id`` is null only if every id in the group is null. Other
    columns are ignored.
    """
    by_fingerprint, clustered = _group_by_fingerprint(docs, rules)
    by_component = SaltedGroups(clustered, "component", ["fingerprint"])
    labeled = by_component.join(
        by_component.summarize(component_id=F.min("first.doc_id"))
    )
    return by_fingerprint.join(labeled).select(
        "row.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, rules: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest ``doc_id``. All columns are preserved."""
    _, clustered = _group_by_fingerprint(docs, rules)
    join_keys = ["id_hash", "text_hash"]
    representatives = clustered.groupBy("component").agg(F.min("first").alias("first"))
    keyed_docs = docs.select(*row_key(), F.struct("*")).toDF(*join_keys, "row")
    deduplicated = top_n_per_group(keyed_docs, join_keys, join_keys, 1)
    return deduplicated.join(
        representatives.select("first.*"), join_keys, "semi"
    ).select("row.*")
