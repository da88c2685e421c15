"""Remove every substring that occurs more than once, using a prefix-partitioned suffix tree.

As in ERA (Mansour et al., 2011), the tree is partitioned vertically and text is materialized late:

1. List the suffixes with a short hash of their first words (the head). A suffix with a unique head
   is a leaf near the root and needs no further processing.
2. Extend the prefixes of the remaining suffixes until each prefix group fits in memory.
3. Fetch those suffixes' words, build each group's subtree, and find duplicates at its deep nodes.
4. Return the unique windows. All other windows of those suffixes are duplicates, so copies of a
   common passage can be aggregated early without tracking their positions.

Hashes only partition suffixes. Duplicates are found by comparing words, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from logweir.llm.arrays import (
    counts_to_offsets,
    strings_to_buffer,
    ranges,
    find_run_offsets,
    iter_slices,
)
from logweir.llm.frames import SaltedGroups, row_key, stored
from logweir.llm.suffix_trees import (
    MAX_HEAD_WORDS,
    find_anchored_suffixes,
    find_unique_windows,
)
from logweir.llm.words import Words
from logweir.session import register_package_pickle_by_value

_KEY_COLUMNS = ["id_hash", "text_hash"]
_KEY_SCHEMA = "id_hash bigint, text_hash bigint"
_SUFFIX_SCHEMA = f"{_KEY_SCHEMA}, head bigint, first int, lead int, windows int"
_LEAF_SCHEMA = f"{_KEY_SCHEMA}, first bigint, prefix string, lead bigint, excerpt binary, copies bigint"
_UNIQUE_WINDOWS_SCHEMA = f"{_KEY_SCHEMA}, unique array<bigint>"
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "kept": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    ``window`` is the minimum duplicate length in words. ``group_suffixes`` is the maximum number
    of suffixes that a task holds in memory at a time.
    """

    window: int = 35
    group_suffixes: int = 50_000

    @property
    def head_words(self) -> int:
        return min(MAX_HEAD_WORDS, self.window)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_slices(batch["text"], _SLICE_BYTES)
    )


def _extract_suffixes(rules: SubstringDedupConfig, batches: Iterator[pa.RecordBatch]):
    for docs in _split_batches(batches):
        words = Words.of(docs["text"].fill_null(""))
        suffixes = find_anchored_suffixes(words, rules.window, rules.head_words)
        rows = suffixes.pop("text")
        yield pa.record_batch(
            {name: docs[name].take(rows) for name in _KEY_COLUMNS} | suffixes
        )


def with_prefixes(heads: DataFrame, rules: SubstringDedupConfig) -> DataFrame:
    """Add to each ``head`` the shortest ``prefix`` whose total ``suffixes`` fit in one group.

    The prefix is null for a head that exceeds the group size limit by itself.
    """
    within_limit = F.col("suffixes") <= rules.group_suffixes
    assigned = [
        heads.where(~within_limit).withColumn("prefix", F.lit(None).cast("string"))
    ]
    pending = heads.where(within_limit)
    for length in range(1, rules.head_words + 1):
        pending = pending.withColumn(
            "prefix", F.lpad(F.hex("head"), 16, "0").substr(1, 2 * length)
        )
        sizes = pending.groupBy("prefix").agg(F.sum("suffixes").alias("suffixes"))
        oversized_prefixes = stored(sizes.where(~within_limit), "crowded-prefixes")
        assigned.append(pending.join(oversized_prefixes, "prefix", "anti"))
        if oversized_prefixes.isEmpty():
            break
        pending = pending.join(oversized_prefixes, "prefix", "semi")
    return reduce(DataFrame.unionByName, assigned)


def _find_candidate_suffixes(
    keyed_docs: DataFrame, rules: SubstringDedupConfig
) -> DataFrame:
    """Collect each document's ``suffixes`` that have a non-unique head, with their group prefixes."""
    all_suffixes = keyed_docs.select(*_KEY_COLUMNS, "text").mapInArrow(
        partial(_extract_suffixes, rules), _SUFFIX_SCHEMA
    )
    by_head = SaltedGroups(stored(all_suffixes, "suffixes"), "head", _KEY_COLUMNS)
    shared_heads = stored(
        by_head.summarize(suffixes=F.count("*")).where("suffixes > 1"), "heads"
    )
    candidates = by_head.join(with_prefixes(shared_heads, rules))
    suffixes = F.collect_set(F.struct("first", "lead", "windows", "prefix")).alias(
        "suffixes"
    )
    return stored(candidates.groupBy(*_KEY_COLUMNS).agg(suffixes), "open-suffixes")


def _fetch_leaves(window: int, oversized: bool, batches: Iterator[pa.RecordBatch]):
    """Yield suffix excerpts, pre-aggregating duplicates within each batch.

    ``oversized`` selects suffixes with a null prefix instead of those in a prefix group.
    """
    column_names = [field.split()[0] for field in _LEAF_SCHEMA.split(",")]
    for docs in _split_batches(batches):
        texts = docs["text"].cast(pa.binary()).to_pylist()
        counts = docs["suffixes"].value_lengths().fill_null(0).to_pylist()
        fields = docs["suffixes"].flatten().flatten()
        suffixes = zip(
            *(field.to_numpy(zero_copy_only=False).tolist() for field in fields)
        )
        leaves = {}
        for text, count, *key in zip(
            texts, counts, *docs.select(_KEY_COLUMNS).to_pydict().values()
        ):
            selected = [
                suffix
                for suffix in islice(suffixes, count)
                if (suffix[-1] is None) == oversized
            ]
            words = text.split() if selected else []
            for first, lead, windows, prefix in selected:
                excerpt = b" ".join(words[first : first + windows + window - 1])
                leaves.setdefault(
                    (lead, excerpt), [*key, first, prefix, lead, excerpt, 0]
                )[-1] += 1
        if leaves:
            columns = dict(zip(column_names, zip(*leaves.values())))
            yield pa.record_batch(
                columns | {"prefix": pa.array(columns["prefix"], pa.string())}
            )


def _find_unique_in_subtrees(leaves: DataFrame, window: int) -> DataFrame:
    def find_unique_in_group(group: pa.Table) -> pa.Table:
        leads = group["lead"].to_numpy().astype(np.int32)
        occurrence_counts = group["copies"].to_numpy()
        rows, window_indices = find_unique_windows(
            group["excerpt"].combine_chunks(), leads, occurrence_counts, window
        )
        offsets = find_run_offsets(rows)
        starts = pa.ListArray.from_arrays(
            offsets, group["first"].to_numpy()[rows] + window_indices
        )
        return (
            group.select(_KEY_COLUMNS)
            .take(rows[offsets[:-1]])
            .append_column("unique", starts)
        )

    return leaves.groupBy("prefix").applyInArrow(
        find_unique_in_group, _UNIQUE_WINDOWS_SCHEMA
    )


def _find_unique_in_oversized_heads(leaves: DataFrame, window: int) -> DataFrame:
    """Find unique windows by grouping on the full window text, which reduces a subtree to a count."""

    def aggregate_by_excerpt(df: DataFrame) -> DataFrame:
        location = F.min(F.struct(*_KEY_COLUMNS, "first")).alias("place")
        counts = df.groupBy("excerpt").agg(F.sum("copies").alias("copies"), location)
        return counts.select("excerpt", "copies", "place.*")

    tokenized = aggregate_by_excerpt(leaves).withColumn(
        "words", F.split(F.col("excerpt").cast("string"), " ")
    )
    exploded = tokenized.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.size("words") - window))
    )
    excerpt = F.array_join(F.slice("words", F.col("number") + 1, window), " ")
    windows = exploded.withColumns(
        {"excerpt": excerpt, "first": F.col("first") + F.col("number")}
    )
    return (
        aggregate_by_excerpt(windows)
        .where("copies = 1")
        .select(*_KEY_COLUMNS, F.array("first").alias("unique"))
    )


def _merge_windows_into_spans(
    starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows into span starts and stops. ``starts`` must be sorted."""
    gaps = np.flatnonzero(np.diff(starts) > window)
    return starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + window


def _remove_duplicate_spans(
    texts: pa.Array, suffixes: pa.Array, unique_starts: pa.Array, window: int
) -> pa.Array:
    """Remove the windows anchored by ``suffixes``, except those in ``unique_starts``.

    ``kept`` is null for texts with nothing removed.
    """
    words, (data, text_offsets) = Words.of(texts), strings_to_buffer(texts)

    def to_batch_indices(lists: pa.Array, word_indices: pa.Array) -> np.ndarray:
        counts = lists.value_lengths().fill_null(0).to_numpy()
        return np.repeat(words.bounds[:-1], counts) + word_indices.to_numpy()

    first_starts, _, window_counts, _ = suffixes.flatten().flatten()
    is_duplicate = np.zeros(len(words.starts), bool)
    is_duplicate[
        ranges(to_batch_indices(suffixes, first_starts), window_counts.to_numpy())
    ] = True
    is_duplicate[to_batch_indices(unique_starts, unique_starts.flatten())] = False

    defaults = {"n_removed": 0, "removed_spans": []}
    results = [defaults | {"n_words": count} for count in words.counts.tolist()]
    for row in np.flatnonzero(np.diff(counts_to_offsets(is_duplicate)[words.bounds])):
        word_slice = slice(*words.bounds[row : row + 2])
        starts, stops = _merge_windows_into_spans(
            np.flatnonzero(is_duplicate[word_slice]), window
        )
        begin, end = text_offsets[row : row + 2]
        offsets = np.append(words.starts[word_slice], end)
        retained_ranges = zip([begin, *offsets[stops]], [*offsets[starts], end])
        results[row] |= {
            "kept": b"".join(data[start:stop] for start, stop in retained_ranges),
            "n_removed": int((stops - starts).sum()),
            "removed_spans": list(zip(starts.tolist(), stops.tolist())),
        }
    return pa.array(results, _DEDUP_RESULT_TYPE)


def remove_duplicate_substrings(
    docs: DataFrame, rules: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from each ``text`` every word covered by a window that occurs more than once.

    Duplicates are detected in the original input, and all occurrences are removed, including those
    within one document. Each word is removed with its trailing whitespace; the rest of the text is
    unchanged. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, which holds
    half-open ``[start, stop)`` ranges of word indices.

    Every row is returned. Null texts and those shorter than the window are unchanged. Duplicate
    rows count as separate occurrences of their text. Ids may be null or non-unique.
    """

    @F.arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_spans(
        texts: pa.Array, suffixes: pa.Array, unique_starts: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            _remove_duplicate_spans(
                texts[chunk].fill_null(""),
                suffixes[chunk],
                unique_starts[chunk],
                rules.window,
            )
            for chunk in iter_slices(texts, _SLICE_BYTES)
        )

    register_package_pickle_by_value()
    passthrough = F.struct("*").withField("text", F.lit(""))
    keyed_docs = docs.select(*row_key(), "text", passthrough).toDF(
        *_KEY_COLUMNS, "text", "rest"
    )
    # All three consumers read the same columns of this join, so they reuse one shuffle of the texts.
    with_candidates = keyed_docs.join(
        _find_candidate_suffixes(keyed_docs, rules), _KEY_COLUMNS, "left"
    )
    grouped_leaves, oversized_leaves = (
        with_candidates.mapInArrow(
            partial(_fetch_leaves, rules.window, is_oversized), _LEAF_SCHEMA
        )
        for is_oversized in (False, True)
    )
    unique_windows = _find_unique_in_subtrees(grouped_leaves, rules.window).union(
        _find_unique_in_oversized_heads(oversized_leaves, rules.window)
    )
    unique_by_doc = unique_windows.groupBy(*_KEY_COLUMNS).agg(
        F.flatten(F.collect_list("unique")).alias("unique")
    )

    result = remove_spans.asNondeterministic()("text", "suffixes", "unique")
    deduplicated = with_candidates.join(unique_by_doc, _KEY_COLUMNS, "left").withColumn(
        "cut", result
    )
    row = F.col("rest").withField("text", F.coalesce("cut.kept", "text"))
    for name in ("n_words", "n_removed", "removed_spans"):
        row = row.withField(name, F.col("cut")[name])
    return deduplicated.select(row.alias("row")).select("row.*")
