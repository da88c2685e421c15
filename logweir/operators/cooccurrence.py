"""Counts item co-occurrences across owners without exploding each owner's items into pairs.

The counts are the Gram matrix of the owner-by-item matrix. Items are partitioned into blocks, and
each task accumulates one tile (a pair of blocks) in a fixed-size array. An owner with thousands of
items is shuffled as one short list per tile, which spreads its work across the tiles.

Blocks are ordered by item frequency, so a typical owner touches only the first few, however long
the tail of rare items is. Those hot tiles receive most owners and are split into bounded shards.

When a pair needs at least two owners, one of them must differ from the *largest* owner (e.g. a
shared guest account). That owner is therefore excluded from the tiles: its items are marked
instead, and a pair's count is incremented if both of its items are marked.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import floor_to_multiple
from logweir.operators.ranking import rank_overall
from logweir.operators.skew import salted_join
from logweir.session import register_package_pickle_by_value
from logweir.storage.scratch import materialize

_RANK_COLUMNS = ["place_a", "place_b"]
_CELLS_PER_BATCH = 1 << 20
_BLOCKS_PER_SPLIT = 16


def _cells(
    rows: pa.ListArray, columns: pa.ListArray, width: int
) -> Iterator[np.ndarray]:
    """Yield flat cell indices for the Cartesian product of each owner's lists, in bounded batches."""
    pair_counts = rows.value_lengths().to_numpy() * columns.value_lengths().to_numpy()
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _CELLS_PER_BATCH)) + 1
    )
    for start, stop in pairwise([0, *split_points, len(rows)]):
        cols_per_row = columns[start:stop].take(rows[start:stop].value_parent_indices())
        row_offsets = rows[start:stop].flatten().to_numpy() % width * width
        yield np.repeat(
            row_offsets, cols_per_row.value_lengths()
        ) + cols_per_row.flatten().to_numpy() % width


def _make_tile_counter(width: int, min_shared: int) -> Callable:
    """Return an ``applyInArrow`` function that counts co-occurrences in one shard of a tile.

    A slot is an item's offset within its block, plus ``width`` if the item is marked.
    """

    def count_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_a, block_b, num_shards, _ = (scalar.as_py() for scalar in key)
        tile = np.zeros(width * width, np.int64)
        is_used = np.zeros((2, 2 * width), bool)
        for batch in batches:
            slot_lists = batch["slots_a"], batch["slots_b"]
            for used_mask, slots in zip(is_used, slot_lists):
                used_mask[slots.flatten().to_numpy()] = True
            for cell_indices in _cells(*slot_lists, width):
                np.add.at(tile, cell_indices, 1)
        rows, columns = np.divmod(np.flatnonzero(tile), width)
        counts = tile[tile > 0]
        both_marked = is_used[0, width + rows] & is_used[1, width + columns]
        # Counts in a multi-shard tile are partial, so only single-shard tiles can be pruned here.
        is_candidate = (counts + both_marked >= min_shared) | (num_shards > 1)
        output_cols = [
            block_a + rows,
            block_b + columns,
            counts,
            both_marked.astype(np.int64),
        ]
        keep_mask = is_candidate & (output_cols[0] < output_cols[1])
        yield pa.record_batch(
            output_cols, names=[*_RANK_COLUMNS, "shared", "marked"]
        ).filter(keep_mask)

    return count_tile


def _add_column_suffix(rows: DataFrame, suffix: str, *names: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"{name}_{suffix}" for name in names})


def _build_item_index(
    members: DataFrame, min_shared: int, width: int, memberships_per_task: int
) -> DataFrame:
    """Index the items with at least ``min_shared`` owners by zero-based frequency rank (``place``).

    A ``block`` is identified by its first rank. ``shards`` is the number of tasks its owners need.
    """
    item_counts_df = members.groupBy("item").agg(
        F.count("*").alias("size"), F.count_if("is_largest").alias("marked")
    )
    item_counts_df = materialize(
        item_counts_df.filter(F.col("size") >= min_shared), "item-sizes"
    )
    item_index_df = (
        rank_overall(item_counts_df, [-F.col("size"), F.col("item")])
        .select("item", "size", "marked", (F.col("rank") - 1).alias("place"))
        .withColumn("block", floor_to_multiple("place", width))
        .withColumn(
            "shards",
            F.ceil(
                F.sum("size").over(Window.partitionBy("block")) / memberships_per_task
            ),
        )
    )
    return materialize(item_index_df, "item-places")


def _join_block_pairs(slots_df: DataFrame) -> DataFrame:
    """Self-join each owner's ``slots`` lists to produce one row per owner and tile.

    To limit skew, an owner that spans many blocks is split across tasks. Each split takes a few
    blocks as ``block_a`` and receives a copy of the lists from those blocks onward. Owners that
    span few blocks need no replication.
    """
    block_index = F.row_number().over(Window.partitionBy("owner").orderBy("block")) - 1
    slots_df = slots_df.withColumn("split", F.floor(block_index / _BLOCKS_PER_SPLIT))
    left_df, right_df = (
        _add_column_suffix(slots_df, side, "block", "shards", "slots") for side in "ab"
    )
    replicated_df = right_df.withColumn(
        "split", F.explode(F.sequence(F.lit(0), "split"))
    )
    return (
        left_df.join(replicated_df, ["owner", "split"])
        .filter("block_a <= block_b")
        .drop("split")
    )


def count_cooccurrences(
    memberships_df: DataFrame,
    owner_col: str,
    item_col: str,
    min_shared: int,
    items_per_block: int = 1_024,
    memberships_per_task: int = 250_000,
) -> DataFrame:
    """Return exact counts for all pairs ``item_a < item_b`` sharing at least ``min_shared`` owners.

    ``shared`` is the number of common owners, and ``size_a`` and ``size_b`` are each item's total
    owner count. ``memberships_df`` must be deduplicated and non-null. It is scanned several times,
    so materialize it first.
    """
    register_package_pickle_by_value()
    members_df = memberships_df.select(
        F.col(owner_col).alias("owner"), F.col(item_col).alias("item")
    )
    owner_counts_df = (
        members_df.groupBy("owner").count().orderBy(F.desc("count"), "owner")
    )
    largest_owners = [
        row.owner for row in owner_counts_df.take(1 if min_shared > 1 else 0)
    ]
    members_df = members_df.withColumn(
        "is_largest", F.col("owner").isin(largest_owners)
    )
    item_index_df = _build_item_index(
        members_df, min_shared, items_per_block, memberships_per_task
    )
    slot = F.col("place") - F.col("block") + F.col("marked") * items_per_block
    slots_df = (
        salted_join(
            members_df.filter(~F.col("is_largest")), item_index_df, "item", ["owner"]
        )
        .groupBy("owner", "block", "shards")
        .agg(F.collect_list(slot.cast("int")).alias("slots"))
    )
    # A tile's owner count is bounded by its less frequent block, so shard by block_b's shard count.
    partial_counts_df = (
        _join_block_pairs(slots_df)
        .withColumn("shard", F.pmod(F.xxhash64("owner"), F.col("shards_b")))
        .drop("owner", "shards_a")
        .groupBy("block_a", "block_b", "shards_b", "shard")
        .applyInArrow(
            _make_tile_counter(items_per_block, min_shared),
            "place_a bigint, place_b bigint, shared bigint, marked bigint",
        )
    )
    shared_count = (F.sum("shared") + F.max("marked")).alias("shared")
    pairs_df = (
        partial_counts_df.groupBy(*_RANK_COLUMNS)
        .agg(shared_count)
        .filter(F.col("shared") >= min_shared)
    )

    entries_df = item_index_df.select("place", F.struct("item", "size").alias("entry"))
    for side in "ab":
        lookup_df = _add_column_suffix(entries_df, side, "place", "entry")
        pairs_df = salted_join(
            materialize(pairs_df, "item-pairs"),
            lookup_df,
            f"place_{side}",
            _RANK_COLUMNS,
        )
    first = F.least("entry_a", "entry_b")
    second = F.greatest("entry_a", "entry_b")
    return pairs_df.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "shared",
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
    )


def symmetrize_pairs(pairs_df: DataFrame) -> DataFrame:
    """Emit each pair from ``count_cooccurrences`` in both directions."""

    def build_directed_pair(item_side: str, other_side: str) -> Column:
        return F.struct(
            F.col(f"item_{item_side}").alias("item"),
            F.col(f"item_{other_side}").alias("other"),
            F.col(f"size_{item_side}").alias("size"),
            F.col(f"size_{other_side}").alias("other_size"),
        )

    return pairs_df.select(
        F.inline(F.array(build_directed_pair("a", "b"), build_directed_pair("b", "a"))),
        "shared",
    )
