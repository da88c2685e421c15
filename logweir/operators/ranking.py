"""Ranking operators. ``order_by`` must break all ties so that ranks are deterministic."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logweir.operators.sequences import with_running_sum
from logweir.session import parallelism

SORT_RANGE = "sort_range"

_SAMPLES_PER_RANGE = 50


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank in ``rank_col``.

    Spark applies the limit per task before the shuffle, so a large group is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def top_n_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank``. Only those rows go to a single task."""
    top_rows = (
        df.orderBy(*order_by).limit(limit).withColumn("_task", F.spark_partition_id())
    )
    return top_n_per_group(top_rows, ["_task"], order_by, limit).drop("_task")


def top_n_per_step(
    runs: DataFrame, order_by: Sequence[Column | str], limit: int, step: int
) -> DataFrame:
    """Rank the top ``limit`` runs covering each multiple of ``step``, output as ``at``.

    A run covers ``[start, stop)``, both multiples of ``step``. To avoid exploding every run into
    one row per step, runs are split into aligned blocks of 1, 2, 4, ... steps. Only a block's top
    runs can rank in the top ``limit`` at a step within it, so only those are exploded.
    """
    value_cols = [name for name in runs.columns if name not in ("start", "stop")]
    levels = F.sequence(
        F.lit(0), F.ceil(F.log2((F.col("stop") - F.col("start")) / step))
    )
    run_levels = runs.withColumn("level", F.explode(levels)).withColumn(
        "width", F.pow(2, "level").cast("bigint") * step
    )
    # At each level, keep the blocks inside the run that cannot merge into a next-level block.
    first = F.ceil(F.col("start") / F.col("width"))
    last = F.floor(F.col("stop") / F.col("width")) - 1
    unpaired = F.array(F.when(first % 2 != 0, first), F.when(last % 2 == 0, last))
    blocks = run_levels.filter(first <= last).select(
        *value_cols, "width", F.explode(unpaired).alias("block")
    )
    top_per_block = top_n_per_group(
        blocks.dropna(subset="block"), ["width", "block"], order_by, limit
    )

    block_start = F.col("block") * F.col("width")
    steps = F.sequence(block_start, block_start + F.col("width") - step, F.lit(step))
    candidates = top_per_block.select(F.explode(steps).alias("at"), *value_cols)
    return top_n_per_group(candidates, ["at"], order_by, limit)


def with_sort_range(
    df: DataFrame, order_by: Sequence[Column], num_ranges: int
) -> DataFrame:
    """Add ``sort_range``, an index of roughly equal-sized ranges in ascending ``order_by`` order.

    Range boundaries are sampled from a few rows per range, which reads ``df`` once more. They
    affect only load balancing. ``order_by`` must consist of non-null numeric or string columns.
    """
    sort_key = F.struct(
        *[expr.alias(f"part{index}") for index, expr in enumerate(order_by)]
    )
    keyed = df.withColumns({"_key": sort_key, SORT_RANGE: F.lit(0)})
    hash_ordered = keyed.select("_key").orderBy(F.xxhash64("_key"))
    sample = sorted(
        row[0] for row in hash_ordered.take(num_ranges * _SAMPLES_PER_RANGE)
    )
    bounds = [
        bound.asDict() for bound in sample[:: max(1, len(sample) // num_ranges)][1:]
    ]
    bounds_array = F.from_json(
        F.lit(json.dumps(bounds)), ArrayType(keyed.schema["_key"].dataType)
    )

    # Binary search, one bit at a time, for the number of boundaries at or below the sort key.
    for bit in reversed(range(len(bounds).bit_length())):
        range_id = F.col(SORT_RANGE)
        step = F.when(
            F.col("_key") >= F.get(bounds_array, range_id + 2**bit - 1), 2**bit
        ).otherwise(0)
        keyed = keyed.withColumn(SORT_RANGE, range_id + step)
    return keyed.drop("_key")


def rank_overall(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global ``rank`` by ascending ``order_by``, sorting in parallel. Reads ``df`` twice."""
    with_ranges = with_sort_range(df, order_by, parallelism(df.sparkSession))
    return with_running_sum(
        with_ranges, [], order_by, F.lit(1), "rank", F.col(SORT_RANGE)
    ).drop(SORT_RANGE)


def rank_in_groups(
    df: DataFrame, group_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's ``rank`` within its group by ascending ``order_by``.

    ``df`` must come from ``with_sort_range``, so no task sorts a whole group. Rows are numbered
    within their range and offset by the row counts of preceding ranges, which reads ``df`` twice.
    """
    range_keys = [group_col, SORT_RANGE]
    offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(SORT_RANGE)
    ) - F.col("count")
    offsets = (
        df.groupBy(*range_keys).count().select(*range_keys, offset.alias("_ahead"))
    )
    rank = F.col("_ahead") + F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(*order_by)
    )
    # A sort-merge join produces the partitioning that the row_number window needs.
    joined = df.join(offsets.hint("merge"), range_keys)
    return joined.withColumn("rank", rank.cast("int")).drop(SORT_RANGE, "_ahead")
