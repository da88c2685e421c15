"""Mix sources to target weights using systematic sampling.

Within a source, a cumulative sum of expected copy counts, starting from one random offset, assigns
each document an interval. The document is emitted once per integer in that interval, which rounds
its expected count up or down without bias. Because documents are ordered by size, a source's
sampled word count differs from its target by less than the length of its longest document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.measures import coalesce_zero
from logweir.llm.frames import (
    salt,
    make_temp_column_names,
    stored,
    apply_preserving_columns,
)
from logweir.llm.words import word_count

# Use decimals for expected copy counts so that their sums do not depend on partitioning.
_COPIES_TYPE = "decimal(26, 12)"
_OFFSET_RESOLUTION = 10**12


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add a ``target`` word count proportional to ``weight``, redistributing any excess over caps."""
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining_words = F.sum("source_size") * share - coalesce_zero(
            F.sum(F.when(is_capped, cap))
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, uncapped_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(F.col("weight") * words_per_weight, cap)
            return sources.withColumn("target", target)
        words_per_weight = next_words_per_weight


def _exclusive_prefix_sum(
    value: Column, partition_by: list[str], *order_by: Column | str
) -> Column:
    preceding = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(F.sum(value.cast(_COPIES_TYPE)).over(preceding)).cast(
        _COPIES_TYPE
    )


def _with_start_offsets(buckets: DataFrame, sources: DataFrame) -> DataFrame:
    """Add bucket offsets as prefix sums from each source's ``start``, by size and then by salt.

    This limits skew: even for a large source, a task gets only one row per distinct document length.
    """
    expected = F.col("expected") * F.col("count").cast("decimal(11, 0)")
    sizes = (
        buckets.groupBy("key", "size")
        .agg(F.sum("count").alias("count"))
        .join(sources, "key")
    )
    sizes = sizes.withColumn(
        "start", F.col("start") + _exclusive_prefix_sum(expected, ["key"], "size")
    )
    start = F.col("start") + _exclusive_prefix_sum(expected, ["key", "size"], "salt")
    return buckets.join(sizes.drop("count"), ["key", "size"]).withColumn("start", start)


def with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``copies`` to each document.

    ``weights`` has ``source`` and ``weight`` columns. A budget of ``share`` times the total word
    count is split across sources by weight. Each source is capped at ``max_copies`` times its size,
    and the excess is redistributed to the others.

    A null source is treated as a regular source, and null text has size 0. Sources with no words or
    no positive weight get no copies. Multiple weights for a source are summed. Duplicate rows are
    sampled individually. The same rows and ``seed`` give the same result regardless of partitioning.
    """
    temp_cols = make_temp_column_names(
        docs, "key", "order", "salt", "expected", "start"
    )
    key_col, order_col, salt_col, expected_col, start_col = temp_cols
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").alias("source"))
    bucket_cols = {
        key_col: source_key,
        "size": word_count("text"),
        salt_col: salt(order_col),
    }
    bucketed_docs = docs.withColumn(
        order_col, F.xxhash64(F.lit(seed), "doc_id", "text")
    ).withColumns(bucket_cols)
    buckets = stored(
        bucketed_docs.groupBy(*bucket_cols)
        .count()
        .toDF("key", "size", "salt", "count"),
        "mix-bands",
    )

    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    weights = weights.groupBy(source_key.alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sizes = buckets.groupBy("key").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    sources = stored(
        sizes.join(weights, "key", "left").withColumn("weight", weight), "mix-sources"
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(_OFFSET_RESOLUTION))
        / _OFFSET_RESOLUTION
    )
    sampling_rate = coalesce_zero(F.try_divide("target", "source_size"))
    sources = _with_targets(sources, share, max_copies).withColumns(
        {
            "start": offset.cast(_COPIES_TYPE),
            "expected": sampling_rate.cast(_COPIES_TYPE),
        }
    )

    plan = _with_start_offsets(buckets, sources).drop("count", "weight")
    plan = plan.withColumnsRenamed(
        dict(key=key_col, salt=salt_col, expected=expected_col, start=start_col)
    )
    joined = bucketed_docs.drop("source_size", "target").join(plan, [*bucket_cols])
    offset_in_bucket = _exclusive_prefix_sum(
        F.col(expected_col), [*bucket_cols], order_col
    )
    with_offsets = joined.withColumn(start_col, F.col(start_col) + offset_in_bucket)
    copies = F.floor(F.col(start_col) + F.col(expected_col)) - F.floor(start_col)
    return with_offsets.withColumn("copies", copies.cast("int")).drop(*temp_cols)


def mix(docs: DataFrame, weights: DataFrame, **kwargs) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``with_copy_counts`` specifies."""

    def replicate_rows(df: DataFrame) -> DataFrame:
        exploded_copies = F.explode(F.array_repeat(F.lit(1), "copies"))
        return with_copy_counts(df, weights, **kwargs).withColumn(
            "copies", exploded_copies
        )

    return apply_preserving_columns(docs, ["doc_id", "text", "source"], replicate_rows)
