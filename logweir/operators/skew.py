"""Salted aggregations and joins for skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
MergeableAggregate = tuple[Callable[[Column | str], Column], Column | str]

_NUM_SALTS = 4_096
_NUM_JOIN_SALTS = 512


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    salt_by: Sequence[str],
) -> DataFrame:
    """Add group-level ``aggregates`` over the non-null ``keys`` to each row. Reads ``df`` twice.

    Groups are salted with a hash of ``salt_by``, and only one partial aggregate per salt is merged
    in a single task. Joining back on key and salt distributes large groups without replication.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), F.lit(_NUM_SALTS)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    key_window = Window.partitionBy(*keys)
    merged = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.drop(*aggregates).join(merged, [*keys, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be skewed on one key or null, to a lookup with a few rows per key.

    Keys are salted with a hash of ``salt_by``, and ``lookup`` rows are replicated only for the
    salts that occur. ``df`` is read twice, and no broadcast is needed.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_by), F.lit(_NUM_JOIN_SALTS))
    )
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], how).drop("_salt")
