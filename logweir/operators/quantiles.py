"""Exact integer quantiles without shuffling all of a group's values to a single task."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def values_at_positions(
    histogram: DataFrame,
    key: str,
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
    bin_width: int = 2**16,
) -> DataFrame:
    """Return each key's values at the given 1-based positions in ascending order.

    ``histogram`` has a ``count`` per non-null key and value, and is read twice. Each function in
    ``positions`` maps a group's size to a position. Values are binned and only bins containing a
    target position are sorted, so no task sorts more than ``bin_width`` values of a group.
    """
    binned = histogram.select(
        key, value_col, "count", F.floor(F.col(value_col) / bin_width).alias("bin")
    )
    key_window = Window.partitionBy(key)
    bins = binned.groupBy(key, "bin").agg(F.sum("count").alias("in_bin"))
    bins = bins.withColumns(
        {
            "size": F.sum("in_bin").over(key_window),
            "below": F.sum("in_bin").over(key_window.orderBy("bin")) - F.col("in_bin"),
        }
    )
    offsets = {
        name: position_fn(F.col("size")) - F.col("below")
        for name, position_fn in positions.items()
    }
    is_target_bin = reduce(
        or_, [offset.between(1, F.col("in_bin")) for offset in offsets.values()]
    )

    running_count = F.sum("count").over(
        Window.partitionBy(key, "bin").orderBy(value_col)
    )
    candidates = binned.join(bins.filter(is_target_bin), [key, "bin"]).withColumn(
        "reached", running_count
    )
    position_bounds = (F.col("reached") - F.col("count") + 1, F.col("reached"))
    agg_exprs = [
        F.max(F.when(offset.between(*position_bounds), F.col(value_col))).alias(name)
        for name, offset in offsets.items()
    ]
    return candidates.groupBy(key).agg(*agg_exprs)
