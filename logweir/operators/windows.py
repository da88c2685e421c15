"""Batch counts over epoch-aligned windows ``[end - length, end)`` of ``ts``.

Exploding each row into every window that contains it would shuffle it sixty times for a ten-minute
window with a ten-second slide. Instead, a row emits two *deltas*: one when it enters the window and
one when it leaves. A running sum of a key's deltas gives *runs*, ranges of consecutive windows with
constant counts, which are exploded to one row per window only after the last shuffle.

Rows are pre-aggregated per slide before the first shuffle, so even a hot key has only a few rows
per slide. Window ends (``at``, ``start``, ``stop``) are epoch seconds.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import (
    epoch_seconds,
    floor_to_multiple,
    from_seconds,
    interval_end,
)
from logweir.functions.measures import named, sums


def tumbling_counts(
    df: DataFrame, keys: Sequence[str], counters: Mapping[str, Column], length: int
) -> DataFrame:
    """Return ``window_end``, the keys and the counters for each key's non-empty tumbling windows."""
    counts = df.groupBy(interval_end("ts", length).alias("at"), *keys).agg(
        *named(counters)
    )
    return counts.select(from_seconds("at").alias("window_end"), *keys, *counters)


def count_by_pane(
    df: DataFrame,
    keys: Sequence[str],
    counters: Mapping[str, Column],
    length: int,
    slide: int,
) -> DataFrame:
    """Aggregate by key and pane. A pane's rows share the windows ending in ``[enters, leaves)``."""
    event_seconds = epoch_seconds("ts")
    pane_bounds = {
        "enters": floor_to_multiple(event_seconds, slide) + slide,
        "leaves": floor_to_multiple(event_seconds + length, slide) + slide,
    }
    with_bounds = df.withColumns(pane_bounds)
    if length < slide:
        # Drop rows that fall in the gap between two windows.
        with_bounds = with_bounds.filter(F.col("enters") < F.col("leaves"))
    return with_bounds.groupBy(*keys, *pane_bounds).agg(*named(counters))


def change(time_col: str, deltas: Mapping[str, Column]) -> Column:
    """Build a struct of counter ``deltas`` effective from the window ending at ``time_col``."""
    return F.struct(F.col(time_col).alias("at"), *named(deltas))


def deltas_to_runs(
    deltas: DataFrame, keys: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Sum each key's deltas into runs over ``[start, stop)``. Its last run has a null ``stop``."""
    key_window = Window.partitionBy(*keys).orderBy("at")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = deltas.select(
        *keys,
        F.col("at").alias("start"),
        F.lead("at").over(key_window).alias("stop"),
        *[F.sum(name).over(running_window).alias(name) for name in counters],
    )
    return runs.filter(~F.col("stop").eqNullSafe(F.col("start")))


def close_open_runs(runs: DataFrame, stop: int) -> DataFrame:
    """End each key's last run at ``stop``."""
    closed_runs = runs.withColumn("stop", F.coalesce("stop", F.lit(stop)))
    return closed_runs.filter(F.col("start") < F.col("stop"))


def any_positive(counters: Sequence[str]) -> Column:
    """Return a predicate that is true when any of ``counters`` is positive."""
    return reduce(or_, [F.col(name) > 0 for name in counters])


def explode_windows(closed_runs: DataFrame, slide: int) -> DataFrame:
    """Explode each run into one row per ``window_end``."""
    value_cols = [name for name in closed_runs.columns if name not in ("start", "stop")]
    window_ends = F.sequence("start", F.col("stop") - slide, F.lit(slide))
    exploded = closed_runs.withColumn("at", F.explode(window_ends))
    return exploded.select(from_seconds("at").alias("window_end"), *value_cols)


def sliding_runs(
    df: DataFrame,
    keys: Sequence[str],
    counters: Mapping[str, Column],
    length: int,
    slide: int,
    zero_fill_until: int | None = None,
) -> DataFrame:
    """Return the runs of sliding windows in which a key's ``counters`` are not all zero.

    With ``zero_fill_until``, a key that goes inactive keeps zero counts in the windows that end
    before that time.
    """
    entry_delta = change("enters", {name: F.col(name) for name in counters})
    exit_delta = change("leaves", {name: -F.col(name) for name in counters})
    panes = count_by_pane(df, keys, counters, length, slide)
    deltas = panes.select(*keys, F.inline(F.array(entry_delta, exit_delta)))
    runs = deltas_to_runs(deltas, keys, list(counters))
    if zero_fill_until is None:
        return runs.filter(any_positive(list(counters)))
    return close_open_runs(runs, zero_fill_until)


def sliding_distinct_counts(
    df: DataFrame, keys: Sequence[str], distinct_col: str, length: int, slide: int
) -> DataFrame:
    """Return the row count (``rows``) and exact distinct count (``members``) per window and key.

    Each value of ``distinct_col`` is counted only from the first window that its previous
    occurrence no longer covers, which turns the distinct count into a sum.
    """
    panes = count_by_pane(
        df, [*keys, distinct_col], {"rows": F.count("*")}, length, slide
    )
    value_window = Window.partitionBy(*keys, distinct_col).orderBy("enters", "leaves")
    panes = panes.withColumn(
        "uncovered", F.greatest("enters", F.lag("leaves").over(value_window))
    )
    pane_deltas = F.array(
        change("enters", {"rows": F.col("rows"), "members": F.lit(0)}),
        change("uncovered", {"rows": F.lit(0), "members": F.lit(1)}),
        change("leaves", {"rows": -F.col("rows"), "members": F.lit(-1)}),
    )
    counters = ["rows", "members"]
    deltas = (
        panes.select(*keys, F.inline(pane_deltas))
        .groupBy(*keys, "at")
        .agg(*sums(counters))
    )
    return explode_windows(
        deltas_to_runs(deltas, keys, counters).filter(F.col("rows") > 0), slide
    )
