"""Time spines, hourly batches and holdout cutoffs derived from a DataFrame's time range."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    from_micros,
    from_seconds,
    format_hour,
    interval_start,
)


def get_time_steps(df: DataFrame, epoch_col: Column | str, step: int) -> range:
    """Return each ``step`` from the minimum to the maximum ``epoch_col``; empty if ``df`` is."""
    first, last = df.agg(F.min(epoch_col), F.max(epoch_col)).first()
    return range(0, 0, step) if first is None else range(first, last + step, step)


def build_time_spine(df: DataFrame, epoch_col: Column | str, step: int) -> DataFrame:
    """Return one row per time step in column ``at``, for filling gaps in a time series."""
    steps = get_time_steps(df, epoch_col, step)
    return df.sparkSession.range(steps.start, steps.stop, step).toDF("at")


def iter_hourly_batches(df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a label and the rows for each hour of ``ts``. The filter is pushed down to the scan."""
    starts = df.select(interval_start("ts", SECONDS_PER_HOUR).alias("start")).distinct()
    hours = starts.select("start", format_hour(from_seconds("start")))
    for start, label in sorted(hours.collect()):
        start_ts = from_seconds(F.lit(start))
        end_ts = from_seconds(F.lit(start + SECONDS_PER_HOUR))
        yield label, df.filter((F.col("ts") >= start_ts) & (F.col("ts") < end_ts))


def holdout_start(df: DataFrame, holdout_seconds: int, time_col: str = "ts") -> Column:
    """Return the latest timestamp minus ``holdout_seconds``. Models train on earlier rows."""
    max_micros = df.agg(epoch_micros(F.max(time_col))).first()[0] or 0
    return from_micros(F.lit(max_micros - holdout_seconds * MICROS_PER_SECOND))
