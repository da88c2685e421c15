"""Skew-resistant operators that compute order-dependent columns per key.

A plain window would sort a hot key, such as a gateway IP or shared guest account, on a single core.
These operators split each key's rows into *buckets*, contiguous ranges of the sort order, process
each bucket separately, and combine only the one or two boundary rows per bucket. They use only
window functions, so the input is computed once and null keys form a group like any other.

The bucket expression ``part`` must be non-decreasing in the sort order. It defaults to ``ts``
floored to ``BUCKET_SECONDS``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logweir.functions.clock import interval_start
from logweir.functions.measures import coalesce_zero

BUCKET_SECONDS = 5


def _with_bucket(df: DataFrame, part: Column | None) -> DataFrame:
    return df.withColumn(
        "_part", interval_start("ts", BUCKET_SECONDS) if part is None else part
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    part: Column | None,
    output_col: str,
    neighbour: Column,
) -> DataFrame:
    bucket_window = Window.partitionBy(*keys, "_part").orderBy(*order_by)
    interior_bucket = F.when(
        F.lag("_part").over(bucket_window).isNotNull(),
        F.lead("_part").over(bucket_window),
    )
    bucketed = _with_bucket(df, part).withColumns(
        {output_col: neighbour.over(bucket_window), "_inner_part": interior_bucket}
    )
    # The first and last rows of all buckets share the null partition; the rest stay split by bucket.
    boundary_window = Window.partitionBy(*keys, "_inner_part").orderBy(*order_by)
    return bucketed.select(
        *df.columns,
        F.coalesce(output_col, neighbour.over(boundary_window)).alias(output_col),
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    part: Column | None = None,
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, if any."""
    return _with_neighbour(
        df, keys, order_by, part, "previous", F.lag(F.struct(*columns))
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    part: Column | None = None,
) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the key's following row, if any."""
    return _with_neighbour(df, keys, order_by, part, "next", F.lead(F.struct(*columns)))


def _summarise_buckets(
    df: DataFrame,
    bucket_window: WindowSpec,
    counters: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    """Compute running aggregates per bucket, so that its last row summarises the whole bucket."""
    running_window = _cumulative_frame(bucket_window)
    return df.withColumns(
        {
            "_inner_part": F.lead("_part").over(bucket_window),
            "_first_ts": F.first("ts").over(running_window),
            "_first_clock": F.first("_clock").over(running_window),
            **{
                name: F.count_if(condition).over(running_window)
                for name, condition in counters.items()
            },
            **{
                name: F.last(value, True).over(_preceding_frame(bucket_window))
                for name, value in latest.items()
            },
            **{
                f"_{name}": F.last(value, True).over(running_window)
                for name, value in latest.items()
            },
        }
    )


def _link_sessions_across_buckets(
    df: DataFrame,
    key: str,
    max_gap: int,
    counters: Iterable[str],
    latest: Iterable[str],
) -> DataFrame:
    """Add ``_carry``, the session state from earlier buckets, to each bucket's last row.

    Last rows have a null ``_inner_part`` and share a window partition; others stay split by bucket.
    """
    boundary_window = Window.partitionBy(key, "_inner_part").orderBy("_part")
    is_last = F.col("_inner_part").isNull()
    continues_previous = (
        F.col("_first_clock") - F.lag("_clock").over(boundary_window) <= max_gap
    )
    continues_in_next = (
        F.lead("_first_clock").over(boundary_window) - F.col("_clock") <= max_gap
    )
    linked = df.withColumns(
        {
            "_opens_at": F.when(continues_previous, None).otherwise(F.col("_first_ts")),
            "ends_session": F.when(continues_in_next, False).otherwise(is_last),
        }
    ).withColumn(
        "session_start", F.max("_opens_at").over(_cumulative_frame(boundary_window))
    )

    preceding_window = _preceding_frame(
        Window.partitionBy(key, "_inner_part", "session_start").orderBy("_part")
    )
    carry = F.struct(
        "session_start",
        *[
            coalesce_zero(F.sum(name).over(preceding_window)).alias(name)
            for name in counters
        ],
        *[
            F.last(f"_{name}", True).over(preceding_window).alias(name)
            for name in latest
        ],
    )
    return linked.withColumn("_carry", F.when(is_last, carry))


def with_sessions(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    event_time: Column,
    max_gap: int,
    counters: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    part: Column | None = None,
) -> DataFrame:
    """Add ``session_start``, the first ``ts`` of each row's session, and ``ends_session``.

    A session ends when the numeric ``event_time`` increases by more than ``max_gap`` between a
    key's consecutive rows. ``part`` must rule out such a gap within a bucket. Each entry in
    ``counters`` adds a running count of the session's rows that match a condition. Each entry in
    ``latest`` adds the last non-null value of an expression over the session's preceding rows.
    """
    counters, latest = counters or {}, latest or {}
    bucket_window = Window.partitionBy(key, "_part")
    bucketed = _with_bucket(df, part).withColumn("_clock", event_time)
    summarised = _summarise_buckets(
        bucketed, bucket_window.orderBy(*order_by), counters, latest
    )
    linked = _link_sessions_across_buckets(summarised, key, max_gap, counters, latest)

    carry = F.col("_carry")
    return linked.withColumn("_carry", F.first(carry, True).over(bucket_window)).select(
        *df.columns,
        carry["session_start"].alias("session_start"),
        "ends_session",
        *[(carry[name] + F.col(name)).alias(name) for name in counters],
        *[F.coalesce(name, carry[name]).alias(name) for name in latest],
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    part: Column | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` per key, or over all rows if ``keys`` is empty."""
    bucket_window = Window.partitionBy(*keys, "_part").orderBy(*order_by)
    bucketed = _with_bucket(df, part).withColumns(
        {
            output_col: F.sum(value).over(_cumulative_frame(bucket_window)),
            "_inner_part": F.lead("_part").over(bucket_window),
        }
    )
    boundary_window = _preceding_frame(
        Window.partitionBy(*keys, "_inner_part").orderBy("_part")
    )
    carry = F.when(
        F.col("_inner_part").isNull(), F.sum(output_col).over(boundary_window)
    )
    bucket_offset = coalesce_zero(
        F.max("_carry").over(Window.partitionBy(*keys, "_part"))
    )
    linked = bucketed.withColumn("_carry", carry)
    return linked.select(
        *df.columns, (F.col(output_col) + bucket_offset).alias(output_col)
    )
