"""Windowed counts over streams with a watermarked ``event_time`` column.

Results use append mode: each window is emitted once, complete, when the watermark passes its end.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import (
    MICROS_PER_SECOND,
    epoch_seconds,
    floor_to_multiple,
    from_instant,
)
from logweir.functions.measures import named, sums
from logweir.operators.windows import (
    any_positive,
    close_open_runs,
    explode_windows,
    deltas_to_runs,
)
from logweir.storage.tables import Snapshot
from logweir.streaming.feeds import Feed, RunMode
from logweir.streaming.output import Output, cached


def tumbling(seconds: int) -> Column:
    """Return the ``window`` grouping column for epoch-aligned tumbling windows."""
    return F.window("event_time", f"{seconds} seconds")


def with_window_end(df: DataFrame) -> DataFrame:
    """Replace ``window`` with a leading ``window_end`` column in UTC."""
    other_columns = [name for name in df.columns if name != "window"]
    return df.select(from_instant("window.end").alias("window_end"), *other_columns)


def tumbling_counts(
    df: DataFrame, keys: Sequence[str], counters: Mapping[str, Column], seconds: int
) -> DataFrame:
    """Return ``window_end``, keys and counters for each tumbling window in which a key has rows."""
    return with_window_end(df.groupBy(tumbling(seconds), *keys).agg(*named(counters)))


@dataclass(frozen=True)
class SlidingCounts:
    """Sliding-window counters per non-null key, with ``length`` and ``slide`` in seconds."""

    rows: DataFrame
    keys: Sequence[str]
    counters: Mapping[str, Column]
    length: int
    slide: int

    @property
    def pane_seconds(self) -> int:
        """The largest pane size aligned with all window boundaries. Each row is in one pane."""
        return math.gcd(self.length, self.slide)

    def _panes(self) -> DataFrame:
        return self.rows.groupBy(tumbling(self.pane_seconds), *self.keys).agg(
            *named(self.counters)
        )

    def windows(self, closed_panes: DataFrame | None = None) -> DataFrame:
        """Return ``window_end``, keys and counters for the stream or for ``start_closing`` panes.

        The streaming aggregation adds each pane to the state of every window containing it, which
        suits windows with little overlap. For heavy overlap, use ``start_incremental``. Closed
        panes need no state and are exploded into their windows only after the shuffle.
        """
        sum_exprs = sums(self.counters)
        if closed_panes is not None:
            exploded = explode_windows(closed_panes.repartition(*self.keys), self.slide)
            return exploded.groupBy("window_end", *self.keys).agg(*sum_exprs)
        window = F.window("window", f"{self.length} seconds", f"{self.slide} seconds")
        return with_window_end(
            self._panes().groupBy(window, *self.keys).agg(*sum_exprs)
        )

    def start_closing(
        self, source: Feed, output: Output, emit: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``emit`` with all panes of the windows each trigger closes.

        A pane holds the keys and counters and contributes to windows ending in ``[start, stop)``.
        The state table retains only panes that still belong to an open window.
        """
        pane_start = epoch_seconds("window_end") - self.pane_seconds
        # Window starts are aligned to multiples of the slide, as in the streaming ``windows`` path.
        window_end_bounds = {
            "start": floor_to_multiple(pane_start - self.length, self.slide)
            + self.slide
            + self.length,
            "stop": floor_to_multiple(pane_start, self.slide)
            + self.slide
            + self.length,
        }
        stream = (
            with_window_end(self._panes())
            .withColumns(window_end_bounds)
            .drop("window_end")
        )
        state = output.state(stream.schema.toDDL())
        has_windows = F.col("start") < F.col("stop")

        def close_windows(batch_df: DataFrame, batch_id: int) -> None:
            snapshot = state.latest()
            if snapshot.version > batch_id:
                raise RuntimeError(
                    f"the state in {output.path} is ahead of its checkpoint"
                )
            elapsed_slides = (
                output.clock_at(batch_id) // MICROS_PER_SECOND - self.length
            ) // self.slide
            first_open_end = F.lit((elapsed_slides + 1) * self.slide + self.length)
            with cached(batch_df.unionByName(snapshot.rows)) as panes:
                # count() consumes the whole batch, which the state store requires even if skipped.
                if panes.count() > 0 and snapshot.version < batch_id:
                    closed_panes = panes.withColumn(
                        "stop", F.least("stop", first_open_end)
                    )
                    emit(closed_panes.filter(has_windows), batch_id)
                    pending_panes = panes.withColumn(
                        "start", F.greatest("start", first_open_end)
                    )
                    state.commit(pending_panes.filter(has_windows), batch_id)

        late_aware_output = output.keeping_late(source.deadlines(self.pane_seconds))
        return late_aware_output.start_batches(
            stream, source.trigger(self.slide), close_windows
        )

    def _changes(self, punctual: bool) -> DataFrame:
        """Return per-key counter deltas between the window ending ``at`` and the previous window.

        A closed pane is added immediately and held in the state store until it is subtracted. If
        ``punctual`` is set, it also emits a zero delta under a null key for each intervening
        window, so unchanged windows are reported on time instead of waiting for the next change.
        """
        heartbeat_delays = (
            range(self.slide, self.length, self.slide) if punctual else []
        )
        sign_by_delay = {0: 1, self.length: -1} | dict.fromkeys(heartbeat_delays, 0)
        sign_map = F.map_from_arrays(
            F.lit(list(sign_by_delay)), F.lit(list(sign_by_delay.values()))
        )
        signed_panes = self._panes().select(
            "*", F.explode(sign_map).alias("delay", "sign")
        )
        effective_time = F.timestamp_seconds(
            F.unix_seconds("window.start") + F.col("delay")
        )
        deltas = signed_panes.select(
            effective_time.alias(
                "event_time", metadata=self.rows.schema["event_time"].metadata
            ),
            *[
                F.when(F.col("sign") != 0, F.col(name)).alias(name)
                for name in self.keys
            ],
            *[(F.col(name) * F.col("sign")).alias(name) for name in self.counters],
        )
        net_deltas = deltas.groupBy(tumbling(self.slide), *self.keys).agg(
            *sums(self.counters)
        )
        return net_deltas.select(
            *self.keys, *self.counters, F.unix_seconds("window.end").alias("at")
        )

    def start_incremental(
        self,
        source: Feed,
        output: Output,
        emit: Callable[[DataFrame, int], None],
        idle_keys: int = 0,
    ) -> StreamingQuery:
        """Start an incremental aggregation that calls ``emit`` with each trigger's runs.

        The state table holds only the latest window, so state does not grow with window overlap.
        Runs are defined in ``operators.windows`` and cover each window once, up to the last
        non-empty one. Keys whose counters reach zero are evicted, except for the first
        ``idle_keys`` in key order. If ``idle_keys`` is nonzero, all-zero runs are also emitted.
        """
        deltas = self._changes(punctual=source.until is RunMode.STOPPED)
        state = output.state(deltas.drop("at").schema.toDDL())
        is_active = any_positive(list(self.counters))

        def merge_deltas(
            batch_df: DataFrame, snapshot: Snapshot, batch_id: int
        ) -> None:
            prior_counts = snapshot.rows.withColumn(
                "at", F.lit(snapshot.notes.get("next_window"))
            )
            with cached(
                deltas_to_runs(
                    batch_df.unionByName(prior_counts), self.keys, list(self.counters)
                )
            ) as all_runs:
                current_counts = all_runs.filter(F.col("stop").isNull())
                latest_start, any_active = current_counts.agg(
                    F.max("start"), F.some(is_active)
                ).first()
                next_window = latest_start + self.slide if any_active else latest_start
                closed_runs = close_open_runs(all_runs, next_window).dropna()
                emit(
                    closed_runs if idle_keys else closed_runs.filter(is_active),
                    batch_id,
                )

                current_counts = current_counts.drop("start", "stop").dropna()
                idle_counts = (
                    current_counts.filter(~is_active)
                    .orderBy(*self.keys)
                    .limit(idle_keys)
                )
                next_state = current_counts.filter(is_active).unionByName(idle_counts)
                state.commit(next_state, batch_id, next_window=next_window)

        late_aware_output = output.keeping_late(source.deadlines(self.pane_seconds))
        return late_aware_output.start_merge(
            deltas, source.trigger(self.slide), state, merge_deltas
        )
