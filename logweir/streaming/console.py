"""Previews of results on standard output."""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from enum import Enum
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame

from logweir.operators.ranking import top_n_per_group

PREVIEW_ROWS = 10


def iter_preview_rows(
    results_df: DataFrame,
    order_by: Sequence[Column | str],
    time_col: str = "window_end",
    limit: int = PREVIEW_ROWS,
) -> Iterator[tuple[datetime, list[dict]]]:
    """Yield each timestamp in ascending order with its top ``limit`` rows, minus ``time_col``."""
    top_df = top_n_per_group(results_df, [time_col], order_by, limit, "_place")
    sorted_df = (
        top_df.coalesce(1).sortWithinPartitions(time_col, "_place").drop("_place")
    )
    columns = results_df.columns
    for timestamp, rows in groupby(
        sorted_df.toLocalIterator(), itemgetter(columns.index(time_col))
    ):
        yield timestamp, [
            {k: v for k, v in zip(columns, row) if k != time_col} for row in rows
        ]


class Preview(Enum):
    """Controls whether the top rows of each batch or window are printed."""

    ALL = "all"
    NONE = "none"

    def show(
        self,
        results_df: DataFrame,
        title: str,
        order_by: Sequence[Column | str],
        time_col: str = "window_end",
        limit: int = PREVIEW_ROWS,
    ) -> None:
        """Print the top ``limit`` rows for each value of ``time_col`` under a heading."""
        if self is Preview.ALL:
            for timestamp, rows in iter_preview_rows(
                results_df, order_by, time_col, limit
            ):
                self.show_rows(rows, title, timestamp)

    def show_rows(
        self, rows: Iterable[Mapping], title: str, timestamp: datetime
    ) -> None:
        """Print already collected rows under a heading."""
        if self is Preview.ALL:
            text = "\n".join(
                [f"--- {title} at {timestamp} ---", *map(_format_row, rows)]
            )
            encoding = getattr(sys.stdout, "encoding", None) or "utf-8"
            print(
                text.encode(encoding, "backslashreplace").decode(encoding), flush=True
            )


def _format_row(row: Mapping) -> str:
    """Format a row, quoting and escaping strings, which may be empty or have control characters."""
    return "  ".join(
        f"{name}={value!r}" if isinstance(value, str) else f"{name}={value}"
        for name, value in row.items()
    )
