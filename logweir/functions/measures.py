"""Small helpers for writing aggregations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def sums(column_names: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name. Used to merge partial counts."""
    return [F.sum(name).alias(name) for name in column_names]


def coalesce_zero(column: Column | str) -> Column:
    """Replace a null count with 0."""
    return F.coalesce(column, F.lit(0))


def decimal_sum(column_name: str) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow, returning 0 if all values are null."""
    return coalesce_zero(F.sum(F.col(column_name).cast("decimal(28, 0)")))


def try_cast_bigint(total: Column) -> Column:
    """Cast a decimal sum to ``bigint``. Overflow gives null instead of permanently failing the job."""
    return total.try_cast("bigint")


def grouping_set_name(names_by_id: Mapping[int, str]) -> Column:
    """Look up the grouping set name of a rollup or cube row by its ``grouping_id``."""
    return F.map_from_arrays(
        F.lit(list(names_by_id)), F.lit(list(names_by_id.values()))
    )[F.grouping_id()]
