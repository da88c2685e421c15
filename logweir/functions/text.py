"""Text parsing helpers shared by all feeds."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(text: Column, delimiter: str) -> Column:
    """Split on a single-character ``delimiter``, ignoring quoting, and drop trailing empty fields.

    Other empty fields are preserved. An empty string returns one empty field, a string of only
    delimiters returns an empty array, and null returns null.
    """
    trimmed = F.rtrim(text, F.lit(delimiter))
    only_delimiters = (text != "") & (trimmed == "")
    empty_array = F.array().cast("array<string>")
    return F.when(only_delimiters, empty_array).otherwise(
        F.split(trimmed, re.escape(delimiter))
    )


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Spark inlines a projected expression into every predicate that it pushes below the projection.
    It cannot push them below a generator, so a single-row generator ensures one evaluation per row.
    """
    return F.explode(F.array(expr))
