"""Tokenise free text into words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import split_fields


def line_words() -> Column:
    """Split ``line`` into words on single spaces.

    Case, punctuation and other whitespace are preserved. An empty line yields one empty word.
    """
    return split_fields(F.col("line"), " ")


def words(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per ``word``. Null lines produce no rows."""
    return lines.withColumn("word", F.explode(line_words())).drop("line")
