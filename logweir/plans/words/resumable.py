"""A lifetime word count that resumes from its checkpoint, for example across scheduled runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.sources.tables import TEXT_LINES
from logweir.sources.text import words
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output
from logweir.streaming.replay import replay_tables

LIFETIME_TOTALS_SCHEMA = "word string, total bigint"


def start_lifetime_word_count(
    source: Feed, output: Output, *, trigger_seconds: int = 5
) -> StreamingQuery:
    """Start a query that keeps word totals in checkpointed state and appends only changed totals.

    The aggregation is not windowed, so no line is dropped as late or delayed by a watermark.
    """
    totals = words(source.rows()).groupBy("word").agg(F.count("*").alias("total"))
    return output.start_updates(totals, source.trigger(trigger_seconds))


def read_lifetime_totals(output: Output) -> DataFrame:
    """Read each word's current total. Totals only increase, so the maximum is the latest."""
    return (
        output.read(LIFETIME_TOTALS_SCHEMA)
        .groupBy("word")
        .agg(F.max("total").alias("total"))
    )


def word_totals_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the stored text feed, restarting from the checkpoint for each slice."""
    output = replay_tables(spark, data_dir, start_lifetime_word_count, TEXT_LINES)
    return read_lifetime_totals(output)
