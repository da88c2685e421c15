"""Capture live feeds into raw tables.

A socket can be read only once, and a topic only within its retention period. A captured table
stores every row with its arrival time and position, so any number of jobs can stream it with a
``ParquetFeed`` or replay it later.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import format_hour
from logweir.sources.tables import (
    ACCESS_LINES,
    ACTIVITY_MESSAGES,
    ARRIVAL_HOUR,
    PAGE_VIEW_MESSAGES,
    TEXT_LINES,
    union_feeds,
)
from logweir.storage.scratch import create_scratch_folder
from logweir.streaming.console import PREVIEW_ROWS
from logweir.streaming.feeds import Feed, ParquetFeed, SocketFeed, RunMode
from logweir.streaming.output import Output
from logweir.streaming.supervise import run_with_retries


def start_capture(
    source: Feed, output: Output, *, trigger_seconds: int = 1
) -> StreamingQuery:
    """Append each raw row of a feed once to a table partitioned by arrival hour."""
    raw_df = source.numbered_rows() if isinstance(source, SocketFeed) else source.rows()
    with_arrival_hour = raw_df.withColumn(ARRIVAL_HOUR, format_hour("ts"))
    return output.start_partitioned(
        with_arrival_hour, source.trigger(trigger_seconds), ARRIVAL_HOUR
    )


def start_viewer(
    source: Feed, output: Output, *, trigger_seconds: int = 1
) -> StreamingQuery:
    """Preview a feed by printing the first raw rows of each micro-batch."""
    console_writer = source.rows().writeStream.format("console")
    writer = console_writer.options(numRows=PREVIEW_ROWS, truncate=False)
    return output.start(writer, source.trigger(trigger_seconds))


def capture(source: Feed, output: Output) -> None:
    """Capture a feed until it ends, resuming from the checkpoint whenever the connection fails."""
    run_with_retries(lambda: start_capture(source, output))


def _to_common_schema(captured_df: DataFrame) -> DataFrame:
    if "line" in captured_df.columns:
        projected_df = captured_df.select(
            F.lit(None).cast("bigint"), "seq", "ts", "line"
        )
    else:
        projected_df = captured_df.select(
            "partition_no", "msg_offset", "ts", "msg_value"
        )
    return projected_df.toDF("partition_no", "row_no", "ts", "raw")


def live_feed_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the four feeds, replayed from their stored tables, and return all captured rows."""
    captured_feeds = {}
    for table in (TEXT_LINES, ACCESS_LINES, PAGE_VIEW_MESSAGES, ACTIVITY_MESSAGES):
        source = ParquetFeed(
            spark, table.path(data_dir), table.schema, until=RunMode.CAUGHT_UP
        )
        output = Output(spark, create_scratch_folder(spark, "capture"))
        capture(source, output)
        captured_feeds[table.name] = _to_common_schema(output.read(table.schema))
    return union_feeds(captured_feeds)
