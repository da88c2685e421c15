"""Run ad hoc SQL on each batch of shop events, for analyses the built-in jobs do not cover."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import from_seconds
from logweir.sources import activity
from logweir.sources.tables import ACTIVITY_MESSAGES
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output, cached
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import tumbling

REFERRER_ACTIVITY_SCHEMA = "window_end timestamp_ntz, referrer string, visitors bigint, buyers bigint, events bigint"
REFERRER_ACTIVITY_QUERY = """
    SELECT referrer, count(DISTINCT visitor) AS visitors,
           count(DISTINCT if(action = 'sale', visitor, NULL)) AS buyers, count(*) AS events
    FROM events
    GROUP BY referrer
"""


def _build_batch_query(query: str, batch_end: int | str) -> str:
    return f"""
        WITH events AS (SELECT * EXCEPT (_end) FROM closed_batches WHERE _end = {batch_end})
        SELECT * FROM ({query.strip().removesuffix(";")}
        )"""


def _reads_events_once(spark: SparkSession, query: str) -> bool:
    """Check whether the query plan has the same number of batch filters as a plain scan."""
    sentinel = str(2**62)
    baseline_count, actual_count = (
        spark.sql(f"EXPLAIN {_build_batch_query(statement, sentinel)}")
        .first()[0]
        .count(sentinel)
        for statement in ("SELECT * FROM events", query)
    )
    return actual_count == baseline_count


def _run_query_per_batch(events: DataFrame, query: str) -> DataFrame:
    """Run ``query`` for each distinct ``_end``, adding that value to the results as ``_batch``.

    A lateral subquery lets Catalyst build one plan for all batches. It is only considered safe for
    queries that scan the events once; other queries fall back to one UNION ALL branch per batch.
    """
    spark = events.sparkSession
    events.createOrReplaceTempView("closed_batches")
    batches_sql = "SELECT DISTINCT _end AS _batch FROM closed_batches"
    if _reads_events_once(spark, query):
        correlated_sql = _build_batch_query(query, "_batch")
        with suppress(AnalysisException):
            return spark.sql(
                f"SELECT * FROM ({batches_sql}), LATERAL ({correlated_sql})"
            )
    batch_queries = [
        f"SELECT {batch_end}L AS _batch, * FROM ({_build_batch_query(query, batch_end)})"
        for (batch_end,) in spark.sql(batches_sql).collect()
    ]
    return spark.sql(" UNION ALL ".join(batch_queries))


def start_activity_sql(
    source: Feed,
    output: Output,
    *,
    query: str = REFERRER_ACTIVITY_QUERY,
    batch_seconds: int = 10,
) -> StreamingQuery:
    """Run a Spark SQL query over each batch of shop events.

    Each complete batch is exposed as the static table ``events``, regardless of trigger timing.
    Results are stored with the batch's ``window_end`` and printed sorted by their columns.
    """

    def process_batch(closed_batches: DataFrame, trigger_id: int) -> None:
        deliveries = closed_batches.withColumn(
            "count", F.explode(F.sequence(F.lit(1), "count"))
        )
        with cached(deliveries.drop("count")) as events:
            if events.count():
                results = _run_query_per_batch(events, query)
                quoted_cols = [
                    f"`{name.replace('`', '``')}`" for name in results.columns[1:]
                ]
                window_results = results.select(
                    from_seconds("_batch").alias("window_end"), *quoted_cols
                )
                output.report(window_results, trigger_id, "query", quoted_cols)

    # Grouping by every column buffers the events in the state store until their window closes.
    windowed = (
        activity.events(source.timed())
        .select("*", tumbling(batch_seconds))
        .drop("event_time")
    )
    buffered = windowed.groupBy(*windowed.columns).count()
    closed_batches = buffered.withColumn("_end", F.unix_seconds("window.end")).drop(
        "window"
    )
    output_with_late_rows = output.keeping_late(source.deadlines(batch_seconds))
    return output_with_late_rows.start_batches(
        closed_batches, source.trigger(batch_seconds), process_batch
    )


def referrer_activity_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors, buyers and events per referrer and 10-second window in the stored topic."""
    return replay_tables(spark, data_dir, start_activity_sql, ACTIVITY_MESSAGES).read(
        REFERRER_ACTIVITY_SCHEMA
    )
