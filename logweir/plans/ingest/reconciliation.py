"""End-to-end reconciliation of sent and received shop events per visitor.

The message format has no quoting, so consumers reject messages with a comma inside a field.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.measures import coalesce_zero
from logweir.plans.ingest.publish import publish_to_folder
from logweir.plans.ingest.quarantine import ReconciliationError
from logweir.plans.ingest.typed_tables import REJECTED_MESSAGES_SCHEMA
from logweir.sources import activity
from logweir.sources.tables import ACTIVITY_RECORDS, MESSAGES_SCHEMA
from logweir.storage import files
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.tables import SnapshotTable, read_table
from logweir.streaming.feeds import Feed, ParquetFeed, RunMode
from logweir.streaming.output import Output, cached
from logweir.streaming.supervise import await_termination

RECEIVED_COUNTS_SCHEMA = "visitor string, received_events bigint, received_sales bigint"

_REJECTED_TABLE = "rejected"


def _count_aggregates(prefix: str) -> list[Column]:
    sales = F.count_if(activity.is_action(activity.SALE))
    return [F.count("*").alias(f"{prefix}_events"), sales.alias(f"{prefix}_sales")]


def start_received_counts(
    source: Feed, output: Output, *, trigger_seconds: int = 10
) -> StreamingQuery:
    """Append per-visitor event and sale counts for each micro-batch, and quarantine rejects."""

    def process_batch(batch: DataFrame, trigger_id: int) -> None:
        with cached(batch) as messages:
            accepted = messages.filter("reason IS NULL")
            output.append(
                accepted.groupBy("visitor").agg(*_count_aggregates("received")),
                trigger_id,
            )
            rejected = messages.filter("reason IS NOT NULL").drop(
                "msg_key", *activity.FIELDS
            )
            output.append(rejected, trigger_id, _REJECTED_TABLE)

    messages = activity.parse(source.rows())
    return output.start_batches(
        messages, source.trigger(trigger_seconds), process_batch
    )


def read_rejected(output: Output) -> DataFrame:
    """Read the messages that could not be parsed as events, with their rejection reasons."""
    return output.read(REJECTED_MESSAGES_SCHEMA, _REJECTED_TABLE)


def reconcile_counts(records: DataFrame, output: Output) -> DataFrame:
    """Compare per-visitor counts of sent ``records`` with those from ``start_received_counts``.

    A null visitor is serialized as an empty string. Raises ``ReconciliationError`` unless every
    record was either received or rejected.
    """
    sent = records.groupBy(F.coalesce("visitor", F.lit("")).alias("visitor")).agg(
        *_count_aggregates("sent")
    )
    combined = sent.unionByName(
        output.read(RECEIVED_COUNTS_SCHEMA), allowMissingColumns=True
    )
    totals = {
        name: coalesce_zero(F.sum(name)).alias(name) for name in combined.columns[1:]
    }
    lost_events = (totals["sent_events"] - totals["received_events"]).alias(
        "lost_events"
    )
    event_counts = [totals["sent_events"], totals["received_events"], lost_events]
    report = combined.groupBy("visitor").agg(
        *event_counts, totals["sent_sales"], totals["received_sales"]
    )
    table = SnapshotTable(output.spark, output.folder("report"), report.schema.toDDL())
    report = table.replace(report).rows

    missing_count = report.agg(coalesce_zero(F.sum("lost_events"))).first()[0]
    if missing_count != (rejected_count := read_rejected(output).count()):
        raise ReconciliationError(
            f"{missing_count} records were not received, but {rejected_count} were rejected"
        )
    return report


def reconcile_activity(records: DataFrame, path: str, *, topic: str) -> DataFrame:
    """Publish shop records to the ``topic`` folder, stream them back, and reconcile the counts.

    Safe to rerun after an interruption or with more records: only records missing from the topic
    are published, and the stream resumes from its checkpoint. The report is also written to
    ``<path>/report``.
    """
    spark = records.sparkSession
    output = Output(records.sparkSession, path)
    published_ids = read_table(spark, topic, MESSAGES_SCHEMA).select(
        F.col("msg_offset").alias("record_id")
    )
    publish_to_folder(records.join(published_ids, "record_id", "anti"), topic)
    feed = ParquetFeed(spark, topic, MESSAGES_SCHEMA, until=RunMode.CAUGHT_UP)
    await_termination(start_received_counts(feed, output))
    return reconcile_counts(records, output)


def activity_reconciliation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent, received and lost events per visitor for the stored shop records."""
    folder = create_scratch_folder(spark, "reconciliation")
    records = ACTIVITY_RECORDS.read(spark, data_dir)
    return reconcile_activity(
        records, files.join(folder, "job"), topic=files.join(folder, "topic")
    )
