"""Names and declared schemas of the stored feeds. ``ts`` is always the arrival time in UTC."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.storage import files

LINES_SCHEMA = "seq bigint, ts timestamp_ntz, line string"
MESSAGES_SCHEMA = "partition_no bigint, msg_offset bigint, ts timestamp_ntz, msg_key string, msg_value string"
RECORDS_SCHEMA = (
    "record_id bigint, event_ts timestamp_ntz, referrer string, action string, "
    "visitor string, page string, product string"
)

LINE_ORDER = ("ts", "seq")
MESSAGE_ID = ("partition_no", "msg_offset")
MESSAGE_ORDER = ("ts", *MESSAGE_ID)

# The partition column of captured and typed tables.
ARRIVAL_HOUR = "arrival_hour"


@dataclass(frozen=True)
class RawTable:
    """A feed stored as the Parquet file or folder ``<name>.parquet`` in a data folder."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return files.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


TEXT_LINES = RawTable("text_lines", LINES_SCHEMA)
ACCESS_LINES = RawTable("access_lines", LINES_SCHEMA)
PAGE_VIEW_MESSAGES = RawTable("page_view_messages", MESSAGES_SCHEMA)
ACTIVITY_MESSAGES = RawTable("activity_messages", MESSAGES_SCHEMA)
ACTIVITY_RECORDS = RawTable("activity_records", RECORDS_SCHEMA)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds with the same columns, adding each feed's name as a leading ``feed`` column."""
    labelled_feeds = [
        df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, labelled_feeds)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate redeliveries, keeping one row per message.

    A redelivery is an exact duplicate, including ``ts``. On a watermarked stream it is therefore
    either still in state or already behind the watermark, and is dropped however late it arrives.
    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
    """
    missing_columns = set(MESSAGE_ID) - set(messages.columns)
    if missing_columns:
        raise ValueError(
            f"messages cannot be told apart without {sorted(missing_columns)}"
        )
    return messages.groupBy(*messages.columns).count().drop("count")
