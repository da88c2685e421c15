"""A plain Parquet table, partitioned by arrival hour, that supports upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.clock import format_hour
from logweir.sources.tables import ARRIVAL_HOUR
from logweir.storage import files
from logweir.storage.keyed import Keys
from logweir.storage.tables import SnapshotTable, empty, read_table, replace_partitions


class HourlyTable:
    """A single-writer table with one row per ``key``. A key's ``ts`` must stay in the same hour.

    Spark overwrites a partition by deleting it first. Upserts into existing partitions are
    therefore written to a staging table first, so that an interrupted write can be recovered.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key
        self._pending = SnapshotTable(
            spark, files.join(path, "_pending"), schema, retain=1
        )

    def read(self) -> DataFrame:
        return read_table(self._spark, self._path, self._schema)

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by key, rewriting only the affected hour partitions."""
        self.recover()
        rows = rows.select(*empty(self._spark, self._schema).columns)
        if not (partition_paths := self._stored_hours(rows)):
            self._write(rows)
            return
        existing_df = self._spark.read.schema(self._schema).parquet(*partition_paths)
        merged_df = Keys.of(rows, *self._key).replace(existing_df, rows)
        self._pending.replace(merged_df, is_pending=True)
        self.recover()

    def recover(self) -> None:
        """Apply the staged merge, if one is pending or was interrupted."""
        staged = self._pending.latest()
        if staged.notes.get("is_pending"):
            self._write(staged.rows)
            self._pending.replace(empty(self._spark, self._schema))

    def _stored_hours(self, rows: DataFrame) -> list[str]:
        existing_names = set(files.list_names(self._spark, self._path))
        hours = (
            rows.select(format_hour("ts")).distinct().collect()
            if existing_names
            else []
        )
        affected_partitions = existing_names & {
            f"{ARRIVAL_HOUR}={hour}" for (hour,) in hours
        }
        return [files.join(self._path, name) for name in sorted(affected_partitions)]

    def _write(self, rows: DataFrame) -> None:
        with_hour_df = rows.withColumn(ARRIVAL_HOUR, format_hour("ts"))
        replace_partitions(with_hour_df, self._path, ARRIVAL_HOUR)
