"""Idempotent Parquet writes that can be retried after a failure without duplicating rows."""

import json
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.storage import files

_ROWS_PER_WRITER = 4_000_000


def replace_partitions(
    rows: DataFrame, path: str, *partition_by: str, file_format: str = "parquet"
) -> None:
    """Write ``rows`` with dynamic partition overwrite, leaving other partitions unchanged."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).format(file_format).save(path)


def cluster_by_partition(
    rows: DataFrame,
    partition_col: str,
    partition_expr: Column,
    *,
    expands_to: int | None = None,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Add a partition column and repartition by it, so a write produces few, evenly sized files.

    Adaptive query execution splits skewed partitions across tasks based only on shuffle size, but
    each task sorts everything it writes. If rows are exploded before the write, pass the maximum
    output row count as ``expands_to`` and the columns that split large partitions as ``split_by``.
    """
    with_partition_df = rows.withColumn(partition_col, partition_expr)
    if expands_to is None:
        return with_partition_df.hint("rebalance", partition_col)
    num_writers = max(1, math.ceil(expands_to / _ROWS_PER_WRITER))
    return with_partition_df.repartitionByRange(num_writers, partition_col, *split_by)


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any union or join."""
    fields = StructType.fromDDL(schema).fields
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in fields
    ]
    return spark.range(0).select(*columns).limit(0)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema``, or return an empty DataFrame if the table does not exist."""
    if not files.exists(spark, path):
        return empty(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a ``SnapshotTable``, with its commit metadata in ``notes``."""

    version: int
    rows: DataFrame
    notes: dict = field(default_factory=dict)
    path: str | None = None


class SnapshotTable:
    """A versioned, single-writer table that is updated by committing full snapshots.

    Plain Parquet has no MERGE, so a merge reads the latest version and writes the next to a new
    folder. A version is visible only once its commit file exists, so an interrupted write leaves
    the previous one readable. To let in-flight reads finish, an application keeps the last
    ``retain`` versions it wrote to a path. It never deletes another application's versions.
    """

    _VERSION_FOLDER = re.compile(r"v(\d{12})-[0-9a-f]+")
    _COMMIT_FILE = "_commit.json"
    _written_by_path: ClassVar[dict[str, dict[str, files.ManagedFolder]]] = defaultdict(
        dict
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        retain: int = 12,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._retain = retain
        self._partition_by = partition_by
        self._written = self._written_by_path[path]

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one at version -1 if there is none."""
        for name in reversed(files.list_names(self._spark, self._path)):
            version_match = self._VERSION_FOLDER.fullmatch(name)
            commit_file = files.join(self._path, name, self._COMMIT_FILE)
            if version_match and files.exists(self._spark, commit_file):
                metadata = json.loads(files.read_text(self._spark, commit_file))
                return self._snapshot(
                    int(version_match[1]), files.join(self._path, name), metadata
                )
        return Snapshot(-1, empty(self._spark, self._schema))

    def commit(self, rows: DataFrame, version: int, **metadata) -> Snapshot:
        """Commit ``rows`` and the JSON-serializable ``metadata`` together as ``version``."""
        name = f"v{version:012d}-{uuid.uuid4().hex[:8]}"
        folder = files.ManagedFolder(self._spark, files.join(self._path, name))
        rows.write.mode("append").partitionBy(*self._partition_by).parquet(folder.path)
        commit_file = files.join(folder.path, self._COMMIT_FILE)
        files.write_text_atomically(self._spark, commit_file, json.dumps(metadata))
        self._written[name] = folder
        for expired_name in list(self._written)[: -self._retain]:
            self._written.pop(expired_name).remove()
        return self._snapshot(version, folder.path, metadata)

    def replace(self, rows: DataFrame, **metadata) -> Snapshot:
        """Commit ``rows`` as the next version."""
        return self.commit(rows, self.latest().version + 1, **metadata)

    def _renew(self, name: str) -> None:
        """Mark a version as the most recently written for retention purposes."""
        if name in self._written:
            self._written[name] = self._written.pop(name)

    def _read(self, folder: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(folder)

    def _snapshot(self, version: int, folder: str, metadata: dict) -> Snapshot:
        return Snapshot(version, self._read(folder), metadata, folder)
