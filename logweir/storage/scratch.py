"""Intermediate tables materialized to shared storage, so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from logweir.functions.measures import named
from logweir.session import is_local
from logweir.storage import files


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()


def _create_managed_folder(spark: SparkSession, label: str) -> files.ManagedFolder:
    path = files.join(_get_checkpoint_dir(spark), f"logweir-{label}-{uuid.uuid4().hex}")
    folder = files.ManagedFolder(spark, path)
    folder.remove_on_exit()
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return _create_managed_folder(spark, label).path


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    path = files.join(folder, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage for reuse, truncating the lineage.

    Unlike a cache, the table survives executor loss. Unlike ``checkpoint()``, it supports column
    pruning and gives the planner accurate size statistics for choosing a join strategy.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


class IterationMaterializer:
    """Materializes the result of each loop iteration, keeping only the latest on disk."""

    def __init__(self, label: str):
        self._label = label
        self._previous: files.ManagedFolder | None = None

    def advance(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize the next iteration; return it with the metrics observed during the write."""
        observation = Observation()
        folder = _create_managed_folder(rows.sparkSession, self._label)
        materialized_df = _write_and_read(
            rows.observe(observation, *named(metrics)), folder.path
        )
        if self._previous is not None:
            self._previous.remove()
        self._previous = folder
        return materialized_df, observation.get
