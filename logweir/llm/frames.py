"""DataFrame utilities shared by the corpus operators."""

import io
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.measures import named
from logweir.llm.arrays import iter_slices
from logweir.session import defaults, register_package_pickle_by_value
from logweir.storage.scratch import materialize

_NUM_SALTS = 1_024

# Without this, shuffle files fill executor disks until the next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory and clean up the resulting shuffle files."""
    with defaults(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


def save_arrays(spark: SparkSession, path: str, **arrays: Any) -> None:
    """Save model parameters to a new directory on any file system that Spark can access."""
    archive = io.BytesIO()
    np.savez(archive, **arrays)
    spark.createDataFrame(pa.table({"npz": [archive.getvalue()]})).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``."""
    return dict(np.load(io.BytesIO(spark.read.parquet(path).first().npz)))


def make_temp_column_names(rows: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``rows``."""
    prefix = "_"
    while any(column.startswith(prefix) for column in rows.columns):
        prefix += "_"
    return [prefix + name for name in names]


def apply_preserving_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` that reads ``input_cols``, and return only the columns of ``rows``.

    Passthrough columns are temporarily renamed so that the transform cannot overwrite them.
    """
    other_cols = rows.drop(*input_cols).columns
    aliases = dict(
        zip(
            other_cols,
            make_temp_column_names(rows, *(f"kept{i}" for i in range(len(other_cols)))),
        )
    )
    names = [aliases.get(name, name) for name in rows.columns]
    return transform(rows.toDF(*names)).select(*names).toDF(*rows.columns)


def row_key() -> list[Column]:
    """Return two non-null hashes that identify a document even if IDs are null or duplicated."""
    return [F.xxhash64("doc_id"), F.xxhash64("text")]


def salt(*columns: Column | str) -> Column:
    """Hash ``columns`` into a fixed number of salt buckets to spread out a hot key."""
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_SALTS)).cast("smallint")


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = 1 << 20,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``compute`` on text batches of about ``slice_bytes`` bytes.

    Nulls are passed as empty strings.
    """

    def apply(texts: pa.Array) -> pa.Array:
        chunks = iter_slices(texts, slice_bytes)
        return pa.concat_arrays(
            [compute(texts[chunk].fill_null("")) for chunk in chunks]
        )

    register_package_pickle_by_value()
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a downstream filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()


class WorkerSingleton:
    """An object built once per Python worker from broadcast data and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class SaltedGroups:
    """Aggregates by a non-null ``key`` and joins the results back, using salting to handle skew.

    Each summary records the salts present in its group and is replicated only for those. The join
    for a hot key is spread across many tasks, while small groups avoid unnecessary replication.
    """

    def __init__(self, rows: DataFrame, key: str, salt_by: Sequence[Column | str]):
        self._rows = rows.withColumn("salt", salt(*salt_by))
        self._key, self._salts = key, f"{key}_salts"

    def summarize(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. The result may be filtered or extended before ``join``."""
        salts = F.collect_set("salt").alias(self._salts)
        return self._rows.groupBy(self._key).agg(salts, *named(aggregates))

    def join(self, summary_df: DataFrame) -> DataFrame:
        """Inner join the rows to their group summaries on key and salt."""
        replicated_df = summary_df.withColumn("salt", F.explode(self._salts)).drop(
            self._salts
        )
        return self._rows.join(replicated_df, [self._key, "salt"]).drop("salt")
