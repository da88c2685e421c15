"""Incremental upserts into a large table without shuffling or rewriting the unchanged keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.clock import from_micros
from logweir.storage import files
from logweir.storage.tables import Snapshot, SnapshotTable

_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32
_MAX_UPDATES_PER_BASE = 500


@dataclass(frozen=True)
class Keys:
    """Join keys taken from the columns ``names`` of ``rows``. Matching is null-safe.

    If their estimated ``size`` in bytes is within the broadcast threshold, the keys are broadcast
    to avoid shuffling the target table. Otherwise both sides of the join are shuffled.
    """

    rows: DataFrame
    names: Sequence[str]
    size: int

    @classmethod
    def of(cls, rows: DataFrame, *names: str) -> "Keys":
        """Build keys from ``rows`` and estimate their size. Each join re-evaluates ``rows``."""
        key_bytes = F.octet_length(F.concat_ws("", *names)) + _ROW_OVERHEAD_BYTES
        return cls(rows, names, rows.agg(F.sum(key_bytes)).first()[0] or 0)

    def _match(self, target_df: DataFrame, how: str) -> DataFrame:
        keys_df = self.rows.select(F.struct(*self.names).alias("_key"))
        keys_df = (
            F.broadcast(keys_df)
            if self.size <= _BROADCAST_BYTES
            else keys_df.distinct()
        )
        return target_df.join(keys_df, F.struct(*self.names) == F.col("_key"), how)

    def select(self, target_df: DataFrame) -> DataFrame:
        """Return the rows of ``target_df`` that match one of the keys."""
        return self._match(target_df, "semi")

    def replace(self, target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return ``target_df`` with the rows that match the keys replaced by ``updates_df``."""
        return updates_df.unionByName(self._match(target_df, "anti"))


class KeyedTable(SnapshotTable):
    """A merge-on-read snapshot table: most versions store only the changes since a full *base*.

    The table is compacted into a new base once the cumulative cost of writing these deltas reaches
    the size of the base.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, *key: str):
        super().__init__(spark, path, schema)
        self._key = key

    def update(
        self,
        previous: Snapshot,
        updated_keys: Keys,
        updates_df: DataFrame,
        version: int,
        expire_before: Mapping[str, int] | None = None,
        **metadata,
    ) -> Snapshot:
        """Upsert ``updates_df`` for ``updated_keys`` and commit the result as ``version``.

        ``expire_before`` maps a timestamp column to a cutoff in epoch microseconds; older rows are
        deleted. Cutoffs must never decrease, and expiry is the only way to delete a key.
        """
        metadata["expire_before"] = expire_before or {}
        target_df = previous.rows
        if previous.path is not None:
            base_name = previous.notes.get("base", previous.path.rpartition("/")[2])
            base_bytes = files.total_bytes(
                self._spark, files.join(self._path, base_name)
            )
            changed_bytes = previous.notes.get("changed_bytes", 0) + updated_keys.size
            write_cost = max(changed_bytes, base_bytes / _MAX_UPDATES_PER_BASE)
            total_cost = previous.notes.get("spent_bytes", 0) + write_cost
            if total_cost < base_bytes:
                metadata |= {
                    "base": base_name,
                    "changed_bytes": changed_bytes,
                    "spent_bytes": total_cost,
                }
                target_df = self._read(previous.path).filter(
                    F.lit("base" in previous.notes)
                )
                self._renew(base_name)
        return self.commit(
            _drop_expired(updated_keys.replace(target_df, updates_df), metadata),
            version,
            **metadata,
        )

    def _snapshot(self, version: int, folder: str, metadata: dict) -> Snapshot:
        snapshot = super()._snapshot(version, folder, metadata)
        if "base" not in metadata:
            return snapshot
        base_df = _drop_expired(
            self._read(files.join(self._path, metadata["base"])), metadata
        )
        changed_keys = Keys(snapshot.rows, self._key, metadata["changed_bytes"])
        return replace(snapshot, rows=changed_keys.replace(base_df, snapshot.rows))


def _drop_expired(rows: DataFrame, metadata: dict) -> DataFrame:
    for column, cutoff_micros in metadata["expire_before"].items():
        rows = rows.filter(F.col(column) >= from_micros(F.lit(cutoff_micros)))
    return rows
