"""Streaming sink tables with one partition per micro-batch.

Each batch writes only its own partition and reads only those of earlier batches. Writes are
therefore idempotent: a batch replayed after a restart overwrites its previous attempt. Write cost
scales with the size of the batch rather than the size of the table.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.storage.tables import SUCCESS_MARKER_KEY, Table

logger = logging.getLogger(__name__)

BATCH_ID = "batch_id"
# Minimum number of batches for which an obsolete partition is retained.
_GRACE_BATCHES = 3


class BatchTable(Table):
    """A table appended to one micro-batch at a time, partitioned by ``batch_id``."""

    partition_columns = (BATCH_ID,)

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(
            spark, path, StructType([*schema, StructField(BATCH_ID, LongType())])
        )
        self.columns = schema.names

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt."""
        writer = df.select(*self.columns).write.option(SUCCESS_MARKER_KEY, True)
        writer.parquet(self._folder(batch_id), mode="overwrite")

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally only those below ``before``."""
        name_parts = [name.partition("=") for name in self.files.names(self.path)]
        ids = sorted(int(value) for key, _, value in name_parts if key == BATCH_ID)
        if ids and not self.files.exists(f"{self._folder(ids[-1])}/_SUCCESS"):
            ids.pop()
        return [batch_id for batch_id in ids if before is None or batch_id < before]

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch_id column."""
        return self._read([self._folder(batch_id) for batch_id in batch_ids])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        return self.read_batches(self.batch_ids(before)).drop(BATCH_ID)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID}={batch_id}"


class CompactedTable(BatchTable):
    """A table whose live rows are compacted into one partition every ``compact_every`` batches.

    Readers start at the last committed compaction, so an interrupted compaction loses no data.
    A writer deletes its own obsolete partitions after a grace period that allows for active
    readers and replays. Obsolete partitions from previous writers are only logged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        compact_every: int = 20,
    ):
        super().__init__(spark, path, schema)
        self.compact_every = compact_every
        self._own_batches: set[int] = set()

    def compacts(self, batch_id: int) -> bool:
        """Return whether this batch must compact the earlier ones."""
        return batch_id > 0 and batch_id % self.compact_every == 0

    def batch_ids(self, before: int | None = None) -> list[int]:
        ids = super().batch_ids(before)
        last_compaction_id = max(filter(self.compacts, ids), default=0)
        return [batch_id for batch_id in ids if batch_id >= last_compaction_id]

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        self._own_batches.add(batch_id)
        if self.compacts(batch_id):
            expired_ids = set(
                super().batch_ids(
                    before=batch_id - max(self.compact_every, _GRACE_BATCHES)
                )
            )
            for expired_id in expired_ids & self._own_batches:
                self.files.remove(self._folder(expired_id))
            if orphaned_ids := expired_ids - self._own_batches:
                logger.info(
                    "Batches up to %d in %s can be deleted",
                    max(orphaned_ids),
                    self.path,
                )
            self._own_batches -= expired_ids


class SnapshotTable(CompactedTable):
    """A small table fully rewritten by each batch. Readers see the last committed snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, compact_every=1)


class KeyedTable(CompactedTable):
    """A table with one row per key, taken from the latest batch that contains the key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 20,
    ):
        super().__init__(spark, path, schema, compact_every)
        self.keys = keys

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must contain at most one row per key."""
        if self.compacts(batch_id):
            updates_df = df.select(*self.columns, F.lit(batch_id).alias(BATCH_ID))
            df = self._latest(
                self.read_batches(self.batch_ids(batch_id)).unionByName(updates_df)
            )
        self.write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        return self._latest(self.read_batches(self.batch_ids(before)))

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(c, BATCH_ID).alias(c) for c in self.columns if c not in self.keys
        ]
        return versions_df.groupBy(*self.keys).agg(*latest_values).select(*self.columns)
