"""Streaming sources for drop folder file arrivals and replays of stored tables."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.sources.discovery import list_folder
from tallyhouse.storage.filesystem import literal_path
from tallyhouse.storage.scratch import checkpoint_result, scratch_scope
from tallyhouse.storage.tables import Table

# By default, Spark ignores files with a modification time over a week older than the newest file.
_MAX_FILE_AGE = "100000d"


@dataclass(frozen=True)
class BatchSize:
    """Size limits for a replay micro-batch. Small files increase parallelism within a batch.

    For small tables, the limits are lowered to produce roughly ``min_batches`` batches.
    """

    files: int = 2000
    rows_per_file: int = 500_000
    min_batches: int = 3


def stream_table(table: Table, files_per_batch: int | None = None) -> DataFrame:
    """Stream a table's existing and newly appended rows using its declared schema."""
    reader = table.spark.readStream.schema(table.schema).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if (path := literal_path(table.path)) != table.path:
        # If the path contains glob characters, Spark reads the whole batch once per file in it.
        files_per_batch = 1
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if table.exists() and not table.files.is_folder(table.path):
        # Spark's file stream source only accepts folders and glob patterns.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return reader.parquet(path)


def replay_table(
    table: Table, location: str, batch_size: BatchSize = BatchSize()
) -> DataFrame:
    """Stream a table's current contents in bounded micro-batches, regardless of its file sizes.

    A separate stream first rewrites the table into small files under ``location``. Its checkpoint
    ensures each source file is split only once, even if the table grows or is replayed again.
    """
    if not table.exists():
        raise FileNotFoundError(f"There is no table at {table.path}.")
    row_count = max(table.read().count(), 1)
    rows_per_file = min(
        batch_size.rows_per_file, math.ceil(row_count / batch_size.min_batches / 4)
    )
    staging_table = Table(table.spark, f"{location}/pieces", table.schema)
    writer = stream_table(table, batch_size.files).writeStream.trigger(
        availableNow=True
    )
    options = {
        "checkpointLocation": f"{location}/checkpoint",
        "maxRecordsPerFile": rows_per_file,
    }
    writer.start(staging_table.path, "parquet", **options).awaitTermination()
    files_per_batch = math.ceil(row_count / rows_per_file) // batch_size.min_batches + 1
    return stream_table(staging_table, min(batch_size.files, files_per_batch))


class ArrivalLog:
    """A log of file arrivals in a drop folder, for storage without event notifications.

    Spark's file stream source cannot watch the folder directly because it skips empty files and
    applies a single schema to all the others.
    """

    def __init__(self, spark: SparkSession, folder: str, location: str):
        self.folder = folder
        self.table = Table(spark, location, schemas.FILE_LISTING)

    def poll(self) -> None:
        """Append an entry for each file that is not yet in the log."""
        with scratch_scope(self.table.spark):
            listing_df = list_folder(self.table.spark, self.folder)
            new_files_df = checkpoint_result(
                listing_df.join(self.table.read(), "file_path", "left_anti")
            )
        if not (self.table.exists() and new_files_df.isEmpty()):
            self.table.append(new_files_df)

    def stream(self) -> DataFrame:
        """Stream each arrival's file_path and modified_at. Call ``poll`` once before starting."""
        return stream_table(self.table)
