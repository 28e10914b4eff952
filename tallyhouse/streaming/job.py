"""Base classes for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.sources import tables
from tallyhouse.sources.streams import BatchSize, replay_table
from tallyhouse.storage.batches import KeyedTable
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.tables import Table, create_local_df

logger = logging.getLogger(__name__)


class StreamingJob(ABC):
    """A job that stores its tables and checkpoint under ``location`` and resumes from there.

    Spark replays the last micro-batch after a restart, so ``write_batch`` must be idempotent.
    """

    # The columns that the job reads. Spark does not prune columns based on what write_batch uses.
    input_schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, with Spark-managed state."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with one of Spark's triggers, such as ``processingTime="5 minutes"``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.write_batch(batch, batch_id)
            logger.info("Batch %d is stored in %s", batch_id, self.location)

        return (
            self.transform(stream.select(*self.input_schema.names))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the ``result``."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def backfill(
        self, data_dir: str, table_name: str, batch_size: BatchSize = BatchSize()
    ) -> DataFrame:
        """Replay a table from ``data_dir`` in micro-batches. The backfill is resumable."""
        table = Table(
            self.spark, tables.location(data_dir, table_name), self.input_schema
        )
        return self.catch_up(
            replay_table(table, f"{self.location}/replayed_{table_name}", batch_size)
        )


class StreamingAggregate(StreamingJob):
    """A streaming aggregation whose changed rows are upserted into a table after each batch.

    No watermark is set, because late data must always be counted. The state is one row per key.
    """

    output_mode = "update"
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = self.transform(create_local_df(spark, [], self.input_schema)).schema
        self.table = KeyedTable(spark, f"{location}/table", schema, self.keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
