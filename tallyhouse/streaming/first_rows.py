"""Deduplicate by key, keeping the first row in load order regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tallyhouse.functions.paths import load_order_key
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.storage.batches import BATCH_ID, CompactedTable
from tallyhouse.storage.scratch import stage

_CARRIED_OVER_COLUMN = "is_carried_over"


class FirstRowTable:
    """One row per order_id, which must not be null. Rows need source_path and row_number_in_file.

    Each batch writes only rows that are new or precede the stored row in load order. The latter
    record the batch ID of the row they supersede, and readers filter that row out (merge-on-read).
    A late file therefore causes no rewrite until the next compaction, however old the superseded
    row is. ``tracked_columns`` are copied from the superseded row, so that aggregates over them
    can be corrected from ``changes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        tracked_columns: Sequence[str] = (),
    ):
        self.columns = schema.names
        self.noted = tracked_columns
        tracked_fields = [
            StructField(BATCH_ID, LongType()),
            *(schema[name] for name in tracked_columns),
        ]
        displaced_fields = [
            StructField(f"displaced_{field.name}", field.dataType)
            for field in tracked_fields
        ]
        carried_over_field = StructField(_CARRIED_OVER_COLUMN, BooleanType())
        self.versions = CompactedTable(
            spark, path, StructType([*schema, *displaced_fields, carried_over_field])
        )

    def upsert(self, updates: DataFrame, order_ids: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has one row per order_id.

        ``order_ids`` is any cheaper DataFrame that contains every ID in ``updates``. Stored rows
        are filtered to those IDs, so a small batch scans the table's IDs without shuffling them.
        """
        stored = self.versions.read_batches(self.versions.batch_ids(before=batch_id))
        tracked_columns = [BATCH_ID, *self.noted]
        existing_rows = (
            stored.join(
                order_ids.select("order_id").distinct(), "order_id", "left_semi"
            )
            .groupBy("order_id")
            .agg(
                F.min(
                    F.struct(load_order_key().alias("place"), *tracked_columns)
                ).alias("rival")
            )
        )
        output_rows = (
            updates.join(existing_rows, "order_id", "left")
            .filter(F.col("rival").isNull() | (load_order_key() < F.col("rival.place")))
            .withColumns(
                {f"displaced_{name}": F.col("rival")[name] for name in tracked_columns}
            )
            .withColumn(_CARRIED_OVER_COLUMN, F.lit(False))
            .select(*self.versions.columns)
        )
        if self.versions.compacts(batch_id):
            output_rows = stage(output_rows)
            unchanged_rows = self.read(before=batch_id).join(
                output_rows, "order_id", "left_anti"
            )
            output_rows = union_by_name(
                output_rows,
                unchanged_rows.withColumn(_CARRIED_OVER_COLUMN, F.lit(True)),
            )
        self.versions.write(output_rows, batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the tracked columns of a batch's inserts (``sign`` 1) and retractions (-1)."""
        inserted = self.versions.read_batches([batch_id]).filter(
            ~F.col(_CARRIED_OVER_COLUMN)
        )
        retracted = inserted.filter(F.col(f"displaced_{BATCH_ID}").isNotNull())
        return inserted.selectExpr(*self.noted, "1L AS sign").union(
            retracted.selectExpr(*[f"displaced_{name}" for name in self.noted], "-1L")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the first row per ID from all complete batches, or those before a given batch."""
        versions = self.versions.read_batches(self.versions.batch_ids(before))
        # Few rows supersede another. Staging tells Spark their size, so it avoids a full shuffle.
        tombstones = stage(
            versions.select("order_id", f"displaced_{BATCH_ID}").dropna()
        )
        return versions.sparkSession.sql(
            self.query(self.columns), versions=versions, notes=tombstones
        )

    @staticmethod
    def query(columns: Sequence[str]) -> str:
        """Return a SQL template that selects the rows in {versions} with no tombstone in {notes}."""
        return f"""
            SELECT {", ".join(columns)} FROM {{versions}} AS old ANTI JOIN {{notes}} AS new
            ON old.order_id = new.order_id AND old.{BATCH_ID} = new.displaced_{BATCH_ID}"""
