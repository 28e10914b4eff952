"""Streaming warehouse load, driven by file arrival notifications (file_path, modified_at).

Each path is read once. For files that are overwritten in place, use ``plans.incremental``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.lookups import filter_by_load_keys
from tallyhouse.plans.load import run_summary
from tallyhouse.quality.checks import evaluate_profile
from tallyhouse.quality.issues import with_run_metadata
from tallyhouse.quality.profile import (
    merge_counts,
    file_profile,
    first_rows,
    aggregate_check_counts,
    count_first_rows,
)
from tallyhouse.quality.reports import QualityReports
from tallyhouse.settings import (
    REPORTING_PERIOD,
    SPIKE_THRESHOLDS,
    Period,
    Run,
    SpikeThresholds,
)
from tallyhouse.sources.discovery import filter_sales_files
from tallyhouse.sources.ingest import read_files
from tallyhouse.storage.batches import BATCH_ID, BatchTable, KeyedTable, SnapshotTable
from tallyhouse.storage.catalog import Database
from tallyhouse.storage.scratch import checkpoint_result
from tallyhouse.streaming.first_rows import FirstRowTable
from tallyhouse.streaming.job import StreamingJob
from tallyhouse.streaming.revenue import StreamingFact
from tallyhouse.warehouse.layout import (
    FACT_TABLE,
    FILE_LIST_TABLE,
    ISSUE_TABLE,
    RAW_TABLE,
    REPORT_FOLDER,
    publish_marts,
)


class StreamingWarehouse(Database):
    """The warehouse maintained by ``StreamingLoad``. It publishes the same names as a batch load."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        super().__init__(spark, location, name)
        self.raw = BatchTable(spark, f"{location}/{RAW_TABLE}", schemas.INGESTED_ROWS)
        self.files = KeyedTable(
            spark, f"{location}/{FILE_LIST_TABLE}", schemas.READ_FILES, ["file_path"]
        )
        self.fact = StreamingFact(spark, f"{location}/{FACT_TABLE}")
        self.issues = SnapshotTable(spark, f"{location}/{ISSUE_TABLE}", schemas.ISSUES)
        self.reports = QualityReports(spark, f"{location}/{REPORT_FOLDER}")

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, name: str | None = None
    ) -> StreamingWarehouse:
        """Open a streaming warehouse for reading from a session other than the writer's.

        Views are pinned to the latest batch. Old batches expire, so reopen it for each report.
        """
        warehouse = cls(spark, location, name)
        if not warehouse.issues.batch_ids():
            raise FileNotFoundError(
                f"No live warehouse at {location}. Start its load first."
            )
        warehouse.publish()
        return warehouse

    def publish(self) -> None:
        """Point the standard views at the latest batch that is complete in all tables.

        That is the latest batch in the issues table, which is written last. No table is dropped.
        """
        (last_batch_id,) = self.issues.batch_ids()
        orders = self.fact.orders
        batch_tables = {
            RAW_TABLE: self.raw,
            FACT_TABLE: orders.versions,
            ISSUE_TABLE: self.issues,
        }
        queries = {}
        for name, table in batch_tables.items():
            self.publish_table(f"{name}_batches", table)
            queries[
                name
            ] = f"""
                SELECT * FROM {self.full_name(f"{name}_batches")}
                WHERE {BATCH_ID} BETWEEN {table.batch_ids(before=last_batch_id + 1)[0]} AND {last_batch_id}"""
        versions_sql = f"({queries[FACT_TABLE]})"
        fact_sql = orders.query(schemas.FACT.names).format(
            versions=versions_sql, notes=versions_sql
        )
        for name, query in queries.items():
            view_sql = f"SELECT * EXCEPT ({BATCH_ID}) FROM ({query})"
            self.publish_view(name, fact_sql if name == FACT_TABLE else view_sql)
        publish_marts(self)


class StreamingIngest(StreamingJob):
    """Append new sales files to the raw table and record each in the file list, even if it fails."""

    input_schema = schemas.FILE_LISTING

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        folder: str,
        database: str | None = None,
    ):
        super().__init__(spark, location)
        self.folder = folder
        self.warehouse = StreamingWarehouse(spark, location, database)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_sales_files(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        raw = self.warehouse.raw
        files = self.warehouse.files
        processed_files = filter_by_load_keys(
            files.read_batches(files.batch_ids(before=batch_id)), batch, "file_path"
        )
        new_files = batch.join(processed_files, "file_path", "left_anti")
        ingest = read_files(
            checkpoint_result(new_files.dropDuplicates(["file_path"])), self.folder
        )
        run_concurrently(
            self.spark,
            lambda: raw.write(ingest.rows(), batch_id),
            lambda: files.upsert(ingest.files, batch_id),
        )

    def result(self) -> DataFrame:
        return self.warehouse.raw.read()


class StreamingLoad(StreamingIngest):
    """Incrementally maintain a warehouse that matches a full reload of all landed files.

    Only new rows are parsed. They are merged into the fact table and into the running counts used
    by the quality checks. Issues are then recomputed from those counts alone, which clears stale
    ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        folder: str,
        period: Period = REPORTING_PERIOD,
        thresholds: SpikeThresholds = SPIKE_THRESHOLDS,
        database: str | None = None,
    ):
        super().__init__(spark, location, folder, database)
        self.period = period
        self.limits = thresholds
        empty_df = self.warehouse.raw.read_batches([])
        first_row_schema = first_rows(empty_df, "source_path", "source_file").schema
        self.first_rows = FirstRowTable(
            spark, f"{location}/first_rows", first_row_schema, ["source_file"]
        )
        counts_schema = merge_counts(
            aggregate_check_counts(empty_df), count_first_rows(empty_df)
        ).schema
        self.tallies = SnapshotTable(spark, f"{location}/tallies", counts_schema)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        warehouse = self.warehouse
        # A replayed batch may already be published, in which case it is not overwritten.
        if batch_id not in warehouse.issues.batch_ids():
            super().write_batch(batch, batch_id)
            raw_rows = warehouse.raw.read_batches([batch_id])
            _, issues = run_concurrently(
                self.spark,
                lambda: warehouse.fact.write_batch(raw_rows, batch_id),
                lambda: self._check(raw_rows, batch_id),
            )
            warehouse.issues.write(with_run_metadata(issues, Run.start()), batch_id)
        warehouse.publish()
        warehouse.reports.replace(warehouse.issues.read())

    def result(self) -> DataFrame:
        """Return the run summary for all files processed so far."""
        files = self.warehouse.files
        fact = self.warehouse.fact
        issues = self.warehouse.issues
        check_counts = self.tallies.read()
        return run_summary(
            files.read(), check_counts, fact.result(), issues.read(), self.period
        )

    def _check(self, raw_rows: DataFrame, batch_id: int) -> DataFrame:
        # The duplicate check treats null as a regular ID, so map it to a sentinel key.
        keyed_rows = raw_rows.withColumn(
            "order_id", F.expr("coalesce('id ' || order_id, 'no id')")
        )
        self.first_rows.upsert(
            first_rows(keyed_rows, "source_path", "source_file"), keyed_rows, batch_id
        )
        first_row_deltas = self.first_rows.changes(batch_id).withColumnRenamed(
            "sign", "first_rows"
        )
        previous_counts = self.tallies.read(before=batch_id)
        self.tallies.write(
            merge_counts(
                previous_counts, aggregate_check_counts(raw_rows), first_row_deltas
            ),
            batch_id,
        )
        profile = checkpoint_result(file_profile(self.tallies.read()))
        return evaluate_profile(
            profile, self.warehouse.files.read(), self.period, self.limits
        )


def file_control_totals(raw_rows: DataFrame) -> DataFrame:
    """Compute per-file control totals that the sender can use to reconcile a delivery."""
    null_count_sql = " + ".join(
        f"int({name} IS NULL)" for name in schemas.BUSINESS_COLUMNS
    )
    return raw_rows.groupBy("source_path", "business_date", "is_late_arrival").agg(
        F.count("*").alias("row_count"),
        F.expr(f"sum({null_count_sql}) AS null_cells"),
        F.min_by("order_id", "row_number_in_file").alias("first_order_id"),
        F.max_by("order_id", "row_number_in_file").alias("last_order_id"),
    )
