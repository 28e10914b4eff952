"""Incrementally ingest the files that the load ledger does not record as committed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.settings import Run, utc_now
from tallyhouse.sources.discovery import list_folder, filter_sales_files
from tallyhouse.sources.ingest import read_files
from tallyhouse.storage.scratch import scratch_scope, stage
from tallyhouse.storage.tables import DatePartitionedTable, Table


def find_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files whose current version is not committed, with a ``reason`` column.

    The reason is ``changed`` if another version was committed, ``interrupted`` if a run started
    the file without committing it, and otherwise ``new``.
    """
    is_committed = F.col("load_state") == "committed"
    committed_files = ledger.filter(is_committed).selectExpr(
        "file_path", "file_modified_at AS modified_at"
    )
    reason = F.when(F.bool_or(is_committed), "changed").otherwise("interrupted")
    return (
        files.join(
            committed_files.distinct(), ["file_path", "modified_at"], "left_anti"
        )
        .join(
            ledger.groupBy("file_path").agg(reason.alias("reason")), "file_path", "left"
        )
        .fillna("new", "reason")
    )


def ingest_pending(
    folder: str,
    raw: DatePartitionedTable,
    ledger: Table,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Load the folder's pending files into the raw table and return the outcome for each file.

    A file's existing rows are deleted and its new rows appended before the ledger marks it as
    committed. A run interrupted at any point therefore leaves its files pending for the next run
    to retry. Failed files also stay pending. The folder is listed unless ``listing`` is provided.
    """
    spark, run = raw.spark, Run.start()

    def log_load_state(files: DataFrame, state: str) -> None:
        ledger_columns = {
            "run_id": F.lit(run.run_id),
            "file_modified_at": F.col("modified_at"),
            "load_state": F.lit(state),
            "logged_at": timestamp_ntz_literal(utc_now()),
        }
        ledger.append(files.withColumns(ledger_columns))

    with scratch_scope(spark):
        listing = list_folder(spark, folder) if listing is None else listing
        pending = stage(find_pending_files(filter_sales_files(listing), ledger.read()))
        log_load_state(pending, "started")
        ingest_result = read_files(pending, folder)
        raw.recover()
        existing_files = raw.read_dates(raw.dates_in(pending)).select(
            "business_date", "source_path"
        )
        stale_files = existing_files.distinct().join(
            pending, F.expr("source_path = file_path"), "left_semi"
        )
        raw.delete(stage(stale_files), "source_path")
        raw.append(ingest_result.rows())
        log_load_state(ingest_result.files.filter(~F.col("failed")), "committed")
    return ingest_result.files.selectExpr(
        "file_path",
        "reason",
        "if(failed, 'failed', 'loaded') AS outcome",
        "if(failed, 0, records) AS rows_loaded",
    )
