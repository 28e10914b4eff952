"""Daily load from a drop folder into the warehouse, its marts and the quality reports.

Every run is a full refresh of all outputs from all files, so a failed run can simply be retried.
Readers see the previous run until the new one completes. Quality issues never fail a run.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import (
    FACT_DETAILS,
    fact_orders,
    has_valid_order,
    unique_order_outcomes,
    order_outcomes,
    normalize_fact_columns,
)
from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions import money
from tallyhouse.operators.sieves import union_split_parts, split_duplicate_candidates
from tallyhouse.operators.stacking import full_outer_join_all, union_by_name
from tallyhouse.quality.checks import evaluate_profile, load_issues
from tallyhouse.quality.deliveries import missing_dates
from tallyhouse.quality.issues import with_run_metadata, summarise_issues
from tallyhouse.quality.profile import (
    file_profile,
    first_file,
    aggregate_check_counts,
    count_first_rows_by_file,
)
from tallyhouse.quality.reports import QualityReports
from tallyhouse.reporting.dashboard import dashboard_figures, issue_panels
from tallyhouse.schemas import FACT, READ_FILES
from tallyhouse.settings import (
    REPORTING_PERIOD,
    SPIKE_THRESHOLDS,
    Period,
    Run,
    SpikeThresholds,
)
from tallyhouse.sources import tables
from tallyhouse.sources.discovery import discover_files
from tallyhouse.sources.ingest import read_files
from tallyhouse.storage.catalog import Database
from tallyhouse.storage.scratch import (
    new_scratch_path,
    checkpoint_result,
    scratch_scope,
)
from tallyhouse.storage.tables import would_write_small_files
from tallyhouse.warehouse.layout import (
    IS_BOOKED,
    ISSUE_TABLE,
    TABLES,
    Edition,
    Warehouse,
)
from tallyhouse.warehouse.marts import MART_VIEWS

logger = logging.getLogger(__name__)


def load_folder(
    folder: str,
    warehouse: Warehouse,
    period: Period = REPORTING_PERIOD,
    thresholds: SpikeThresholds = SPIKE_THRESHOLDS,
    run: Run | None = None,
) -> DataFrame:
    """Run the full load on a drop folder and return its ``run_summary``."""
    run = run or Run.start()
    logger.info("Run %s loads %s into %s", run.run_id, folder, warehouse.location)
    with scratch_scope(warehouse.spark), warehouse.loading() as edition:
        files = replace_raw_rows(
            discover_files(warehouse.spark, folder), folder, edition
        )
        profile = _check_and_clean(
            edition.raw.read(), files, edition, period, thresholds, run
        )
    return checkpoint_result(
        run_summary(files, profile, edition.fact.read(), edition.issues.read(), period)
    )


def replace_raw_rows(files: DataFrame, folder: str, edition: Edition) -> DataFrame:
    """Overwrite the raw table with rows from the discovered files and return their read status.

    The read status, which includes skipped files, is also persisted alongside the tables.
    """
    with scratch_scope(files.sparkSession):
        ingest = read_files(files, folder)
        run_concurrently(
            files.sparkSession,
            lambda: edition.replace_raw(ingest.rows(), gather=False),
            lambda: edition.files.replace(ingest.files),
        )
    return ingest.files


def rebuild(
    raw: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    period: Period = REPORTING_PERIOD,
    thresholds: SpikeThresholds = SPIKE_THRESHOLDS,
) -> None:
    """Rebuild the warehouse from previously ingested rows and file metadata stored elsewhere."""
    manifest = files.withColumnRenamed("delivered_at", "modified_at")
    manifest = manifest.withColumn("failed", F.col("header_columns").isNull())
    with scratch_scope(warehouse.spark), warehouse.loading() as edition:
        run_concurrently(
            warehouse.spark,
            lambda: edition.replace_raw(raw, gather=would_write_small_files(raw)),
            lambda: edition.files.replace(manifest.to(READ_FILES)),
            lambda: _check_and_clean(
                raw, files, edition, period, thresholds, Run.start()
            ),
        )


def _check_and_clean(
    raw: DataFrame,
    files: DataFrame,
    edition: Edition,
    period: Period,
    thresholds: SpikeThresholds,
    run: Run,
) -> DataFrame:
    """Overwrite the fact and issue tables and return the file profile of the raw rows.

    A single shuffle on order id finds both the first row, for the duplicate check, and the row
    retained by deduplication. Rows with a unique order id skip the shuffle.
    """

    def clean_orders() -> DataFrame:
        duplicate_candidates, unique_rows = split_duplicate_candidates(raw, "order_id")
        outcomes = union_split_parts(
            order_outcomes(duplicate_candidates, *FACT_DETAILS, also=[first_file()]),
            unique_order_outcomes(unique_rows).withColumn(
                "first_file", F.col("source_file")
            ),
        )
        output_columns = [*FACT.names, "first_file", has_valid_order().alias(IS_BOOKED)]
        outcomes = normalize_fact_columns(outcomes).select(*output_columns)
        return edition.replace_order_ids(outcomes, would_write_small_files(raw))

    check_counts, order_ids = run_concurrently(
        raw.sparkSession,
        lambda: checkpoint_result(aggregate_check_counts(raw)),
        clean_orders,
    )
    profile = checkpoint_result(
        file_profile(check_counts, count_first_rows_by_file(order_ids))
    )
    edition.issues.replace(
        with_run_metadata(evaluate_profile(profile, files, period, thresholds), run)
    )
    return profile


def find_load_gaps(files: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """List the gaps to backfill before a rerun: missing dates in order, then failed files."""
    missing = missing_dates(files, period).selectExpr(
        "'missing_date' AS gap", "business_date"
    )
    failed = files.filter(F.col("header_columns").isNull())
    failed = failed.selectExpr(
        "'failed_file' AS gap", "business_date", "file_path", "file_name"
    )
    return union_by_name(missing, failed).orderBy(
        F.desc("gap"), "business_date", "file_path"
    )


def run_summary(
    files: DataFrame,
    profile: DataFrame,
    fact: DataFrame,
    issues: DataFrame,
    period: Period,
) -> DataFrame:
    """Return a single-row summary of a load's file, row and issue counts and net revenue."""
    metrics = full_outer_join_all(
        files.agg(
            F.count("*").alias("files_discovered"),
            F.count_if("is_late_arrival").alias("late_files"),
            F.count_if(F.col("header_columns").isNull()).alias("failed_files"),
        ),
        missing_dates(files, period).agg(F.count("*").alias("missing_dates")),
        profile.agg(
            F.sum("row_count").alias("raw_rows"),
            F.sum("valid_rows").alias("valid_rows"),
        ),
        fact.agg(
            F.count("*").alias("clean_rows"), money.total("net_revenue").alias("net")
        ),
        summarise_issues(issues),
    )
    return metrics.fillna(0, ["raw_rows", "valid_rows"]).selectExpr(
        "files_discovered",
        "late_files",
        "missing_dates",
        "failed_files",
        "raw_rows",
        "raw_rows - valid_rows AS invalid_rows_dropped",
        "valid_rows - clean_rows AS duplicate_rows_removed",
        "clean_rows",
        "critical_issues",
        "warning_issues",
        "overall_status",
        "net AS total_net_revenue",
    )


def summarise_tables(warehouse: Database) -> DataFrame:
    """Return the row count and net revenue of each table and view, for reconciliation."""

    def summarise_table(name: str, kind: str) -> DataFrame:
        df = warehouse.table(name)
        net_revenue = (
            money.total("net_revenue") if "net_revenue" in df.columns else F.lit(None)
        )
        return df.agg(
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("object_kind"),
            F.count("*").alias("row_count"),
            F.when(F.count("*") > 0, net_revenue).cast("double").alias("net_revenue"),
        )

    object_kinds = dict.fromkeys(TABLES, "table") | dict.fromkeys(MART_VIEWS, "view")
    return union_by_name(
        *[summarise_table(name, kind) for name, kind in object_kinds.items()]
    )


def fact_orders_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite a warehouse's fact table with the cleaned raw orders and return it."""
    fact = _create_warehouse(spark, location).edition.fact
    fact.replace(fact_orders(tables.raw_orders(spark, data_dir)))
    return fact.read()


def quality_check_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run all checks, overwrite a warehouse's issue table and return the findings."""
    issues = _create_warehouse(spark, location).edition.issues
    issues.replace(with_run_metadata(load_issues(spark, data_dir), Run.start()))
    return issues.read().drop("run_id", "run_timestamp")


def quality_report_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run all checks, overwrite the quality reports and return a summary of their contents."""
    reports = QualityReports(spark, location or new_scratch_path(spark, "reports"))
    reports.replace(
        checkpoint_result(with_run_metadata(load_issues(spark, data_dir), Run.start()))
    )
    csv_totals = reports.issues().agg(
        F.count("*").alias("csv_rows"),
        F.sum("affected_rows").alias("csv_affected_rows"),
    )
    return full_outer_join_all(
        reports.summary().drop("run_id", "run_timestamp"), csv_totals
    )


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild a warehouse from raw orders and files and return its ``summarise_tables`` result."""
    return summarise_tables(_rebuild_warehouse(spark, data_dir, location))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return dashboard metrics from the warehouse at ``location``, building one if omitted."""
    return dashboard_figures(_open_or_build_warehouse(spark, data_dir, location))


def dashboard_issue_panels(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the open issues that determine the dashboard's status badge, one panel per check."""
    return issue_panels(
        _open_or_build_warehouse(spark, data_dir, location).table(ISSUE_TABLE)
    )


def _open_or_build_warehouse(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    if location is None:
        return _rebuild_warehouse(spark, data_dir, None)
    return Warehouse.open(spark, location)


def _rebuild_warehouse(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    warehouse = _create_warehouse(spark, location)
    rebuild(
        tables.raw_orders(spark, data_dir), tables.raw_files(spark, data_dir), warehouse
    )
    return warehouse


def _create_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    return Warehouse(spark, location or new_scratch_path(spark, "warehouse"))
