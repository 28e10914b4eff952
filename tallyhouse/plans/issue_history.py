"""Persist issues across runs, since the warehouse's issue table is overwritten on every load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tallyhouse import schemas
from tallyhouse.concurrency import run_concurrently
from tallyhouse.quality.checks import load_issues
from tallyhouse.quality.issues import is_open, with_run_metadata
from tallyhouse.settings import Run
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import new_scratch_path, checkpoint_result
from tallyhouse.storage.tables import DatePartitionedTable

MONTH_CLOSE_RUN = Run("march-close", datetime(2025, 4, 10, 3))


class IssueHistory:
    """An issue log partitioned by run date."""

    def __init__(self, spark: SparkSession, location: str):
        schema = StructType([*schemas.ISSUE_LOG, StructField("run_date", DateType())])
        self.table = DatePartitionedTable(
            spark, location, schema, date_column="run_date"
        )

    def start_from(self, issue_log: DataFrame) -> None:
        """Overwrite the history with an existing issue log."""
        self.table.replace(_with_run_date(issue_log))

    def record(self, issues: DataFrame, run: Run, dataset_path: str) -> None:
        """Append a run's issues, replacing any written by an earlier attempt of the same run."""
        self.table.recover()
        is_current_run = F.col("run_id") == run.run_id
        attempt_dates = self.table.dates_in(self.table.read().filter(is_current_run))
        self.table.rewrite_dates(
            self.table.read_dates(attempt_dates).filter(~is_current_run), attempt_dates
        )
        run_issues = with_run_metadata(issues, run).withColumn(
            "dataset_path", F.lit(dataset_path)
        )
        self.table.append(_with_run_date(run_issues))

    def read(self) -> DataFrame:
        """Return the issues from all recorded runs."""
        if not self.table.exists():
            raise FileNotFoundError(f"No run has been recorded in {self.table.path}.")
        return self.table.read()

    def by_day(self) -> DataFrame:
        """Count runs, issues and affected rows by run date and check."""
        return (
            self.table.read()
            .groupBy("run_date", "check_name")
            .agg(
                F.count_distinct("run_id").alias("runs"),
                F.count("*").alias("issue_rows"),
                F.count_if(is_open()).alias("open_issues"),
                F.sum("affected_rows").alias("affected_rows"),
            )
        )


def _with_run_date(issue_log: DataFrame) -> DataFrame:
    return issue_log.withColumn("run_date", F.col("run_timestamp").cast("date"))


def issue_history_append(
    spark: SparkSession,
    data_dir: str,
    run: Run = MONTH_CLOSE_RUN,
    dataset_path: str = "all-shops",
) -> DataFrame:
    """Record raw order issues in a copy of the log, retry the write, and return daily totals."""
    history = IssueHistory(spark, new_scratch_path(spark, "issue-history"))
    issues, _ = run_concurrently(
        spark,
        lambda: checkpoint_result(load_issues(spark, data_dir)),
        lambda: history.start_from(tables.issue_log(spark, data_dir)),
    )
    history.record(issues, run, dataset_path)
    history.record(issues, run, dataset_path)
    return history.by_day()
