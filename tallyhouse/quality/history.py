"""Queries over the issue log, which stores data quality issues for all runs and datasets.

A dataset's runs are ordered by run_timestamp and then run_id. Each run reloads all files, so the
latest run reflects the dataset's current state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import null_if_empty, join_sorted
from tallyhouse.functions.parsing import parse_date
from tallyhouse.operators.lookups import join_lookup, key_rows
from tallyhouse.operators.sequences import with_row_number, with_previous_value
from tallyhouse.quality.checks import DUPLICATE_CHECK
from tallyhouse.quality.issues import (
    is_open,
    rank_issues,
    severity_rank,
    summarise_issues,
)
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import checkpoint_result, stage

RUN_ORDER = ("run_timestamp", "run_id")
RUN_KEYS = ("dataset_path", *RUN_ORDER)
FINDING_KEYS = (
    "dataset_path",
    "check_name",
    "severity",
    "source_file",
    "business_date",
    "affected_column",
)
_RUNS_PER_BUCKET = 10_000


def current_issues(log: DataFrame) -> DataFrame:
    """Return the issues from each dataset's latest run."""
    run_key = F.struct(*RUN_ORDER)
    latest = log.groupBy("dataset_path").agg(key_rows(), F.max(run_key).alias("latest"))
    return (
        join_lookup(log, latest, ["dataset_path"])
        .filter(run_key == F.col("latest"))
        .drop("latest")
    )


def open_issues_by_check(issues: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate open issues by check into issue, row and file counts and the worst severity."""
    worst_severity = F.element_at(
        F.lit(["critical", "warning", "info"]), F.min(severity_rank())
    )
    return (
        issues.filter(is_open())
        .groupBy(*by, "check_name")
        .agg(
            F.count("*").alias("issue_count"),
            F.sum("affected_rows").alias("affected_rows"),
            F.count_distinct(null_if_empty("source_file")).alias("files"),
            worst_severity.alias("worst_severity"),
        )
    )


def open_issues_by_date(issues: DataFrame) -> DataFrame:
    """Aggregate open issues across all datasets by business date, check and severity."""
    affected_columns = join_sorted(
        F.collect_set(null_if_empty("affected_column")), "; "
    )
    return (
        issues.withColumn("business_date", parse_date("business_date"))
        .filter(is_open() & F.col("business_date").isNotNull())
        .groupBy("business_date", "check_name", "severity")
        .agg(
            F.count("*").alias("issue_count"),
            F.count_distinct("dataset_path").alias("datasets"),
            F.sum("affected_rows").alias("affected_rows"),
            affected_columns.alias("affected_columns"),
        )
        .orderBy("business_date", severity_rank(), "check_name")
    )


def duplicate_trend(log: DataFrame) -> DataFrame:
    """Compare each run's duplicate row count with the previous run of the same dataset."""
    has_duplicates = (F.col("check_name") == DUPLICATE_CHECK) & (
        F.col("status") == "fail"
    )
    duplicate_count = F.sum(F.when(has_duplicates, F.col("affected_rows")).otherwise(0))
    runs = with_previous_value(
        checkpoint_result(
            log.groupBy(*RUN_KEYS).agg(duplicate_count.alias("duplicate_rows"))
        ),
        "previous_rows",
        "duplicate_rows",
        keys=["dataset_path"],
        order=RUN_ORDER,
        bucket=F.col("run_timestamp").cast("date"),
    )
    delta = F.col("duplicate_rows") - F.col("previous_rows")
    direction = (
        F.when(delta.isNull(), "first").when(delta > 0, "up").when(delta < 0, "down")
    )
    return runs.select(
        *RUN_KEYS,
        "duplicate_rows",
        "previous_rows",
        delta.alias("row_change"),
        direction.otherwise("flat").alias("direction"),
    )


def finding_spells(log: DataFrame) -> DataFrame:
    """Return one row per finding and spell (a maximal streak of consecutive failing runs)."""
    occurrences = stage(
        join_lookup(log.filter(F.col("status") == "fail"), _number_runs(log), RUN_KEYS)
        .groupBy(*FINDING_KEYS, "run_number", "run_timestamp", "next_run_at")
        .agg(F.max("affected_rows").alias("affected_rows"))
    )
    window_kwargs = {
        "keys": FINDING_KEYS,
        "order": ["run_number"],
        "bucket": F.floor(F.col("run_number") / _RUNS_PER_BUCKET),
    }
    # Gaps and islands: the run number minus the occurrence number counts earlier runs without
    # the finding, so it is constant within a streak.
    streaks = stage(
        with_row_number(occurrences, "sighting", **window_kwargs)
        .groupBy(
            *FINDING_KEYS,
            (F.col("run_number") - F.col("sighting")).alias("runs_without"),
        )
        .agg(
            F.min("run_number").alias("run_number"),
            F.min("run_timestamp").alias("first_seen"),
            F.max("run_timestamp").alias("last_seen"),
            F.count("*").alias("runs"),
            F.max("affected_rows").alias("peak_rows"),
            F.max_by("next_run_at", "run_number").alias("resolved_at"),
        )
    )
    return with_row_number(streaks, "spell_number", **window_kwargs).select(
        *FINDING_KEYS,
        F.col("spell_number").cast("int"),
        "first_seen",
        "last_seen",
        "runs",
        "peak_rows",
        "resolved_at",
    )


def _number_runs(log: DataFrame) -> DataFrame:
    """Build a lookup of each run's number within its dataset and the next run's timestamp."""
    runs = checkpoint_result(
        with_row_number(
            log.groupBy(*RUN_KEYS).agg(key_rows()),
            "run_number",
            keys=["dataset_path"],
            order=RUN_ORDER,
            bucket=F.col("run_timestamp").cast("date"),
        )
    )
    next_runs = runs.selectExpr(
        "dataset_path", "run_number - 1 AS run_number", "run_timestamp AS next_run_at"
    )
    return runs.join(next_runs, ["dataset_path", "run_number"], "left")


def mart_dq_summary(spark: SparkSession, data_dir: str, **only: str) -> DataFrame:
    """Return the current issues for every dataset in the issue log, most severe first.

    ``only`` optionally filters on a single severity, check_name or business_date.
    """
    return rank_issues(
        current_issues(tables.issue_log(spark, data_dir)).select(
            "dataset_path",
            "run_id",
            "run_timestamp",
            "check_name",
            "severity",
            "status",
            "affected_rows",
            "message",
            "source_file",
            "business_date",
            "affected_column",
        ),
        **only,
    )


def quality_status_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue counts, overall status and badge for each run in the issue log."""
    return summarise_issues(tables.issue_log(spark, data_dir), by=RUN_KEYS)


def issues_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current open issues in the issue log by dataset and check."""
    issues = current_issues(tables.issue_log(spark, data_dir))
    return open_issues_by_check(issues, by=("dataset_path",))


def date_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current open issues in the issue log by affected business date."""
    return open_issues_by_date(current_issues(tables.issue_log(spark, data_dir)))


def duplicate_trend_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run-over-run duplicate counts. A spike often explains a change in revenue."""
    return duplicate_trend(tables.issue_log(spark, data_dir))


def issue_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each logged finding appeared, how long it lasted and whether it recurred."""
    return finding_spells(tables.issue_log(spark, data_dir))
