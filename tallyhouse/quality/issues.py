"""The issue record shared by all checks, and helpers to summarise and rank issues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.settings import Run


def issue_columns(
    check_name: str,
    severity: Column | str,
    message: Column | str,
    *,
    status: str = "fail",
    source_file: Column | str = "",
    business_date: Column | str = "",
    affected_column: Column | str = "",
    affected_rows: Column | int = 0,
) -> list[Column]:
    """Build an issue's columns. Python values become literals; unused text fields are empty."""
    return [
        F.lit(check_name).alias("check_name"),
        F.lit(severity).alias("severity"),
        F.lit(status).alias("status"),
        F.lit(source_file).alias("source_file"),
        F.lit(business_date).cast("string").alias("business_date"),
        F.lit(affected_column).alias("affected_column"),
        F.lit(affected_rows).cast("long").alias("affected_rows"),
        F.lit(message).alias("message"),
    ]


def with_run_metadata(df: DataFrame, run: Run) -> DataFrame:
    """Prepend the ``run_id`` and ``run_timestamp`` columns."""
    run_timestamp = timestamp_ntz_literal(run.started_at).alias("run_timestamp")
    return df.select(F.lit(run.run_id).alias("run_id"), run_timestamp, "*")


def is_open(severity: str | None = None) -> Column:
    """Return a predicate for issues with status fail or warn, optionally of a given severity."""
    is_actionable = F.col("status").isin("fail", "warn")
    return (
        is_actionable & (F.col("severity") == severity) if severity else is_actionable
    )


def severity_rank() -> Column:
    """Rank severity as 1 for critical, 2 for warning and 3 for anything else."""
    return F.expr(SEVERITY_RANK_SQL)


SEVERITY_RANK_SQL = (
    "CASE severity WHEN 'critical' THEN 1 WHEN 'warning' THEN 2 ELSE 3 END"
)


def summarise_issues(issues: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count issues and derive the report's ``overall_status`` and the dashboard's ``badge``.

    The two differ intentionally. Any open issue, even a late file, raises the status to at least
    warning for the data team, while the badge shown to finance depends only on severity.
    """
    critical_count = F.count_if(is_open("critical"))
    warning_count = F.count_if(is_open("warning"))
    status = F.when(critical_count > 0, "critical").when(
        F.count_if(is_open()) > 0, "warning"
    )
    badge = F.when(critical_count > 0, "CRITICAL").when(warning_count > 0, "WARNING")
    return issues.groupBy(*by).agg(
        F.count("*").alias("total_checks"),
        critical_count.alias("critical_issues"),
        warning_count.alias("warning_issues"),
        F.count_if(F.col("severity") == "info").alias("info_issues"),
        F.count_if(F.col("status") == "pass").alias("passed"),
        status.otherwise("pass").alias("overall_status"),
        badge.otherwise("PASS").alias("badge"),
    )


def rank_issues(
    issues: DataFrame,
    severity: str | None = None,
    check_name: str | None = None,
    business_date: str | None = None,
) -> DataFrame:
    """Apply any filters, add ``severity_rank`` and sort most severe first, then newest first."""
    filters = {
        "severity": severity,
        "check_name": check_name,
        "business_date": business_date,
    }
    for column, value in filters.items():
        if value is not None:
            issues = issues.filter(F.col(column) == value)
    ranked = issues.withColumn("severity_rank", severity_rank())
    return ranked.orderBy(
        "severity_rank", F.desc("run_timestamp"), "source_file", "check_name"
    )
