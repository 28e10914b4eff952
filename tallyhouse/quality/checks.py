"""The six data-quality checks that every load runs on its raw rows, before cleaning.

Checks never fail a load. Each returns issue rows, or a single pass row if it finds no issues.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import join_sorted
from tallyhouse.functions.ratios import format_percent
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.quality.deliveries import late_files, missing_dates
from tallyhouse.quality.issues import issue_columns
from tallyhouse.quality.nulls import (
    MONITORED_COLUMNS,
    unpivot_null_counts,
    find_null_spikes,
)
from tallyhouse.quality.profile import (
    BUSINESS_RULES,
    file_profile,
    null_counts,
    rule_violation_counts,
    aggregate_check_counts,
    count_first_rows,
    aggregate_counts,
)
from tallyhouse.schemas import BUSINESS_COLUMNS
from tallyhouse.settings import (
    REPORTING_PERIOD,
    SPIKE_THRESHOLDS,
    Period,
    SpikeThresholds,
)
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import checkpoint_result
from tallyhouse.storage.tables import create_local_df

SCHEMA_CHECK = "schema_check"
DUPLICATE_CHECK = "duplicate_check"
FRESHNESS_CHECK = "freshness_check"
NULL_SPIKE_CHECK = "null_spike_check"
BUSINESS_RULE_CHECK = "business_rule_check"
DATE_MISMATCH_CHECK = "date_mismatch_check"
ALL_CHECKS = (
    SCHEMA_CHECK,
    DUPLICATE_CHECK,
    FRESHNESS_CHECK,
    NULL_SPIKE_CHECK,
    BUSINESS_RULE_CHECK,
    DATE_MISMATCH_CHECK,
)

# Quality report message templates: each check's pass message, followed by the issue messages.
_PASS_MESSAGES = {
    SCHEMA_CHECK: "All files match expected schema.",
    DUPLICATE_CHECK: "No duplicate order_id values found.",
    FRESHNESS_CHECK: "All expected {period} dates have a sales file.",
    NULL_SPIKE_CHECK: "No null spikes detected.",
    BUSINESS_RULE_CHECK: "All business-rule checks passed.",
    DATE_MISMATCH_CHECK: "All files contain orders matching their filename date.",
}
_MISSING_COLUMNS_MSG = "Missing required columns: ['%s']"
_EXTRA_COLUMNS_MSG = "Unexpected extra columns: ['%s']"
_DUPLICATE_ROWS_MSG = "%s duplicate order_id rows in %s (overall dup rate: %s)"
_MISSING_DATE_MSG = "No sales file found for expected date %s."
_LATE_FILE_MSG = "Late-arrival file detected: %s"
_NULL_SPIKE_MSG = "Null spike in '%s' for %s: %s null (global median: %s)"
_RULE_VIOLATION_MSG = "%s rows with %s in %s"
_DATE_MISMATCH_MSG = (
    "File '%s' (filename date %s) contains orders dated ['%s']. "
    "Possible late-delivery or mis-dated file."
)


def run_checks(
    raw: DataFrame,
    files: DataFrame,
    period: Period = REPORTING_PERIOD,
    thresholds: SpikeThresholds = SPIKE_THRESHOLDS,
    checks: Collection[str] = ALL_CHECKS,
) -> DataFrame:
    """Run the given checks and return their issues. All but the duplicate check share one scan."""
    first_row_counts = [count_first_rows(raw)] if DUPLICATE_CHECK in checks else []
    profile = checkpoint_result(
        file_profile(aggregate_check_counts(raw), *first_row_counts)
    )
    return evaluate_profile(profile, files, period, thresholds, checks)


def evaluate_profile(
    profile: DataFrame,
    files: DataFrame,
    period: Period,
    thresholds: SpikeThresholds,
    checks: Collection[str] = ALL_CHECKS,
) -> DataFrame:
    """Evaluate checks against file metadata and a ``file_profile`` with the counts they need."""
    evaluators = {
        SCHEMA_CHECK: lambda: _schema_findings(profile, files),
        DUPLICATE_CHECK: lambda: _duplicate_findings(profile),
        FRESHNESS_CHECK: lambda: _missing_date_findings(files, period),
        NULL_SPIKE_CHECK: lambda: _null_spike_findings(profile, thresholds),
        BUSINESS_RULE_CHECK: lambda: _rule_findings(profile),
        DATE_MISMATCH_CHECK: lambda: _date_findings(profile),
    }
    issues = _with_pass_rows({name: evaluators[name]() for name in checks}, period)
    return (
        issues.unionByName(_late_file_findings(files))
        if FRESHNESS_CHECK in checks
        else issues
    )


def check_schema(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Report business columns that are entirely null in a file, and unexpected header columns."""
    return _with_pass_rows(
        {SCHEMA_CHECK: _schema_findings(aggregate_counts(raw, *null_counts()), files)}
    )


def check_duplicates(raw: DataFrame) -> DataFrame:
    """Count the rows in each file whose order id appears earlier in load order."""
    profile = checkpoint_result(
        file_profile(aggregate_counts(raw), count_first_rows(raw))
    )
    return _with_pass_rows({DUPLICATE_CHECK: _duplicate_findings(profile)})


def check_freshness(files: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Report dates in the period with no file. Late files are listed but do not fail the check."""
    issues = _with_pass_rows(
        {FRESHNESS_CHECK: _missing_date_findings(files, period)}, period
    )
    return issues.unionByName(_late_file_findings(files))


def check_null_spikes(
    raw: DataFrame, thresholds: SpikeThresholds = SPIKE_THRESHOLDS
) -> DataFrame:
    """Report files where a monitored column's null rate is far above the median across files."""
    profile = aggregate_counts(raw, *null_counts())
    return _with_pass_rows(
        {NULL_SPIKE_CHECK: _null_spike_findings(profile, thresholds)}
    )


def check_business_rules(raw: DataFrame) -> DataFrame:
    """Count business rule violations by file and rule."""
    return _with_pass_rows(
        {
            BUSINESS_RULE_CHECK: _rule_findings(
                aggregate_counts(raw, *rule_violation_counts())
            )
        }
    )


def check_order_dates(raw: DataFrame) -> DataFrame:
    """Report files containing orders whose date differs from the date in the file name."""
    profile = file_profile(aggregate_counts(raw, by_order_date=True))
    return _with_pass_rows({DATE_MISMATCH_CHECK: _date_findings(profile)})


def _with_pass_rows(
    findings: dict[str, DataFrame], period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Union the findings, evaluating them only once, and add a pass row for checks with none."""
    issues = union_by_name(*findings.values())
    pass_rows = [
        (
            name,
            "info",
            "pass",
            "",
            "",
            "",
            0,
            _PASS_MESSAGES[name].format(period=period.label),
        )
        for name in findings
    ]
    checks = create_local_df(issues.sparkSession, pass_rows, issues.schema).selectExpr(
        "struct(*) passed"
    )
    join_condition = F.col("passed.check_name") == F.col("found.check_name")
    return (
        checks.join(issues.select(F.struct("*").alias("found")), join_condition, "left")
        .select(F.coalesce("found", "passed").alias("issue"))
        .select("issue.*")
    )


def _file_issue_columns(
    check_name: str,
    severity: Column | str,
    message: Column,
    column: Column | str,
    row_count: Column,
) -> list[Column]:
    return issue_columns(
        check_name,
        severity,
        message,
        source_file=F.col("source_file"),
        business_date=F.col("business_date"),
        affected_column=column,
        affected_rows=row_count,
    )


def _schema_findings(profile: DataFrame, files: DataFrame) -> DataFrame:
    all_null_columns = [
        F.expr(f"if(null_{name} = row_count, '{name}', NULL)")
        for name in BUSINESS_COLUMNS
    ]
    # All files in a load share one raw table, so an unexpected column is reported for every file.
    extra_columns = (
        files.select(F.explode("header_columns").alias("name"))
        .filter(~F.col("name").isin(*BUSINESS_COLUMNS))
        .agg(F.collect_set("name"))
    )

    def build_drift_issue(array_column: str, severity: str, template: str) -> Column:
        message = F.format_string(template, join_sorted(array_column, "', '"))
        issue = _file_issue_columns(
            SCHEMA_CHECK,
            severity,
            message,
            join_sorted(array_column),
            F.col("row_count"),
        )
        return F.when(F.size(array_column) > 0, F.struct(*issue))

    drift_issues = F.array(
        build_drift_issue("missing", "critical", _MISSING_COLUMNS_MSG),
        build_drift_issue("extra", "warning", _EXTRA_COLUMNS_MSG),
    )
    drift_columns = {
        "missing": F.array_compact(F.array(*all_null_columns)),
        "extra": extra_columns.scalar(),
    }
    return profile.withColumns(drift_columns).select(
        F.inline(F.array_compact(drift_issues))
    )


def _duplicate_findings(profile: DataFrame) -> DataFrame:
    profile = profile.withColumn("repeats", F.col("row_count") - F.col("first_rows"))
    duplicate_rate = profile.agg(
        format_percent("sum(repeats)", "sum(row_count)", 2)
    ).scalar()
    message = F.format_string(
        _DUPLICATE_ROWS_MSG, "repeats", "source_file", duplicate_rate
    )
    issue = _file_issue_columns(
        DUPLICATE_CHECK, "warning", message, "order_id", F.col("repeats")
    )
    return profile.filter(F.col("repeats") > 0).select(*issue)


def _missing_date_findings(files: DataFrame, period: Period) -> DataFrame:
    missing_date = F.col("business_date").cast("string")
    message = F.format_string(_MISSING_DATE_MSG, missing_date)
    issue = issue_columns(
        FRESHNESS_CHECK, "warning", message, business_date=missing_date
    )
    return missing_dates(files, period).select(*issue)


def _late_file_findings(files: DataFrame) -> DataFrame:
    issue = issue_columns(
        FRESHNESS_CHECK,
        "info",
        F.format_string(_LATE_FILE_MSG, "file_name"),
        status="warn",
        source_file=F.col("file_name"),
        business_date=F.col("business_date"),
    )
    return late_files(files).select(*issue)


def _null_spike_findings(profile: DataFrame, thresholds: SpikeThresholds) -> DataFrame:
    null_stats = unpivot_null_counts(
        profile, ["source_file", "business_date"], MONITORED_COLUMNS
    )
    message = F.format_string(
        _NULL_SPIKE_MSG,
        "column_name",
        "source_file",
        format_percent("null_rows", "row_count", 1),
        format_percent("median_nulls", "median_rows", 1),
    )
    issue = _file_issue_columns(
        NULL_SPIKE_CHECK, "warning", message, F.col("column_name"), F.col("null_rows")
    )
    return find_null_spikes(null_stats, ["column_name"], F.lit(1), thresholds).select(
        *issue
    )


def _rule_findings(profile: DataFrame) -> DataFrame:
    stack_args = [
        f"'{rule.column}', '{rule.severity}', '{rule.wording}', broken_{rule.column}"
        for rule in BUSINESS_RULES
    ]
    unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (name, severity, wording, broken)"
    message = F.format_string(_RULE_VIOLATION_MSG, "broken", "wording", "source_file")
    issue = _file_issue_columns(
        BUSINESS_RULE_CHECK, F.col("severity"), message, F.col("name"), F.col("broken")
    )
    return profile.selectExpr("*", unpivot_expr).filter("broken > 0").select(*issue)


def _date_findings(profile: DataFrame) -> DataFrame:
    mismatches = F.filter(
        "order_dates", lambda entry: entry["order_date"] != F.col("business_date")
    )
    dates = join_sorted(
        F.array_distinct("other_days.order_date").cast("array<string>"), "', '"
    )
    row_count = F.aggregate(
        "other_days.row_count", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    file_date = F.col("business_date").cast("string")
    message = F.format_string(_DATE_MISMATCH_MSG, "source_file", file_date, dates)
    return (
        profile.withColumn("other_days", mismatches)
        .filter(F.size("other_days") > 0)
        .select(
            *_file_issue_columns(
                DATE_MISMATCH_CHECK, "warning", message, "order_timestamp", row_count
            )
        )
    )


def load_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six checks on the raw orders and files and return their issues."""
    return run_checks(
        tables.raw_orders(spark, data_dir), tables.raw_files(spark, data_dir)
    )


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw files with missing or unexpected columns, which indicate a changed export."""
    return check_schema(
        tables.raw_orders(spark, data_dir), tables.raw_files(spark, data_dir)
    )


def duplicate_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate order rows in each raw file, which would double-count revenue."""
    return check_duplicates(tables.raw_orders(spark, data_dir))


def freshness_check(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Report late-arriving files and dates that lack revenue because they have no raw file."""
    return check_freshness(tables.raw_files(spark, data_dir), period)


def null_spike_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw files whose revenue is unreliable due to a null spike in a monitored column."""
    return check_null_spikes(tables.raw_orders(spark, data_dir))


def business_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw file with a missing id or an invalid value."""
    return check_business_rules(tables.raw_orders(spark, data_dir))


def date_mismatch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw files that contain orders from other dates and may be misnamed or redelivered."""
    return check_order_dates(tables.raw_orders(spark, data_dir))
