"""Export the latest run's data quality reports for users without warehouse access."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.concurrency import run_concurrently
from tallyhouse.quality.issues import summarise_issues
from tallyhouse.storage.filesystem import literal_path

_SUMMARY_SCHEMA = """run_id string, run_timestamp timestamp_ntz, total_checks bigint,
    critical_issues bigint, warning_issues bigint, info_issues bigint, overall_status string"""
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Standard CSV: escape quotes by doubling them and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIMESTAMP_OPTIONS,
}


class QualityReports:
    """A JSON summary and a CSV issue list, each a directory of part files under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.summary_path = f"{folder}/latest_dq_report"
        self.issues_path = f"{folder}/latest_dq_issues"

    def replace(self, issues: DataFrame) -> None:
        """Overwrite both reports for one run. ``issues`` needs run metadata and is read twice."""
        summary = summarise_issues(issues, by=["run_id", "run_timestamp"]).drop(
            "passed", "badge"
        )
        details = issues.select(*schemas.ISSUES.names)
        run_concurrently(
            self.spark,
            lambda: summary.write.options(**_TIMESTAMP_OPTIONS).json(
                self.summary_path, mode="overwrite"
            ),
            lambda: details.write.options(**_CSV_OPTIONS).csv(
                self.issues_path, mode="overwrite"
            ),
        )

    def summary(self) -> DataFrame:
        """Read the JSON summary."""
        reader = self.spark.read.schema(_SUMMARY_SCHEMA).options(**_TIMESTAMP_OPTIONS)
        return reader.json(literal_path(self.summary_path))

    def issues(self) -> DataFrame:
        """Read the CSV issue list, replacing null strings with empty strings."""
        reader = self.spark.read.schema(schemas.ISSUES).options(**_CSV_OPTIONS)
        return reader.csv(literal_path(self.issues_path)).fillna("")
