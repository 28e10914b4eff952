"""Readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.storage.filesystem import literal_path

SCHEMAS = {
    "raw_orders": schemas.RAW_ORDERS,
    "raw_files": schemas.RAW_FILES,
    "stored_orders": schemas.FACT,
    "issue_log": schemas.ISSUE_LOG,
    "load_ledger": schemas.LEDGER,
}


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of a single load, with all business columns as strings."""
    return read(spark, data_dir, "raw_orders")


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file listing of the ``raw_orders`` load. Unreadable files have no header_columns."""
    return read(spark, data_dir, "raw_files")


def stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table written by previous loads."""
    return read(spark, data_dir, "stored_orders")


def issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data quality issues logged by previous runs across all datasets."""
    return read(spark, data_dir, "issue_log")


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processing history of the files in a drop folder."""
    return read(spark, data_dir, "load_ledger")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(location(data_dir, name))
    )


def location(data_dir: str, name: str) -> str:
    """Return the file or folder path of the named table."""
    return f"{data_dir}/{name}.parquet"
