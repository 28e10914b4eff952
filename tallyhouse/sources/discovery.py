"""Discover the daily sales files under a drop folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.paths import (
    extract_business_date,
    extract_file_name,
    in_late_folder,
)
from tallyhouse.sources.stores import ENTRY_SCHEMA, list_further
from tallyhouse.storage.filesystem import FileSystem
from tallyhouse.storage.scratch import stage
from tallyhouse.storage.tables import create_local_df


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales files recursively. See ``filter_sales_files`` for the added columns."""
    return filter_sales_files(list_folder(spark, folder))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative file_path and UTC modified_at of every file under the folder.

    Spark's built-in file sources skip empty files and folders with a leading underscore, and both
    must be included. The listing therefore runs on executors in three passes: the root, each shop
    folder, then each shop's subfolders recursively. If the storage provides an inventory table,
    pass that to ``filter_sales_files`` instead.
    """
    root = resolve_folder(spark, folder)
    schema = from_arrow_schema(ENTRY_SCHEMA, True)
    entries_df = create_local_df(spark, [("", None, True)], schema)
    entries_df = entries_df.mapInArrow(
        partial(list_further, folder=root, recursive=False), schema
    )
    for recursive in (False, True):
        repartitioned_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        entries_df = repartitioned_df.mapInArrow(
            partial(list_further, folder=root, recursive=recursive), schema
        )
    return stage(entries_df.drop("is_unlisted"))


def resolve_folder(spark: SparkSession, folder: str) -> str:
    """Return the drop folder's fully qualified path, or raise if the folder does not exist."""
    fs = FileSystem(spark, folder)
    if not fs.is_folder(folder):
        raise FileNotFoundError(f"The drop folder {folder} does not exist.")
    return fs.qualify(folder)


def filter_sales_files(listing_df: DataFrame) -> DataFrame:
    """Keep files named sales_YYYY-MM-DD.csv; add file_name, business_date and is_late_arrival."""
    return (
        listing_df.withColumn("file_name", extract_file_name("file_path"))
        .withColumn("business_date", extract_business_date("file_name"))
        .withColumn("is_late_arrival", in_late_folder("file_path"))
        .where(F.col("business_date").isNotNull())
    )
