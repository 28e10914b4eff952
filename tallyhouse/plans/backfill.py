"""Backfill months. Deduplication is per month, so an id delivered in two months is kept in both."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tallyhouse import schemas
from tallyhouse.cleaning.orders import fact_orders, is_valid, parse_raw_rows
from tallyhouse.functions import money
from tallyhouse.functions.dates import month_start
from tallyhouse.operators.stacking import full_outer_join_all, zero_if_absent
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import new_scratch_path, checkpoint_result
from tallyhouse.storage.tables import DatePartitionedTable, create_local_df

MONTH_COLUMN = "month_start"


def monthly_fact_table(spark: SparkSession, location: str) -> DatePartitionedTable:
    """Return a fact table partitioned by month."""
    schema = StructType([*schemas.FACT, StructField(MONTH_COLUMN, DateType())])
    return DatePartitionedTable(spark, location, schema, date_column=MONTH_COLUMN)


def load_months(
    raw: DataFrame,
    files: DataFrame,
    fact: DatePartitionedTable,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Overwrite the given months of a ``monthly_fact_table`` and return load metrics for each.

    Any date in a month selects that month; by default all months with files are loaded. The months
    share a single shuffle of the rows, and other partitions are left untouched.
    """
    raw, files = (
        df.withColumn(MONTH_COLUMN, month_start("business_date")) for df in (raw, files)
    )
    months = (
        fact.dates_in(files)
        if months is None
        else sorted({d.replace(day=1) for d in months})
    )
    raw, files = (df.filter(F.col(MONTH_COLUMN).isin(months)) for df in (raw, files))

    count_exprs = F.count("*").alias("raw_rows"), F.count_if(is_valid()).alias(
        "valid_rows"
    )
    raw_stats = checkpoint_result(
        parse_raw_rows(raw).groupBy(MONTH_COLUMN).agg(*count_exprs)
    )
    empty_months = set(months) - set(
        fact.dates_in(raw_stats.filter(F.col("valid_rows") > 0))
    )
    fact.overwrite_dates(fact_orders(raw, within=[MONTH_COLUMN]), emptied=empty_months)

    requested_months = create_local_df(
        fact.spark, [[m] for m in months], StructType([fact.schema[MONTH_COLUMN]])
    )
    file_stats = files.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("files"),
        F.count_if("is_late_arrival").alias("late_files"),
        F.count_if(F.col("header_columns").isNull()).alias("failed_files"),
        F.count_distinct("business_date").alias("dates"),
    )
    total_exprs = F.count("*").alias("clean_rows"), money.total("net_revenue").alias(
        "total_net_revenue"
    )
    fact_stats = fact.read_dates(months).groupBy(MONTH_COLUMN).agg(*total_exprs)
    return (
        full_outer_join_all(
            requested_months, file_stats, raw_stats, fact_stats, on=[MONTH_COLUMN]
        )
        .transform(zero_if_absent)
        .selectExpr(
            MONTH_COLUMN,
            "files",
            "late_files",
            "failed_files",
            f"day(last_day({MONTH_COLUMN})) - dates AS missing_dates",
            "raw_rows",
            "raw_rows - valid_rows AS invalid_rows_dropped",
            "valid_rows - clean_rows AS duplicate_rows_removed",
            "clean_rows",
            "total_net_revenue",
        )
    )


def monthly_load_backfill(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Backfill the given months from the raw orders, defaulting to every month that has files."""
    fact = monthly_fact_table(
        spark, location or new_scratch_path(spark, "monthly-fact")
    )
    raw = tables.raw_orders(spark, data_dir)
    files = tables.raw_files(spark, data_dir)
    return load_months(raw, files, fact, months)
