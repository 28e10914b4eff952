"""Report data contract breaches that only the source shop can fix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import join_sorted
from tallyhouse.functions.paths import extract_shop
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.quality.deliveries import delivery_gaps, overdue_deliveries
from tallyhouse.schemas import BUSINESS_COLUMNS
from tallyhouse.settings import REPORTING_PERIOD, Period
from tallyhouse.sources import tables


def breach_notices(files: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return one notice for each ``breach`` by a shop, with a ``detail`` describing what to fix.

    Breach types are ``missing_files`` (one per range of consecutive dates), ``unreadable_file``,
    ``missing_columns`` and ``overdue`` (a first delivery past the escalation threshold).
    """

    def build_notices(df: DataFrame, breach: str, detail: Column) -> DataFrame:
        notice_columns = [
            F.lit(breach).alias("breach"),
            "file_path",
            detail.alias("detail"),
        ]
        return df.select("shop", "business_date", *notice_columns)

    gaps = delivery_gaps(files, period).withColumns(
        {"business_date": F.col("gap_start"), "file_path": F.lit(None).cast("string")}
    )
    overdue = overdue_deliveries(files).filter("escalate")
    missing_columns = F.array_except(F.lit(list(BUSINESS_COLUMNS)), "header_columns")
    files = files.withColumn("shop", extract_shop("file_path"))
    return union_by_name(
        build_notices(gaps, "missing_files", F.expr("'no file up to ' || gap_end")),
        build_notices(
            files.filter("header_columns IS NULL"),
            "unreadable_file",
            F.lit("send it again"),
        ),
        build_notices(
            files.filter(F.size(missing_columns) > 0),
            "missing_columns",
            join_sorted(missing_columns),
        ),
        build_notices(overdue, "overdue", F.expr("floor(hours_late) || ' hours late'")),
    )


def feed_breach_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breach notices for each shop's raw files."""
    return breach_notices(tables.raw_files(spark, data_dir))
