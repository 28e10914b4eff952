"""Completeness and timeliness checks for each shop's daily file deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_sequence, within
from tallyhouse.functions.paths import extract_shop
from tallyhouse.settings import REPORTING_PERIOD, Period
from tallyhouse.sources import tables

# A date's file is due at 02:00 UTC on the next day, and escalated when over 48 hours late.
DUE_HOURS_AFTER_MIDNIGHT = 26
ESCALATE_AFTER_HOURS = 48


def due_at() -> Column:
    """Return the delivery deadline for the row's business_date, in UTC."""
    sla_interval = F.expr(f"INTERVAL {DUE_HOURS_AFTER_MIDNIGHT} HOURS")
    return F.col("business_date").cast("timestamp_ntz") + sla_interval


def late_files(files: DataFrame) -> DataFrame:
    """Return the files delivered to a late-arrival folder."""
    return files.filter("is_late_arrival")


def missing_dates(files: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return dates in the period with no file. Late and unreadable files count as delivered."""
    missing = F.array_except(date_sequence(period), "found")
    return files.agg(_collect_delivered_dates(period)).select(
        F.explode(missing).alias("business_date")
    )


def delivery_gaps(files: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return each shop's ranges of consecutive dates with no file, clipped to the period."""
    # Pair adjacent delivered dates, padding with the days just outside the period for edge gaps.
    date_pairs = F.arrays_zip(
        F.array_prepend("found", F.date_sub(F.lit(period.first), 1)).alias("before"),
        F.array_append("found", F.date_add(F.lit(period.last), 1)).alias("after"),
    )
    return (
        files.groupBy(extract_shop("file_path").alias("shop"))
        .agg(_collect_delivered_dates(period))
        .select("shop", F.inline(date_pairs))
        .select(
            "shop",
            F.date_add("before", 1).alias("gap_start"),
            F.date_sub("after", 1).alias("gap_end"),
            (F.datediff("after", "before") - 1).alias("gap_days"),
        )
        .filter(F.col("gap_days") > 0)
    )


def overdue_deliveries(files: DataFrame) -> DataFrame:
    """Return the first delivery per shop and date if it missed the SLA, regardless of folder."""
    first_delivery = F.min(F.struct("delivered_at", "file_path", "is_late_arrival"))
    seconds_late = (F.col("delivered_at") - F.col("due_at")).cast("decimal(20,6)")
    return (
        files.groupBy(extract_shop("file_path").alias("shop"), "business_date")
        .agg(first_delivery.alias("delivery"))
        .select("shop", "business_date", due_at().alias("due_at"), "delivery.*")
        .filter(F.col("delivered_at") > F.col("due_at"))
        .select(
            "shop",
            "business_date",
            "file_path",
            "due_at",
            "delivered_at",
            "is_late_arrival",
            (seconds_late.cast("double") / 3600).alias("hours_late"),
            (seconds_late > ESCALATE_AFTER_HOURS * 3600).alias("escalate"),
        )
    )


def _collect_delivered_dates(period: Period) -> Column:
    """Aggregate the period's delivered dates into a sorted array, bounded by the period length."""
    date_in_period = F.when(within("business_date", period), F.col("business_date"))
    return F.sort_array(F.collect_set(date_in_period)).alias("found")


def missing_dates_by_shop(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return per-shop delivery gaps, which the freshness check across all shops can miss."""
    return delivery_gaps(tables.raw_files(spark, data_dir), period)


def delivery_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw file deliveries that missed their SLA deadline."""
    return overdue_deliveries(tables.raw_files(spark, data_dir))
