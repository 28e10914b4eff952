"""Detect spikes and gradual increases in null rates. Rates are compared as exact fractions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import parse_raw_rows
from tallyhouse.functions.paths import extract_shop
from tallyhouse.functions.ratios import ratio_exceeds, to_wide_decimal
from tallyhouse.operators.histograms import with_middle_values
from tallyhouse.operators.lookups import KEY_ROWS, join_lookup, key_rows
from tallyhouse.quality.profile import null_counts
from tallyhouse.schemas import BUSINESS_COLUMNS, REQUIRED_COLUMNS
from tallyhouse.settings import SPIKE_THRESHOLDS, SpikeThresholds
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import checkpoint_result

# Columns monitored for null spikes.
MONITORED_COLUMNS = (*REQUIRED_COLUMNS, "region")


def unpivot_null_counts(
    counts: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``null_<column>`` counts into column_name and null_rows, keeping row_count."""
    value_columns = [F.col(f"null_{name}").alias(name) for name in columns]
    return counts.unpivot(
        [*keys, "row_count"], value_columns, "column_name", "null_rows"
    )


def find_null_spikes(
    null_stats: DataFrame,
    group_keys: Sequence[str],
    file_count: Column,
    limits: SpikeThresholds,
) -> DataFrame:
    """Return rows whose null rate (null_rows / row_count) is a spike in their ``group_keys`` group.

    Rows are weighted by ``file_count``. The median rate is added as median_nulls / median_rows.
    """
    # With 25 decimal places, distinct rates never tie for files of up to 10**12 rows.
    null_rate = F.col("null_rows").cast("decimal(13,0)") / F.col("row_count").cast(
        "decimal(24,0)"
    )
    fraction = F.struct(null_rate.alias("share"), "null_rows", "row_count")
    low_nulls = to_wide_decimal("lower_middle.null_rows")
    low_rows = to_wide_decimal("lower_middle.row_count")
    high_nulls = to_wide_decimal("upper_middle.null_rows")
    high_rows = to_wide_decimal("upper_middle.row_count")
    median_columns = {
        "median_nulls": low_nulls * high_rows + high_nulls * low_rows,
        "median_rows": low_rows * high_rows * 2,
    }
    exceeds_median_threshold = (F.col("median_nulls") > 0) & ratio_exceeds(
        F.col("median_rows") * F.col("null_rows"),
        F.col("median_nulls") * F.col("row_count"),
        limits.median_multiple,
    )
    return (
        with_middle_values(
            null_stats.withColumn("fraction", fraction),
            group_keys,
            F.col("fraction"),
            file_count,
        )
        .withColumns(median_columns)
        .filter(
            ratio_exceeds("null_rows", "row_count", limits.share)
            | exceeds_median_threshold
        )
        .drop("fraction", "lower_middle", "upper_middle")
    )


def spikes_within_shops(
    raw: DataFrame, limits: SpikeThresholds = SPIKE_THRESHOLDS
) -> DataFrame:
    """Find null spikes in individual files, using the same shop's files as the baseline."""
    counts = checkpoint_result(_count_nulls(raw, by="source_path"))
    null_stats = unpivot_null_counts(
        counts, ["source_path"], [*MONITORED_COLUMNS, "discount_pct"]
    )
    null_stats = null_stats.withColumn("shop", extract_shop("source_path"))
    has_nulls = F.col("null_rows") > 0
    # Build a histogram so that only distinct rates are sorted; most files have a rate of zero.
    histogram_keys = ["shop", "column_name", "null_rows", "row_count"]
    histogram = (
        null_stats.withColumn(
            "row_count", F.when(has_nulls, F.col("row_count")).otherwise(1)
        )
        .groupBy(*histogram_keys)
        .agg(key_rows())
    )
    spikes = find_null_spikes(
        histogram, ["shop", "column_name"], F.col(KEY_ROWS), limits
    )
    return join_lookup(null_stats.filter(has_nulls), spikes, histogram_keys).select(
        "source_path",
        "column_name",
        "row_count",
        "null_rows",
        (F.col("null_rows") / F.col("row_count")).alias("null_share"),
        F.expr("double(median_nulls) / double(median_rows) AS shop_median"),
    )


def daily_null_rates(raw: DataFrame) -> DataFrame:
    """Compute each column's daily null rate, prior-week rate and consecutive days of increase."""
    counts = _count_nulls(raw, by="business_date")
    # Aggregation leaves one row per date and column, so the number of dates bounds each window.
    date_window = Window.partitionBy("column_name").orderBy(
        F.unix_date("business_date")
    )
    prior_week = date_window.rangeBetween(-7, -1)
    rate_increased = to_wide_decimal("null_rows") * F.lag("row_count").over(
        date_window
    ) > (to_wide_decimal("row_count") * F.lag("null_rows").over(date_window))
    last_reset_day = F.max(F.when(F.col("rose"), None).otherwise(F.col("day"))).over(
        date_window
    )
    return (
        unpivot_null_counts(counts, ["business_date"], BUSINESS_COLUMNS)
        .withColumns({"day": F.row_number().over(date_window), "rose": rate_increased})
        .select(
            "business_date",
            "column_name",
            "row_count",
            "null_rows",
            (F.col("null_rows") / F.col("row_count")).alias("null_share"),
            (
                F.sum("null_rows").over(prior_week)
                / F.sum("row_count").over(prior_week)
            ).alias("prior_week_share"),
            (F.col("day") - last_reset_day).alias("rising_days"),
        )
    )


def _count_nulls(raw: DataFrame, by: str) -> DataFrame:
    return (
        parse_raw_rows(raw)
        .groupBy(by)
        .agg(F.count("*").alias("row_count"), *null_counts())
    )


def null_spikes_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order files with null spikes relative to their shop, including in discount_pct."""
    return spikes_within_shops(tables.raw_orders(spark, data_dir))


def null_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily null rates of the raw orders."""
    return daily_null_rates(tables.raw_orders(spark, data_dir))
