"""Compute exact medians and modes from value counts, without sorting the underlying rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_middle_values(
    histogram: DataFrame, keys: Sequence[str], value: Column, weight: Column
) -> DataFrame:
    """Add each group's lower and upper median as ``lower_middle`` and ``upper_middle``.

    Each row represents ``weight`` occurrences of ``value``. The two medians are equal when the
    total weight is odd.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weight_balance = 2 * F.sum(weight).over(cumulative_window) - F.sum(weight).over(
        group_window
    )
    median_columns = {
        "lower_middle": F.min(F.when(F.col("lead") >= 0, value)).over(group_window),
        "upper_middle": F.min(F.when(F.col("lead") > 0, value)).over(group_window),
    }
    return (
        histogram.withColumn("lead", weight_balance)
        .withColumns(median_columns)
        .drop("lead")
    )


def weighted_mode(value: Column, weight: str) -> Column:
    """Aggregate to the non-null value with the greatest weight. Ties go to the smallest value."""
    sort_key = F.struct((-F.col(weight)).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
