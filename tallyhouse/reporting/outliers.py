"""Detect outliers in daily order volume per category."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ratios import to_wide_decimal
from tallyhouse.reporting.trends import date_span
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import checkpoint_result

_OUTLIER_DEVIATIONS = 3


def volume_outliers(
    fact: DataFrame, deviations: int = _OUTLIER_DEVIATIONS
) -> DataFrame:
    """Flag abnormal daily order counts per category using iterative sigma clipping.

    Each iteration removes days more than ``deviations`` standard deviations from the mean of the
    remaining days. This repeats until convergence, so a large spike cannot mask a smaller one. Days
    with equal counts get the same result, so clipping runs on each category's count histogram.
    """
    daily_counts = checkpoint_result(
        fact.groupBy("category", "business_date").agg(
            F.count("*").alias("orders_count")
        )
    )
    date_spine = (
        daily_counts.select("category")
        .distinct()
        .withColumn("span", date_span(daily_counts))
        .selectExpr("category", "explode(sequence(span.first, span.last))", "0L")
    )
    dense_counts = daily_counts.union(date_spine).groupBy("category", "business_date")
    dense_counts = dense_counts.agg(F.sum("orders_count").alias("orders_count"))

    def run_iteration(state: Column, iteration: Column) -> Column:
        bins = _sigma_clip(state["bars"], iteration, deviations)
        next_state = F.transform(
            F.array(bins), lambda clipped: _clipping_state(clipped, iteration)
        )[0]
        return F.when(state["goes_on"], next_state).otherwise(state)

    hist_bin = F.struct(
        "orders_count", "count", F.lit(None).cast("int").alias("removed_in_round")
    )
    iterations = F.sequence(F.lit(1), F.size("bars"))
    clipped_mean = _aggregate_remaining(
        F.col("bars"), lambda n, total, _: total.cast("double") / n
    )
    clipped_bins = (
        dense_counts.groupBy("category", "orders_count")
        .count()
        .groupBy("category")
        .agg(F.collect_list(hist_bin).alias("bars"))
        .withColumn("start", F.struct("bars", F.lit(True).alias("goes_on")))
        .withColumn("bars", F.aggregate(iterations, "start", run_iteration)["bars"])
        .select("category", "bars", clipped_mean.alias("usual_orders"))
        .select("category", F.inline("bars"), "usual_orders")
        .toDF("own_category", "own_count", "count", "removed_in_round", "usual_orders")
    )
    join_condition = F.expr("category <=> own_category AND orders_count = own_count")
    return dense_counts.join(clipped_bins, join_condition).select(
        *dense_counts.columns, "removed_in_round", "usual_orders"
    )


def _clipping_state(bins: Column, iteration: Column) -> Column:
    should_continue = F.array_contains(bins["removed_in_round"], iteration).eqNullSafe(
        True
    )
    return F.struct(bins.alias("bars"), should_continue.alias("goes_on"))


def _sigma_clip(bins: Column, iteration: Column, deviations: int) -> Column:
    """Mark remaining bins outside the sigma threshold as removed in ``iteration``."""

    def mark_outliers(n: Column, total: Column, sum_squares: Column) -> Column:
        def mark_bin(hist_bin: Column) -> Column:
            # |x - mean| > k * sigma, rearranged to use only integer arithmetic.
            distance = n * hist_bin["orders_count"] - total
            is_outlier = (
                distance * distance > (n * sum_squares - total * total) * deviations**2
            )
            removed_in_round = F.coalesce(
                hist_bin["removed_in_round"], F.when(is_outlier, iteration)
            )
            return hist_bin.withField("removed_in_round", removed_in_round)

        return F.transform(bins, mark_bin)

    return _aggregate_remaining(bins, mark_outliers)


def _aggregate_remaining(
    bins: Column, finish: Callable[[Column, Column, Column], Column]
) -> Column:
    """Call ``finish`` with the count, sum and sum of squares of the unclipped daily counts."""

    def accumulate(acc: Column, hist_bin: Column) -> Column:
        days = to_wide_decimal(hist_bin["count"])
        orders = hist_bin["orders_count"]
        return F.array(
            acc[0] + days, acc[1] + days * orders, acc[2] + days * orders * orders
        )

    return F.aggregate(
        F.filter(bins, lambda hist_bin: hist_bin["removed_in_round"].isNull()),
        F.array_repeat(to_wide_decimal(F.lit(0)), 3),
        accumulate,
        lambda acc: finish(acc[0], acc[1], acc[2]),
    )


def outlier_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily volume spikes and outages per category in the stored orders."""
    return volume_outliers(tables.stored_orders(spark, data_dir))
