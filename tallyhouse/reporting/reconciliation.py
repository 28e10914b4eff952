"""Reconcile differing revenue figures computed from the same source files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import is_valid, deduplicate_orders, parse_raw_rows
from tallyhouse.functions import money
from tallyhouse.functions.paths import first_in_load_order, extract_shop
from tallyhouse.operators.stacking import full_outer_join_all, zero_if_absent
from tallyhouse.schemas import NUMBER_COLUMNS
from tallyhouse.settings import REVIEW_PERCENT
from tallyhouse.sources import tables

_MAIN_CHANNEL = "web"


def compare_methods(raw: DataFrame, channel: str = _MAIN_CHANNEL) -> DataFrame:
    """Compare the agreed daily net revenue with three common miscalculations.

    These are skipping deduplication, counting only one channel, and applying discounts tenfold.
    """
    orders = deduplicate_orders(raw, "business_date", "channel")
    deduplicated_totals = (
        orders.withColumn("in_channel", F.col("channel") == channel)
        .groupBy("business_date")
        .agg(
            money.total("net_revenue").alias("agreed_net"),
            money.total("if(in_channel, net_revenue, 0d)").alias("net_one_channel"),
            money.total("gross_revenue * (1 - 10 * discount_pct)").alias(
                "net_tenfold_discount"
            ),
        )
    )
    totals_with_duplicates = (
        parse_raw_rows(raw)
        .withColumn("net", F.when(is_valid(), money.revenue_columns()["net_revenue"]))
        .groupBy("business_date")
        .agg(
            F.count("net").alias("valid_rows"),
            money.total("net").alias("net_with_duplicates"),
        )
    )
    methods = [
        "agreed_net",
        "net_with_duplicates",
        "net_one_channel",
        "net_tenfold_discount",
    ]
    joined = full_outer_join_all(
        deduplicated_totals, totals_with_duplicates, on=["business_date"]
    )
    return zero_if_absent(
        joined.filter(F.col("valid_rows") > 0).select("business_date", *methods)
    )


def restate_by_order_date(orders: DataFrame) -> DataFrame:
    """Compare orders booked with orders placed on each calendar date."""
    order_date = F.col("order_timestamp").cast("date").alias("placed")
    date_pair_totals = orders.groupBy("business_date", order_date).agg(
        F.count("*").alias("orders"), money.exact_total("net_revenue").alias("net")
    )
    unpivoted = date_pair_totals.selectExpr(
        "stack(2, business_date, true, placed, false) AS (calendar_date, is_booking)",
        "if(business_date = placed, 0, orders) AS moved",
        "orders",
        "net",
    )
    return unpivoted.groupBy("calendar_date").agg(
        F.expr("sum(if(is_booking, orders, 0)) AS booked_orders"),
        money.exact_to_dollars(
            money.sum_exact_totals("if(is_booking, net, NULL)")
        ).alias("booked_net"),
        F.expr("sum(if(is_booking, 0, orders)) AS placed_orders"),
        money.exact_to_dollars(
            money.sum_exact_totals("if(is_booking, NULL, net)")
        ).alias("placed_net"),
        F.expr("sum(if(is_booking, moved, 0)) AS moved_out"),
        F.expr("sum(if(is_booking, 0, moved)) AS moved_in"),
    )


def compare_rerun(raw: DataFrame) -> DataFrame:
    """Compare daily revenue before and after late-arriving files, and classify the change.

    Both loads are deduplicated in a single shuffle.
    """
    columns = [*NUMBER_COLUMNS, "business_date"]
    orders = (
        parse_raw_rows(raw)
        .groupBy("order_id")
        .agg(
            first_in_load_order(
                *columns, where=is_valid() & ~F.col("is_late_arrival")
            ).alias("before"),
            first_in_load_order(*columns, where=is_valid()).alias("after"),
        )
        .unpivot([], ["before", "after"], "load", "kept")
        .filter(F.col("kept").isNotNull())
        .select("load", "kept.*")
        .withColumns(money.revenue_columns())
    )
    totals = {
        f"{metric}_{load}": money.total_cents(
            f"if(load = '{load}', {metric}_revenue, 0d)"
        )
        for metric in ("gross", "net")
        for load in ("before", "after")
    }
    change_type = (
        F.when(F.col("gross_before") != F.col("gross_after"), "volume")
        .when(F.col("net_before") != F.col("net_after"), "discount")
        .otherwise("unchanged")
    )
    return (
        orders.groupBy("business_date")
        .agg(
            F.count_if(F.col("load") == "before").alias("orders_before"),
            F.count_if(F.col("load") == "after").alias("orders_after"),
            *[total.alias(name) for name, total in totals.items()],
        )
        .withColumns(
            {
                "net_difference": F.expr("net_after - net_before"),
                "movement": change_type,
            }
        )
        .withColumns(
            {name: money.from_cents(name) for name in [*totals, "net_difference"]}
        )
    )


def classify_changes(raw: DataFrame, percent: int = REVIEW_PERCENT) -> DataFrame:
    """Classify week-on-week changes of at least ``percent`` in each shop's daily net revenue.

    A late or additional file on either day indicates a data correction. Otherwise, the change is
    treated as real if no rows were removed, and flagged for review if any were.
    """
    keys = ["shop", "business_date"]
    raw = raw.withColumn("shop", extract_shop("source_path"))
    has_correction = F.bool_or("is_late_arrival") | (
        F.count_distinct("source_path") > 1
    )
    raw_totals = raw.groupBy(*keys).agg(
        F.count("*").alias("rows"), has_correction.alias("corrected")
    )
    order_totals = (
        deduplicate_orders(raw, *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("orders"), money.total_cents("net_revenue").alias("net")
        )
    )
    # Each shop has one row per date, so window partition size is bounded by the number of dates.
    shop_window = Window.partitionBy("shop").orderBy(F.unix_date("business_date"))
    metrics = F.struct("rows", "orders", "net", "corrected")
    net = F.col("net")
    previous_net = F.col("previous.net")
    removed_rows = F.expr("rows - orders + previous.rows - previous.orders")
    classification = (
        F.when(F.col("corrected") | F.col("previous.corrected"), "data_correction")
        .when(removed_rows == 0, "real_movement")
        .otherwise("needs_review")
    )
    return (
        zero_if_absent(full_outer_join_all(raw_totals, order_totals, on=keys))
        .withColumn("previous", F.first(metrics).over(shop_window.rangeBetween(-7, -7)))
        .filter(money.changed_by_at_least(net, previous_net, percent))
        .select(
            *keys,
            money.from_cents(previous_net).alias("previous_net"),
            money.from_cents(net).alias("net_revenue"),
            money.ratio(net - previous_net, previous_net).alias("net_change"),
            removed_rows.alias("removed_rows"),
            classification.alias("classification"),
        )
    )


def revenue_method_comparison(
    spark: SparkSession, data_dir: str, channel: str = _MAIN_CHANNEL
) -> DataFrame:
    """Compare the methods teams used to compute daily revenue from the raw orders."""
    return compare_methods(tables.raw_orders(spark, data_dir), channel)


def misdated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate daily revenue from the raw orders by order date instead of file date."""
    raw = tables.raw_orders(spark, data_dir)
    return restate_by_order_date(
        deduplicate_orders(raw, "business_date", "order_timestamp")
    )


def rerun_revenue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of late-arriving files on daily revenue in the raw orders."""
    return compare_rerun(tables.raw_orders(spark, data_dir))


def revenue_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify per-shop week-on-week changes in the raw orders that meet the review threshold."""
    return classify_changes(tables.raw_orders(spark, data_dir))
