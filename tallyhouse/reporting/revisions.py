"""Track revisions to each business date's revenue as new files arrive in later daily loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import deduplicate_orders
from tallyhouse.functions import money
from tallyhouse.functions.paths import load_order_key
from tallyhouse.operators.sequences import preceding_rows_window
from tallyhouse.sources import tables


def revenue_revisions(raw: DataFrame) -> DataFrame:
    """Return point-in-time totals for each business date, with one row per change.

    Totals match a full reload at the end of the ingestion date ``known_on``. ``revision`` starts at
    1. No reload is run: totals are accumulated from a changelog of the deduplicated orders.
    """
    # One row per business date and ingestion date, so the number of dates bounds each partition.
    running_window = Window.partitionBy("business_date").orderBy("known_on")
    delta_cents = F.col("cents") - F.lag("cents", 1, 0).over(running_window)
    return (
        _build_order_changelog(raw)
        .groupBy("business_date", "known_on")
        .agg(
            F.sum("orders").alias("orders_moved"),
            money.exact_total("net").alias("net_moved"),
        )
        .withColumn("net", money.sum_exact_totals("net_moved", over=running_window))
        .withColumn("cents", money.exact_to_cents(F.col("net")))
        .withColumns(
            {
                "orders_count": F.sum("orders_moved").over(running_window),
                "net_revenue": money.exact_to_dollars(F.col("net")),
                "net_difference": money.from_cents(delta_cents),
            }
        )
        .filter("orders_moved != 0 OR net_difference != 0")
        .select(
            "business_date",
            F.row_number().over(running_window).alias("revision"),
            "known_on",
            "orders_count",
            "net_revenue",
            "net_difference",
        )
    )


def _build_order_changelog(raw: DataFrame) -> DataFrame:
    """Emit an insert for each newly retained order version and a retraction for its predecessor."""
    raw = raw.withColumn("known_on", F.col("ingested_at").cast("date"))
    order_version = load_order_key("business_date", "net_revenue")
    # Deduplication leaves at most one row per order and ingestion date, regardless of redeliveries.
    return (
        deduplicate_orders(raw, "business_date", "source_path", within=["known_on"])
        .select("order_id", "known_on", order_version.alias("new"))
        .withColumn(
            "old", F.min("new").over(preceding_rows_window(["order_id"], ["known_on"]))
        )
        .filter("old IS NULL OR new < old")
        .selectExpr("known_on", "stack(2, new, 1, old, -1) AS (copy, orders)")
        .filter("copy IS NOT NULL")
        .selectExpr(
            "copy.business_date",
            "known_on",
            "orders",
            "orders * copy.net_revenue AS net",
        )
    )


def revenue_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue revision history for each business date in the raw orders."""
    return revenue_revisions(tables.raw_orders(spark, data_dir))
