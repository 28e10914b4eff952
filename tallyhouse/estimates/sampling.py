"""Samples of orders for auditors to trace back to the source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sequences import top_per_group
from tallyhouse.sources import tables


def sample_orders(fact: DataFrame, per_date: int = 5, seed: int = 0) -> DataFrame:
    """Return a uniform sample of each date's orders, with the date's total order count.

    The orders with the smallest seeded hashes are selected, so the sample is deterministic for a
    given seed regardless of row order, partitioning or task retries.
    """
    sort_keys = [F.xxhash64(F.lit(seed).cast("long"), "order_id"), "order_id"]
    sampled = top_per_group(fact, per_date, keys=["business_date"], order=sort_keys)
    daily_counts = fact.groupBy("business_date").agg(F.count("*").alias("date_orders"))
    return sampled.join(daily_counts, "business_date").select(
        "order_id", "business_date", "source_file", "net_revenue", "date_orders"
    )


def audit_sample_by_date(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of five stored orders per date."""
    return sample_orders(tables.stored_orders(spark, data_dir), seed=seed)
