"""Approximate aggregates from mergeable sketches whose size does not grow with the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.reporting.dashboard import OrderFilter
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.storage.tables import Table

# HyperLogLog with 2**14 buckets: about 16 KB, with a standard error of 0.8 percent.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# An id is a heavy hitter if it appears in at least one in this many rows.
_HEAVY_HITTER_DIVISOR = 1_000
_SKETCHES_PER_MERGE = 1_000


def customer_sketches(fact: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customers per date and region."""
    # Hash first so that empty ids are counted; the sketch would otherwise skip them.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_BITS)
    return fact.groupBy("business_date", "region").agg(
        F.count("*").alias("orders_count"), sketch.alias("customers")
    )


def estimate_distinct_customers(
    sketches: DataFrame, order_filter: OrderFilter
) -> DataFrame:
    """Return one row with the order count and estimated distinct customers matching the filter."""
    return order_filter.apply(sketches).agg(
        F.zeroifnull(F.sum("orders_count")).alias("orders_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"),
    )


def estimate_trailing_customers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Count orders and estimate distinct customers over trailing ``days``, per date and region."""
    by_date = Window.partitionBy("region").orderBy(F.unix_date("business_date"))
    trailing_window = by_date.rangeBetween(1 - days, 0)
    customers = F.hll_sketch_estimate(
        F.hll_union_agg("customers").over(trailing_window)
    )
    return sketches.select(
        "business_date",
        "region",
        F.sum("orders_count").over(trailing_window).alias("orders_count"),
        customers.alias("customers_estimate"),
    )


def order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month and category."""
    quantiles = F.percentile_approx("net_revenue", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return fact.groupBy(
        month_start("business_date").alias("month_start"), "category"
    ).agg(
        F.count("*").alias("orders_count"),
        *[
            quantiles[i].alias(name)
            for i, name in enumerate(["p50_net", "p90_net", "p99_net"])
        ],
        F.max("net_revenue").alias("max_net"),
    )


def dominant_ids(
    raw: DataFrame,
    columns: Sequence[str] = ("order_id", "customer_id", "product_id"),
    one_in: int = _HEAVY_HITTER_DIVISOR,
) -> DataFrame:
    """Find each column's heavy hitters, such as guest accounts, without shuffling ids.

    A heavy hitter appears in at least 1 / ``one_in`` of the non-null rows. A frequent-items sketch
    with m counters overcounts by at most 3.5 / m of the rows and never undercounts. With the m
    used here, no heavy hitter is missed and no id below half the threshold is reported.
    """
    num_counters = 12 * one_in
    # Merge in two stages so that no single task has to combine every partition's sketch.
    task_group = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * one_in})"
    return (
        raw.select(*columns, task_group.alias("task_group"))
        .unpivot("task_group", list(columns), "column_name", "id")
        .filter(F.col("id").isNotNull())
        .groupBy("column_name", "task_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(id, {num_counters}) sketch"),
        )
        .groupBy("column_name")
        .agg(F.sum("rows").alias("non_null_rows"), F.expr(top_k_sql).alias("frequent"))
        .select("column_name", "non_null_rows", F.inline("frequent"))
        .filter(F.col("count") * one_in >= F.col("non_null_rows"))
        .selectExpr(
            "column_name", "item AS id_value", "non_null_rows", "count AS rows_estimate"
        )
    )


def approx_unique_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Persist customer sketches of stored orders and derive trailing 30-day counts from them."""
    sketches = customer_sketches(tables.stored_orders(spark, data_dir))
    table = Table(
        spark, location or new_scratch_path(spark, "customer-sketches"), sketches.schema
    )
    table.replace(sketches)
    return estimate_trailing_customers(table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of stored order values to show the distribution that an average hides."""
    return order_value_quantiles(tables.stored_orders(spark, data_dir))


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in raw orders, such as best sellers, guest accounts and test order ids."""
    return dominant_ids(tables.raw_orders(spark, data_dir))
