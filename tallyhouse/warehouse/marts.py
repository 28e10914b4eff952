"""The four data marts. Each is defined once in SQL, for use as a warehouse view and as a function."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import average_sql, total_sql
from tallyhouse.quality.issues import SEVERITY_RANK_SQL
from tallyhouse.sources import tables

# SQL templates by view name. {fact} and {issues} are placeholders for the source tables.
MART_VIEWS = {
    "mart_daily_revenue": f"""
        SELECT business_date,
               count(*) AS orders_count,
               count(DISTINCT customer_id) AS unique_customers,
               {total_sql("gross_revenue")} AS gross_revenue,
               {total_sql("discount_amount")} AS discount_amount,
               {total_sql("net_revenue")} AS net_revenue,
               {average_sql("net_revenue")} AS avg_order_value
        FROM {{fact}} GROUP BY ALL ORDER BY business_date""",
    "mart_top_products": f"""
        SELECT product_id, product_name, category,
               count(*) AS orders_count,
               sum(qty) AS units_sold,
               {total_sql("net_revenue")} AS net_revenue
        FROM {{fact}} GROUP BY ALL ORDER BY net_revenue DESC""",
    "mart_region_revenue": f"""
        SELECT region, count(*) AS orders_count, {total_sql("net_revenue")} AS net_revenue
        FROM {{fact}} GROUP BY ALL ORDER BY net_revenue DESC""",
    "mart_dq_summary": f"""
        SELECT run_id, run_timestamp, check_name, severity, status, affected_rows, message,
               source_file, business_date, affected_column
        FROM {{issues}} ORDER BY {SEVERITY_RANK_SQL}, run_timestamp DESC""",
}


def daily_revenue(fact_df: DataFrame) -> DataFrame:
    """Aggregate orders, exact distinct customers and revenue by business date, in date order."""
    return fact_df.sparkSession.sql(MART_VIEWS["mart_daily_revenue"], fact=fact_df)


def product_revenue(fact_df: DataFrame) -> DataFrame:
    """Aggregate orders, units and net revenue by product, name and category, highest revenue first."""
    return fact_df.sparkSession.sql(MART_VIEWS["mart_top_products"], fact=fact_df)


def region_revenue(fact_df: DataFrame) -> DataFrame:
    """Aggregate orders and net revenue by region, including null, highest revenue first."""
    return fact_df.sparkSession.sql(MART_VIEWS["mart_region_revenue"], fact=fact_df)


def mart_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical revenue per business date for the stored orders."""
    return daily_revenue(tables.stored_orders(spark, data_dir))


def mart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products in the stored orders, ranked by net revenue."""
    return product_revenue(tables.stored_orders(spark, data_dir))


def mart_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue per sales region for the stored orders."""
    return region_revenue(tables.stored_orders(spark, data_dir))
