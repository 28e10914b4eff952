"""Fact table constraints. Parquet does not enforce them, so they are validated after writing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import amounts_differ
from tallyhouse.sources import tables


def constraint_violations(fact: DataFrame) -> DataFrame:
    """Return the number of violating rows and their smallest order ID for each constraint.

    A load never violates a constraint, so any violation indicates a faulty merge or a manual edit.
    """
    check_results = [
        F.struct(
            F.lit(name).alias("constraint_name"),
            F.count_if(is_violated).alias("violating_rows"),
            F.min(F.when(is_violated, F.col("order_id"))).alias("example_order_id"),
        )
        for name, is_violated in _row_violations().items()
    ]
    duplicate_summary = (
        fact.groupBy("order_id")
        .count()
        .filter(F.col("count") > 1)
        .agg(
            F.lit("unique_order_id"),
            F.zeroifnull(F.sum(F.col("count") - 1)),
            F.min("order_id"),
        )
    )
    return (
        fact.agg(F.array(*check_results).alias("all"))
        .select(F.inline("all"))
        .union(duplicate_summary)
    )


def _row_violations() -> dict[str, Column]:
    """Map each row-level constraint to its violation predicate. A qty that overflows is null."""

    def is_not_true(condition: str) -> Column:
        return F.expr(f"({condition}) IS NOT TRUE")

    def is_amount_mismatch(amount: str, expected: str) -> Column:
        return F.coalesce(amounts_differ(F.col(amount), F.expr(expected)), F.lit(True))

    required_columns = ("order_id", "order_timestamp", "customer_id", "product_id")
    return {
        "identified": is_not_true(
            " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
        ),
        "qty_not_negative": is_not_true("qty IS NULL OR qty >= 0"),
        "price_not_negative": is_not_true("unit_price >= 0"),
        "discount_in_range": is_not_true("discount_pct BETWEEN 0 AND 1"),
        "discount_follows_gross": is_amount_mismatch(
            "discount_amount", "gross_revenue * discount_pct"
        ),
        "net_follows_gross": is_amount_mismatch(
            "net_revenue", "gross_revenue - discount_amount"
        ),
        "dated_as_its_file": is_not_true(
            "source_file = 'sales_' || business_date || '.csv'"
        ),
    }


def fact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored orders against the fact table constraints."""
    return constraint_violations(tables.stored_orders(spark, data_dir))
