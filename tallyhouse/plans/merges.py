"""Incrementally merge a new load into the fact table instead of overwriting it.

New orders are appended, and only date partitions with deleted orders are rewritten. Each job works
from the table's current state, so reruns are idempotent, even after a failure. Incoming orders are
scanned several times, first for their ids, so stage them if they are expensive to compute. Full
rows are joined only for orders whose id may already exist.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import fact_orders
from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions import money
from tallyhouse.functions.dates import week_start
from tallyhouse.operators.lookups import filter_by_load_keys
from tallyhouse.operators.sieves import union_split_parts, split_by_keys
from tallyhouse.operators.stacking import full_outer_join_all, zero_if_absent
from tallyhouse.schemas import FACT, NUMBER_COLUMNS
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import new_scratch_path, stage, writing_unsorted
from tallyhouse.storage.tables import DatePartitionedTable, would_write_small_files
from tallyhouse.warehouse.marts import daily_revenue


def insert_new_orders(fact: DatePartitionedTable, orders: DataFrame) -> None:
    """Append orders whose id is not in the table yet. Existing orders are never updated."""
    fact.recover()
    fact.append(
        _filter_new_orders(orders, fact.read()), gather=would_write_small_files(orders)
    )


def upsert_late_orders(fact: DatePartitionedTable, orders: DataFrame) -> DataFrame:
    """Insert new orders and replace existing on-time orders with their late-arriving versions.

    Returns the order_id and merge_action (``inserted`` or ``replaced``) of each changed order.
    """
    fact.recover()
    existing = filter_by_load_keys(fact.read(), orders, "order_id").selectExpr(
        "order_id", "business_date AS stored_date", "is_late_arrival AS stored_late"
    )
    existing = stage(existing)
    match_candidates, new_orders = split_by_keys(orders, existing, "order_id")
    is_new = F.col("stored_date").isNull()
    should_replace = F.col("is_late_arrival") & ~F.col("stored_late")
    upserts = match_candidates.join(existing, "order_id", "left").filter(
        is_new | should_replace
    )
    new_orders = new_orders.withColumn("stored_date", F.lit(None).cast("date"))
    changes = stage(union_split_parts(upserts.drop("stored_late"), new_orders))
    # If the job fails between the delete and the append, a rerun no longer finds the deleted
    # orders and inserts their replacements as new.
    replaced_keys = changes.filter(~is_new).selectExpr(
        "order_id", "stored_date AS business_date"
    )
    fact.delete(replaced_keys, "order_id")
    fact.append(changes, gather=would_write_small_files(changes))
    action = F.when(is_new, "inserted").otherwise("replaced")
    return changes.select("order_id", action.alias("merge_action"))


def replace_redelivered_dates(fact: DatePartitionedTable, raw: DataFrame) -> list[date]:
    """Overwrite existing date partitions that are redelivered in ``raw`` and return their dates.

    Orders missing from the new delivery are dropped. Ids stored in other partitions are unchanged.
    """
    fact.recover()
    existing = fact.read()
    dates = fact.dates_in(
        existing.filter(F.col("business_date").isin(fact.dates_in(raw)))
    )
    is_redelivered = F.col("business_date").isin(dates)
    orders = stage(fact_orders(raw.filter(is_redelivered)))
    fact.rewrite_dates(
        _filter_new_orders(orders, existing.filter(~is_redelivered)), dates
    )
    return dates


def _filter_new_orders(orders: DataFrame, existing: DataFrame) -> DataFrame:
    existing_ids = stage(
        filter_by_load_keys(existing.select("order_id"), orders, "order_id")
    )
    match_candidates, new_orders = split_by_keys(orders, existing_ids, "order_id")
    return union_split_parts(
        match_candidates.join(existing_ids, "order_id", "left_anti"), new_orders
    )


class DailyMart:
    """The materialised daily revenue mart, refreshed from its fact table by date partition."""

    def __init__(self, fact: DatePartitionedTable, location: str):
        self.fact = fact
        self.table = DatePartitionedTable(
            fact.spark, location, daily_revenue(fact.read_dates([])).schema
        )

    def rebuild(self) -> None:
        """Recompute all partitions of the mart from the fact table."""
        self.table.replace(daily_revenue(self.fact.read()))

    def merge(self, orders: DataFrame) -> None:
        """Insert new orders into the fact table and recompute the affected mart partitions.

        Dates are taken from all incoming orders, not just new ones, so a rerun recovers from a
        failure between the two writes. Stage the orders if they are expensive to compute.
        """
        dates, _ = run_concurrently(
            self.fact.spark,
            lambda: self.fact.dates_in(orders),
            lambda: insert_new_orders(self.fact, orders),
        )
        self.table.overwrite_dates(daily_revenue(self.fact.read_dates(dates)))


def fact_merge_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new raw orders into a copy of the stored orders and return a merge report."""
    fact, orders = _prepare_merge_inputs(spark, data_dir)
    insert_new_orders(fact, orders)
    unchanged = tables.stored_orders(spark, data_dir).selectExpr(
        "order_id", "'unchanged' merge_action"
    )
    return _build_merge_report(fact, unchanged, otherwise="inserted")


def fact_upsert_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw orders into a copy of the stored orders and return a merge report."""
    fact, orders = _prepare_merge_inputs(spark, data_dir)
    changed = upsert_late_orders(fact, orders)
    return _build_merge_report(fact, changed, otherwise="unchanged")


def corrected_day_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite redelivered dates in a copy of the stored orders and compare daily totals."""

    def aggregate_by_date(orders: DataFrame, suffix: str) -> DataFrame:
        return orders.groupBy("business_date").agg(
            F.count("*").alias(f"orders_{suffix}"),
            money.total("net_revenue").alias(f"net_{suffix}"),
        )

    fact = _copy_stored_orders(spark, data_dir)
    dates = replace_redelivered_dates(fact, tables.raw_orders(spark, data_dir))
    before = aggregate_by_date(tables.stored_orders(spark, data_dir), "before")
    comparison = zero_if_absent(
        full_outer_join_all(
            before, aggregate_by_date(fact.read(), "after"), on=["business_date"]
        )
    )
    is_replaced = F.col("business_date").isin(dates).alias("replaced")
    return comparison.select(
        "business_date",
        is_replaced,
        "orders_before",
        "orders_after",
        "net_before",
        "net_after",
    )


def daily_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weekly batches of raw orders into a copy of the stored orders and return the mart."""

    def build_initial_mart() -> DailyMart:
        mart = DailyMart(
            _copy_stored_orders(spark, data_dir), new_scratch_path(spark, "daily-mart")
        )
        mart.rebuild()
        return mart

    def stage_weekly_orders() -> DataFrame:
        # Clean each week independently, but process all weeks in a single job.
        raw = tables.raw_orders(spark, data_dir).withColumn(
            "week", week_start("ingested_at")
        )
        with writing_unsorted(spark):
            return stage(
                fact_orders(raw, within=["week"], is_stored=True), folders_by=["week"]
            )

    mart, orders = run_concurrently(spark, build_initial_mart, stage_weekly_orders)
    for (week,) in sorted(orders.select("week").distinct().collect()):
        mart.merge(orders.filter(F.col("week") == week))
    return mart.table.read()


def _prepare_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DatePartitionedTable, DataFrame]:
    fact, orders = run_concurrently(
        spark,
        lambda: _copy_stored_orders(spark, data_dir),
        lambda: stage(fact_orders(tables.raw_orders(spark, data_dir), is_stored=True)),
    )
    return fact, orders


def _copy_stored_orders(spark: SparkSession, data_dir: str) -> DatePartitionedTable:
    fact = DatePartitionedTable(spark, new_scratch_path(spark, "fact"), FACT)
    existing = tables.stored_orders(spark, data_dir)
    fact.replace(existing, gather=would_write_small_files(existing))
    return fact


def _build_merge_report(
    fact: DatePartitionedTable, actions: DataFrame, otherwise: str
) -> DataFrame:
    return (
        fact.read()
        .select(
            "order_id",
            "business_date",
            *NUMBER_COLUMNS,
            "net_revenue",
            "is_late_arrival",
        )
        .join(actions, "order_id", "left")
        .fillna(otherwise, "merge_action")
    )
