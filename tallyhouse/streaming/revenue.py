"""Streaming jobs that maintain the fact table and revenue aggregates.

Load order differs from arrival order, so a stored row can be superseded at any time. Deduplicated
rows are therefore stored in a table rather than in streaming state, which could never evict them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.cleaning.orders import (
    FACT_DETAILS,
    ROW_RULES,
    deduplicate_orders,
    normalize_fact_columns,
)
from tallyhouse.functions import money
from tallyhouse.schemas import AMOUNT_COLUMNS, ROW_ID_COLUMNS
from tallyhouse.storage.batches import SnapshotTable
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.streaming.first_rows import FirstRowTable
from tallyhouse.streaming.job import StreamingAggregate, StreamingJob


def _order_schema(*fact_columns: str) -> StructType:
    """Build a schema from the given fact columns and the columns that define load order."""
    fields = [schemas.FACT[name] for name in fact_columns]
    return StructType(fields + [schemas.RAW_ORDERS[name] for name in ROW_ID_COLUMNS])


class StreamingFact(StreamingJob):
    """Maintain a fact table that always matches a full reload of the raw rows received so far."""

    input_schema = schemas.select_fields(
        schemas.RAW_ORDERS,
        *ROW_ID_COLUMNS,
        "order_id",
        *schemas.NUMBER_COLUMNS,
        *FACT_DETAILS,
    )

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.orders = FirstRowTable(
            spark, f"{location}/orders", _order_schema(*schemas.FACT.names)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate_orders(batch, *FACT_DETAILS, "source_path")
        self.orders.upsert(normalize_fact_columns(deduplicated), batch, batch_id)

    def result(self) -> DataFrame:
        return self.orders.read().drop(*ROW_ID_COLUMNS)


class StreamingDailyRevenue(StreamingJob):
    """Maintain daily revenue from raw rows, adding new orders and retracting superseded ones."""

    input_schema = schemas.select_fields(
        schemas.RAW_ORDERS, *ROW_ID_COLUMNS, *ROW_RULES, "business_date"
    )

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        tracked_columns = ("business_date", *AMOUNT_COLUMNS)
        schema = _order_schema("order_id", *tracked_columns)
        self.orders = FirstRowTable(
            spark, f"{location}/orders", schema, tracked_columns
        )
        totals_ddl = ", ".join(
            f"{amount} {money.EXACT_TOTAL_TYPE}" for amount in AMOUNT_COLUMNS
        )
        daily_schema = StructType.fromDDL(
            f"business_date date, orders_count bigint, {totals_ddl}"
        )
        self.days = SnapshotTable(spark, f"{location}/days", daily_schema)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.upsert(
            deduplicate_orders(batch, "business_date", "source_path"), batch, batch_id
        )
        amount_deltas = [
            money.exact_total(f"sign * {amount}").alias(amount)
            for amount in AMOUNT_COLUMNS
        ]
        amount_totals = [
            money.sum_exact_totals(amount).alias(amount) for amount in AMOUNT_COLUMNS
        ]
        changes = self.orders.changes(batch_id).groupBy("business_date")
        daily_revenue = (
            changes.agg(F.sum("sign").alias("orders_count"), *amount_deltas)
            .unionByName(self.days.read(before=batch_id))
            .groupBy("business_date")
            .agg(F.sum("orders_count").alias("orders_count"), *amount_totals)
        )
        self.days.write(daily_revenue.filter(F.col("orders_count") > 0), batch_id)

    def result(self) -> DataFrame:
        dollar_amounts = {
            amount: money.exact_to_dollars(F.col(amount)) for amount in AMOUNT_COLUMNS
        }
        return self.days.read().withColumns(dollar_amounts)


class StreamingHourlyRevenue(StreamingAggregate):
    """Aggregate revenue from cleaned orders by region and hourly window of the order timestamp."""

    input_schema = schemas.select_fields(
        schemas.FACT, "order_timestamp", "region", "is_late_arrival", "net_revenue"
    )
    keys = ("window_start", "region")

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.groupBy(F.window("order_timestamp", "1 hour"), "region")
            .agg(
                F.count("*").alias("orders_count"),
                F.count_if("is_late_arrival").alias("late_orders"),
                *money.totals("net_revenue"),
            )
            .withColumn("window", F.col("window.start"))
            .withColumnRenamed("window", "window_start")
        )


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream raw orders into a fact table that stays correct without a full reload."""
    job = StreamingFact(spark, location or new_scratch_path(spark, "live-fact"))
    return job.backfill(data_dir, "raw_orders")


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream raw orders into daily revenue without double-counting redelivered orders."""
    job = StreamingDailyRevenue(
        spark, location or new_scratch_path(spark, "live-daily-revenue")
    )
    return job.backfill(data_dir, "raw_orders")


def stream_hourly_region_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream stored orders into revenue per region and hour, including all late arrivals."""
    job = StreamingHourlyRevenue(
        spark, location or new_scratch_path(spark, "live-hourly-revenue")
    )
    return job.backfill(data_dir, "stored_orders")
