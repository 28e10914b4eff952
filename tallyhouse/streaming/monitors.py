"""Streaming monitors for data quality and file deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.cleaning.orders import parse_raw_rows
from tallyhouse.functions import money
from tallyhouse.functions.dates import date_sequence, within
from tallyhouse.functions.labels import null_if_empty, join_sorted
from tallyhouse.functions.paths import extract_shop
from tallyhouse.functions.ratios import ratio_exceeds
from tallyhouse.operators.lookups import join_lookup, key_rows, filter_by_load_keys
from tallyhouse.quality.deliveries import due_at
from tallyhouse.quality.history import RUN_KEYS
from tallyhouse.quality.issues import is_open
from tallyhouse.quality.nulls import MONITORED_COLUMNS
from tallyhouse.quality.profile import BUSINESS_RULES, null_counts
from tallyhouse.settings import REPORTING_PERIOD, SPIKE_THRESHOLDS, Period
from tallyhouse.sources import tables
from tallyhouse.storage.batches import BatchTable, SnapshotTable
from tallyhouse.storage.scratch import new_scratch_path, stage
from tallyhouse.streaming.job import StreamingAggregate, StreamingJob

_RESENT_SCHEMA = """source_path string, row_number_in_file bigint, order_id string,
    business_date date, stored_date date, stored_net double, incoming_net double, verdict string"""
_FRESHNESS_SCHEMA = """shop string, business_date date, files bigint,
    first_delivered_at timestamp_ntz, delivery_state string"""


class FileQualityMonitor(StreamingAggregate):
    """Track each file's status from the business rule violations and null rates of its raw rows."""

    input_schema = schemas.select_fields(
        schemas.RAW_ORDERS, "source_path", *MONITORED_COLUMNS, "discount_pct"
    )
    keys = ("source_path",)

    def transform(self, stream: DataFrame) -> DataFrame:
        def count_violating_rows(severity: str) -> Column:
            conditions = [
                f"({rule.broken_sql})"
                for rule in BUSINESS_RULES
                if rule.severity == severity
            ]
            return F.expr(f"count_if({' OR '.join(conditions)}) AS {severity}_rows")

        null_spike_columns = [
            F.when(
                ratio_exceeds(f"null_{name}", "row_count", SPIKE_THRESHOLDS.share), name
            )
            for name in sorted(MONITORED_COLUMNS)
        ]
        status = (
            F.when(F.col("critical_rows") > 0, "critical")
            .when(
                (F.col("warning_rows") > 0) | (F.col("spiking_columns") != ""),
                "warning",
            )
            .otherwise("pass")
        )
        return (
            parse_raw_rows(stream)
            .groupBy("source_path")
            .agg(
                F.count("*").alias("row_count"),
                count_violating_rows("critical"),
                count_violating_rows("warning"),
                *null_counts(MONITORED_COLUMNS),
            )
            .withColumn("spiking_columns", F.concat_ws(", ", *null_spike_columns))
            .select(
                "source_path",
                "row_count",
                "critical_rows",
                "warning_rows",
                "spiking_columns",
            )
            .withColumn("file_status", status)
        )


class CriticalAlerts(StreamingAggregate):
    """Aggregate the issue log into an outbox with one alert per run that has open critical issues.

    Later rows for a run update its alert. The outbox consumer is responsible for sending alerts.
    """

    input_schema = schemas.select_fields(
        schemas.ISSUE_LOG,
        *RUN_KEYS,
        "severity",
        "status",
        "source_file",
        "affected_rows",
    )
    keys = RUN_KEYS

    def transform(self, stream: DataFrame) -> DataFrame:
        # Files are named by date, so this set is bounded by the number of dates.
        source_files = join_sorted(F.collect_set(null_if_empty("source_file")))
        return (
            stream.filter(is_open("critical"))
            .groupBy(*RUN_KEYS)
            .agg(
                F.count("*").alias("critical_issues"),
                F.sum("affected_rows").alias("affected_rows"),
                source_files.alias("source_files"),
            )
        )


class ResentOrderMonitor(StreamingJob):
    """Record raw rows whose order is already booked. See ``resent_rows``."""

    input_schema = schemas.select_fields(
        schemas.RAW_ORDERS,
        *schemas.ROW_ID_COLUMNS,
        "order_id",
        "business_date",
        *schemas.NUMBER_COLUMNS,
    )

    def __init__(self, spark: SparkSession, location: str, booked: DataFrame):
        super().__init__(spark, location)
        self.booked = booked
        self.table = BatchTable(
            spark, f"{location}/table", StructType.fromDDL(_RESENT_SCHEMA)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(resent_rows(batch, self.booked), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def resent_rows(raw_rows: DataFrame, booked: DataFrame) -> DataFrame:
    """Return the raw rows, valid or not, whose order ID is already booked.

    Each row is classified as ``resent``, ``amended`` or ``unpriced``.
    """
    incoming = raw_rows.filter(F.col("order_id").isNotNull())
    stored = booked.selectExpr(
        "order_id", "business_date stored_date", "net_revenue stored_net"
    )
    stored = filter_by_load_keys(stored, incoming, "order_id")
    matches = (
        incoming.groupBy("order_id").agg(key_rows()).join(stored, "order_id", "left")
    )
    classification = (
        F.when(F.col("incoming_net").isNull(), "unpriced")
        .when(
            money.amounts_differ(F.col("incoming_net"), F.col("stored_net")), "amended"
        )
        .otherwise("resent")
    )
    return (
        parse_raw_rows(
            join_lookup(
                incoming, matches, ["order_id"], where=F.isnotnull("stored_date")
            )
        )
        .select(
            *schemas.ROW_ID_COLUMNS,
            "order_id",
            "business_date",
            "stored_date",
            "stored_net",
            F.expr("qty * unit_price * (1 - discount_pct) AS incoming_net"),
        )
        .withColumn("verdict", classification)
    )


class FreshnessMonitor(StreamingJob):
    """Track the file delivery state of each shop for each date in a period.

    The latest delivery from any shop is used as the current time. As it advances, undelivered
    dates change from ``pending`` to ``missing``, so a full snapshot is written after each batch.
    """

    input_schema = schemas.select_fields(
        schemas.RAW_FILES, "file_path", "business_date", "delivered_at"
    )
    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, location: str, period: Period = REPORTING_PERIOD
    ):
        super().__init__(spark, location)
        self.period = period
        self.table = SnapshotTable(
            spark, f"{location}/table", StructType.fromDDL(_FRESHNESS_SCHEMA)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Files outside the period only register a shop and advance the current time, so they
        # are grouped into one row per shop.
        day = F.when(within("business_date", self.period), F.col("business_date"))
        return stream.groupBy(
            extract_shop("file_path").alias("shop"), day.alias("business_date")
        ).agg(
            F.count("*").alias("files"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = stage(batch)
        latest_delivery_time = deliveries.agg(F.max("last_delivered_at")).scalar()
        state = (
            F.when(F.col("first_delivered_at") <= due_at(), "on_time")
            .when(F.col("files") > 0, "late")
            .when(latest_delivery_time > due_at(), "missing")
            .otherwise("pending")
        )
        snapshot = (
            deliveries.select("shop")
            .distinct()
            .withColumn("business_date", F.explode(date_sequence(self.period)))
            .join(deliveries, ["shop", "business_date"], "left")
            .fillna(0, "files")
        )
        self.table.write(snapshot.withColumn("delivery_state", state), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_file_quality_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream raw orders and track each file's status to detect bad files before they are booked."""
    job = FileQualityMonitor(spark, location or new_scratch_path(spark, "file-quality"))
    return job.backfill(data_dir, "raw_orders")


def stream_critical_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the issue log into an alert outbox, so the data team can act before finance does."""
    job = CriticalAlerts(spark, location or new_scratch_path(spark, "alerts"))
    return job.backfill(data_dir, "issue_log")


def stream_resent_order_watch(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Match streamed raw orders to stored orders to find those already booked in a closed month."""
    booked = tables.stored_orders(spark, data_dir)
    job = ResentOrderMonitor(
        spark, location or new_scratch_path(spark, "resent"), booked
    )
    return job.backfill(data_dir, "raw_orders")


def stream_freshness_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream raw files into a status table that shows which shops have outstanding deliveries."""
    job = FreshnessMonitor(spark, location or new_scratch_path(spark, "freshness"))
    return job.backfill(data_dir, "raw_files")
