"""Keep the version history (SCD Type 2) of booked orders, to reproduce and trace past figures.

A row becomes a version if it precedes, in load order, all valid rows with the same id that arrived
before it. An id can appear in arbitrarily many files, so its rows are sorted in hourly buckets, and
the per-id window runs over just one summary row per hour. A valid row with a unique id is that
order's only version and skips these steps.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.cleaning.orders import (
    FACT_DETAILS,
    has_valid_order,
    deduplicate_orders,
    unique_order_outcomes,
    normalize_fact_columns,
)
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.paths import load_order_key
from tallyhouse.operators.sequences import preceding_rows_window
from tallyhouse.operators.sieves import union_split_parts, split_duplicate_candidates
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import new_scratch_path, scratch_scope, stage
from tallyhouse.storage.tables import DatePartitionedTable, would_write_small_files

_VERSION_SCHEMA = "version int, valid_from timestamp_ntz, valid_to timestamp_ntz"
_ORDER_HOUR_KEYS = ["order_id", "hour"]


class AuditLog:
    """A table of ``order_versions``, partitioned by business date."""

    def __init__(self, spark: SparkSession, location: str):
        lineage_fields = schemas.select_fields(
            schemas.RAW_ORDERS, *schemas.ROW_ID_COLUMNS
        )
        version_fields = StructType.fromDDL(f"{_VERSION_SCHEMA}, change_kind string")
        self.table = DatePartitionedTable(
            spark,
            location,
            StructType([*schemas.FACT, *lineage_fields, *version_fields]),
        )

    def rebuild(self, raw: DataFrame) -> None:
        """Overwrite the log with the versions derived from all raw rows ingested so far."""
        with scratch_scope(raw.sparkSession):
            self.table.replace(order_versions(raw), gather=would_write_small_files(raw))

    def fact_as_of(self, timestamp: datetime) -> DataFrame:
        """Return the fact table as a full load would have built it at the given UTC time."""
        as_of = timestamp_ntz_literal(timestamp)
        is_effective = (F.col("valid_from") <= as_of) & (
            F.isnull("valid_to") | (F.col("valid_to") > as_of)
        )
        return self.table.read().filter(is_effective).select(*schemas.FACT.names)


def order_versions(raw: DataFrame) -> DataFrame:
    """Return every raw row ever booked as a fact row with its ``version`` and validity interval.

    ``change_kind`` is ``new`` for the first version. Later versions are ``moved`` if the business
    date changed, otherwise ``repriced`` if the net revenue changed, and otherwise ``resent``.
    """
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        raw.dropna(subset=["order_id", "ingested_at"]), "order_id"
    )
    version_columns = {
        "version": F.lit(1),
        "valid_from": F.col("ingested_at"),
        "valid_to": F.lit(None),
        "change_kind": F.lit("new"),
    }
    single_versions = (
        unique_order_outcomes(unique_rows)
        .filter(has_valid_order())
        .withColumns(version_columns)
    )
    return normalize_fact_columns(
        union_split_parts(_build_order_versions(duplicate_candidates), single_versions)
    )


def _build_order_versions(raw: DataFrame) -> DataFrame:
    versions = stage(_get_ever_booked_rows(raw))
    tracked_values = F.struct("ingested_at", "business_date", "net_revenue")
    order_window = Window.partitionBy("order_id").orderBy("hour")
    hourly_summaries = versions.groupBy(*_ORDER_HOUR_KEYS).agg(
        F.count("*").alias("count"),
        F.min("ingested_at").alias("first"),
        F.max(tracked_values).alias("last"),
    )
    hour_boundaries = hourly_summaries.select(
        *_ORDER_HOUR_KEYS,
        (F.sum("count").over(order_window) - F.col("count")).alias("versions_before"),
        F.lag("last").over(order_window).alias("before"),
        F.lead("first").over(order_window).alias("after"),
    )
    hour_window = Window.partitionBy(*_ORDER_HOUR_KEYS).orderBy("ingested_at")
    version_columns = {
        "version": (F.col("versions_before") + F.row_number().over(hour_window)).cast(
            "int"
        ),
        "valid_from": F.col("ingested_at"),
        "valid_to": F.coalesce(F.lead("ingested_at").over(hour_window), "after"),
        "before": F.coalesce(F.lag(tracked_values).over(hour_window), "before"),
    }
    change_kind = (
        F.when(F.col("version") == 1, "new")
        .when(F.col("business_date") != F.col("before.business_date"), "moved")
        .when(
            F.round(F.col("net_revenue") - F.col("before.net_revenue"), 6) != 0,
            "repriced",
        )
        .otherwise("resent")
    )
    history = versions.join(hour_boundaries, _ORDER_HOUR_KEYS).withColumns(
        version_columns
    )
    history = history.withColumn("change_kind", change_kind)
    return history.drop("hour", "versions_before", "before", "after")


def _get_ever_booked_rows(raw: DataFrame) -> DataFrame:
    detail_columns = [name for name in FACT_DETAILS if name != "ingested_at"]
    hour = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', ingested_at)")
    deduplicated = deduplicate_orders(
        raw, *detail_columns, "source_path", within=["ingested_at"]
    )
    deduplicated = stage(deduplicated.withColumn("hour", hour))
    hourly_min_keys = deduplicated.groupBy(*_ORDER_HOUR_KEYS).agg(
        F.min(load_order_key()).alias("holder")
    )
    prior_hour_min_keys = hourly_min_keys.withColumn(
        "holder", F.min("holder").over(preceding_rows_window(["order_id"], ["hour"]))
    )
    prior_min_key = F.least(
        "holder",
        F.min(load_order_key()).over(
            preceding_rows_window(_ORDER_HOUR_KEYS, ["ingested_at"])
        ),
    )
    candidates = deduplicated.join(prior_hour_min_keys, _ORDER_HOUR_KEYS).withColumn(
        "holder", prior_min_key
    )
    return candidates.filter(
        F.isnull("holder") | (load_order_key() < F.col("holder"))
    ).drop("holder")


def order_audit_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the audit log and return every order version with its lineage and change kind."""
    audit_log = AuditLog(spark, location or new_scratch_path(spark, "audit-log"))
    audit_log.rebuild(tables.raw_orders(spark, data_dir))
    version_columns = StructType.fromDDL(_VERSION_SCHEMA).names
    return audit_log.table.read().select(
        "order_id",
        *version_columns,
        *schemas.ROW_ID_COLUMNS,
        "business_date",
        "net_revenue",
        "change_kind",
    )
