"""Audit and quarantine the raw rows removed during cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import (
    ROW_RULES,
    first_invalid_column,
    has_valid_order,
    deduplicate_orders,
    order_outcomes,
    parse_raw_rows,
    raw_column_name,
)
from tallyhouse.functions import money
from tallyhouse.operators.lookups import KEY_ROWS, join_lookup
from tallyhouse.schemas import NUMBER_COLUMNS, ROW_ID_COLUMNS
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import new_scratch_path, scratch_scope
from tallyhouse.storage.tables import Table


def cleaning_stats(outcomes: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``order_outcomes`` into raw, invalid, duplicate and clean counts and net revenue.

    An invalid copy of an order counts as invalid, never as a duplicate.
    """
    raw_count = F.zeroifnull(F.sum("copies"))
    valid_count = F.zeroifnull(F.sum("valid_copies"))
    clean_count = F.count_if(has_valid_order())
    return outcomes.groupBy(*group_by).agg(
        raw_count.alias("raw_rows"),
        valid_count.alias("after_invalid_removal"),
        (raw_count - valid_count).alias("invalid_rows_dropped"),
        (valid_count - clean_count).alias("duplicate_rows_removed"),
        clean_count.alias("clean_rows"),
        money.total("net_revenue").alias("total_net_revenue"),
    )


def correction_stats(outcomes: DataFrame) -> DataFrame:
    """Summarise the rows removed by cleaning and the double counting this prevented.

    ``outcomes`` has one row per raw order id, including null, with its ``copies`` and, if it was
    booked, its amounts. Unlike in ``cleaning_stats``, every extra copy of an id counts as a
    duplicate, valid or not, and ``invalid_dropped`` is the number of ids never booked.
    """
    raw_count = F.zeroifnull(F.sum("copies"))
    clean_count = F.count("net_revenue")
    id_count = F.count("*")
    duplicate_net = "if(copies > 1, net_revenue, NULL)"
    return outcomes.agg(
        raw_count.alias("raw_rows"),
        clean_count.alias("clean_rows"),
        (raw_count - clean_count).alias("removed_rows"),
        (raw_count - id_count).alias("dup_rows_removed"),
        (id_count - clean_count).alias("invalid_dropped"),
        (raw_count - F.count("order_id")).alias("dup_count"),
        money.total("net_revenue").alias("total_net"),
        money.total("gross_revenue").alias("total_gross"),
        money.total("discount_amount").alias("total_discount"),
        F.count(F.expr(duplicate_net)).alias("dup_order_count"),
        money.total(duplicate_net).alias("dup_revenue_saved"),
    )


def stored_correction_stats(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute ``correction_stats`` from the stored raw and fact tables."""
    copy_counts = raw.groupBy("order_id").agg(F.count("*").alias("copies"))
    return correction_stats(copy_counts.join(fact, "order_id", "left"))


def row_outcomes(raw: DataFrame) -> DataFrame:
    """Return the raw row count and face value per date and ``outcome``.

    The outcome is ``booked``, ``duplicate`` or the first column that fails validation. Only
    ``priced_rows``, whose three numeric columns are valid, contribute to the face value.
    """
    is_priced = F.expr(" AND ".join(ROW_RULES[name] for name in NUMBER_COLUMNS))
    # Count every valid row as a duplicate, then reclassify the retained rows with offsetting
    # +1/-1 entries. This avoids joining the raw rows back to their orders.
    classified_rows = parse_raw_rows(raw).select(
        "business_date",
        F.coalesce(first_invalid_column(), F.lit("duplicate")).alias("outcome"),
        F.lit(1).alias("sign"),
        F.when(is_priced, money.revenue_columns()["net_revenue"]).alias("net_revenue"),
    )
    adjustments = deduplicate_orders(raw, "business_date").selectExpr(
        "business_date",
        "stack(2, 'booked', 1, 'duplicate', -1) AS (outcome, sign)",
        "net_revenue",
    )
    return (
        classified_rows.unionByName(adjustments)
        .groupBy("business_date", "outcome")
        .agg(
            F.sum("sign").alias("row_count"),
            F.expr("sum(if(net_revenue IS NULL, 0, sign)) AS priced_rows"),
            money.exact_to_dollars(money.exact_total("sign * net_revenue")).alias(
                "face_value"
            ),
        )
        .filter(F.col("row_count") > 0)
    )


def removed_rows(raw: DataFrame) -> DataFrame:
    """Return the rejected raw rows with their original text and a rejection ``reason``.

    The reason is the first column that fails validation, or ``duplicate``. For a duplicate,
    kept_path and kept_row_number identify the row that was retained instead.
    """
    retained_rows = order_outcomes(raw, "source_path").select(
        "order_id",
        F.col("copies").alias(KEY_ROWS),
        F.col("source_path").alias("kept_path"),
        F.col("row_number_in_file").alias("kept_row_number"),
    )
    raw_columns = [F.col(raw_column_name(name)).alias(name) for name in raw.columns]
    rows = parse_raw_rows(raw).select(
        *raw_columns, first_invalid_column().alias("reason")
    )
    is_invalid = F.col("reason").isNotNull()
    is_duplicate = F.expr(
        "source_path != kept_path OR row_number_in_file != kept_row_number"
    )
    retained_row_id = {
        name: F.when(~is_invalid, F.col(name))
        for name in ("kept_path", "kept_row_number")
    }
    return (
        join_lookup(
            rows, retained_rows, ["order_id"], "left", where=F.col(KEY_ROWS) > 1
        )
        .filter(is_invalid | is_duplicate)
        .withColumns(retained_row_id)
        .fillna("duplicate", "reason")
    )


def write_quarantine(raw: DataFrame, location: str) -> DataFrame:
    """Overwrite the quarantine table with this load's ``removed_rows`` and return it."""
    with scratch_scope(raw.sparkSession):
        removed = removed_rows(raw)
        quarantine = Table(raw.sparkSession, location, removed.schema)
        quarantine.replace(removed)
    return quarantine.read()


def transform_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of cleaning statistics for the raw orders."""
    return cleaning_stats(order_outcomes(tables.raw_orders(spark, data_dir)))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of correction statistics for the raw orders."""
    return correction_stats(order_outcomes(tables.raw_orders(spark, data_dir)))


def revenue_by_row_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down raw order revenue by outcome to show which defect costs the most."""
    return row_outcomes(tables.raw_orders(spark, data_dir))


def removed_row_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine the rejected raw rows and return their identifiers and rejection reasons."""
    location = location or new_scratch_path(spark, "quarantine")
    quarantined = write_quarantine(tables.raw_orders(spark, data_dir), location)
    return quarantined.select(
        *ROW_ID_COLUMNS, "order_id", "reason", "kept_path", "kept_row_number"
    )
