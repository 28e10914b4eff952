"""Detailed validation of a feed against the data contract's columns, types and ranges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import hour_index
from tallyhouse.functions.labels import join_sorted, strip
from tallyhouse.functions.parsing import parse_number, parse_timestamp
from tallyhouse.functions.paths import extract_shop
from tallyhouse.operators.histograms import weighted_mode
from tallyhouse.operators.sequences import with_previous_value
from tallyhouse.schemas import BUSINESS_COLUMNS, NUMBER_COLUMNS, REQUIRED_COLUMNS
from tallyhouse.settings import SALES_REGIONS
from tallyhouse.sources import tables

# Data contract constraints. Conditions reference a column's parsed value as ``<column>_value``.
_NULLABLE_COLUMNS = ("product_name", "category")
_TYPE_CHECKS = {
    "order_timestamp": "order_timestamp_value IS NOT NULL",
    "qty": "coalesce(qty_value = rint(qty_value), false)",
    "unit_price": "unit_price_value IS NOT NULL",
    "discount_pct": "discount_pct_value IS NOT NULL",
}
_RANGE_CHECKS = {
    "qty": "qty_value > 0",
    "unit_price": "unit_price_value >= 0",
    "discount_pct": "discount_pct_value >= 0 AND discount_pct_value <= 1",
    "region": rf"region_value RLIKE r'(?i)^({'|'.join(SALES_REGIONS)})\z'",
}


def column_conformance(raw: DataFrame) -> DataFrame:
    """Count null, type and range violations by shop and business column.

    Each value is counted only under the first constraint it violates.
    """

    def count_violations(name: str) -> Column:
        type_check = _TYPE_CHECKS.get(name, "true")
        range_check = _RANGE_CHECKS.get(name, "true")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.expr(
                f"count_if({name} IS NULL AND {name not in _NULLABLE_COLUMNS}) AS null_breaches"
            ),
            F.expr(
                f"count_if({name} IS NOT NULL AND NOT ({type_check})) AS type_breaches"
            ),
            F.expr(
                f"count_if(({type_check}) AND NOT ({range_check})) AS range_breaches"
            ),
        )

    parsed_columns = {f"{name}_value": parse_number(name) for name in NUMBER_COLUMNS}
    parsed_columns["order_timestamp_value"] = parse_timestamp("order_timestamp")
    parsed_columns["region_value"] = strip("region")
    count_columns = ["row_count", "null_breaches", "type_breaches", "range_breaches"]
    return (
        raw.withColumns(parsed_columns)
        .groupBy(extract_shop("source_path").alias("shop"))
        .agg(
            F.count("*").alias("row_count"),
            F.array(*map(count_violations, BUSINESS_COLUMNS)).alias("by"),
        )
        .select("shop", "row_count", F.inline("by"))
        .select("shop", "column_name", *count_columns)
        .withColumn(
            "conforming_share", F.expr(" - ".join(count_columns)) / F.col("row_count")
        )
    )


def unreadable_numbers(raw: DataFrame) -> DataFrame:
    """Summarise non-null values that cannot be parsed as numbers, by file name and column.

    Cleaning drops these rows or sets the value to zero, and none of the six checks detects it.
    """
    effect = F.when(F.col("affected_column") == "discount_pct", "set_to_zero")
    return (
        raw.unpivot("source_file", list(NUMBER_COLUMNS), "affected_column", "text")
        .filter(F.col("text").isNotNull() & parse_number("text").isNull())
        .groupBy("source_file", "affected_column", "text")
        .count()
        .groupBy("source_file", "affected_column")
        .agg(
            F.sum("count").alias("affected_rows"),
            F.count("*").alias("distinct_values"),
            weighted_mode(F.col("text"), "count").alias("commonest_value"),
            effect.otherwise("row_dropped").alias("effect"),
        )
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Compare each readable header with the expected columns and the shop's previous header."""
    headers = files.filter(F.col("header_columns").isNotNull()).withColumns(
        {"shop": extract_shop("file_path"), "names": F.array_compact("header_columns")}
    )
    headers = with_previous_value(
        headers,
        "previous",
        "names",
        keys=["shop"],
        order=["business_date", "delivered_at", "file_path"],
        bucket=F.struct("business_date", hour_index("delivered_at")),
    )
    expected = F.lit(list(BUSINESS_COLUMNS))
    missing = F.array_except(expected, "names")
    extra = F.array_except("names", expected)
    severity = F.when(F.size(missing) > 0, "critical").when(
        F.size(extra) > 0, "warning"
    )
    return headers.select(
        "file_path",
        join_sorted(missing).alias("missing_columns"),
        join_sorted(extra).alias("extra_columns"),
        join_sorted(F.array_except("names", "previous")).alias("added_columns"),
        join_sorted(F.array_except("previous", "names")).alias("removed_columns"),
        severity.otherwise("info").alias("severity"),
        F.arrays_overlap(missing, F.lit(list(REQUIRED_COLUMNS))).alias("loses_rows"),
    )


def feed_contract_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each shop's raw orders conform to the data contract."""
    return column_conformance(tables.raw_orders(spark, data_dir))


def non_numeric_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable values in the numeric columns of the raw orders."""
    return unreadable_numbers(tables.raw_orders(spark, data_dir))


def header_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift for each raw file, based on its own header."""
    return header_drift(tables.raw_files(spark, data_dir))
