"""Aggregate raw rows into the counts used by the quality checks, with one row per file name.

Files with the same name in different folders share one ``source_file``. File names are dates, so
a profile grows with the number of dates, not with data volume. It is built from partial counts
that are additive over any partitioning of the rows, so a stream can update it batch by batch.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import is_valid, parse_raw_rows, raw_column_name
from tallyhouse.functions.paths import first_in_load_order
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.schemas import BUSINESS_COLUMNS


class Rule(NamedTuple):
    """A business rule on one column, with its issue text and a SQL predicate for violations."""

    column: str
    severity: str
    wording: str
    broken_sql: str


# Business rules evaluated on parsed rows. A null or unparseable number is not a violation.
BUSINESS_RULES = (
    Rule("order_id", "critical", "null order_id", "order_id IS NULL"),
    Rule("product_id", "critical", "null product_id", "product_id IS NULL"),
    Rule("qty", "warning", "qty <= 0", "qty <= 0"),
    Rule("unit_price", "warning", "unit_price < 0", "unit_price < 0"),
    Rule(
        "discount_pct",
        "warning",
        "discount_pct outside [0,1]",
        "discount_pct < 0 OR discount_pct > 1",
    ),
    Rule(
        "order_timestamp",
        "warning",
        "unparseable order_timestamp",
        "order_timestamp IS NULL AND order_timestamp_text IS NOT NULL",
    ),
)


def null_counts(columns: Sequence[str] = BUSINESS_COLUMNS) -> list[Column]:
    """Build ``null_<column>`` aggregates over parsed rows, counting nulls in the raw text."""
    return [
        F.expr(f"count_if({raw_column_name(name)} IS NULL) AS null_{name}")
        for name in columns
    ]


def rule_violation_counts() -> list[Column]:
    """Build ``broken_<column>`` aggregates over parsed rows, counting each rule's violations."""
    return [
        F.expr(f"count_if({r.broken_sql}) AS broken_{r.column}") for r in BUSINESS_RULES
    ]


def aggregate_counts(
    raw: DataFrame, *count_exprs: Column, by_order_date: bool = False
) -> DataFrame:
    """Aggregate ``row_count`` and the given counts by source file and, optionally, order date."""
    parsed = parse_raw_rows(raw)
    row_count = F.count("*").alias("row_count")
    if not by_order_date:
        return parsed.groupBy("source_file").agg(_file_date(), row_count, *count_exprs)
    order_date = F.col("order_timestamp").cast("date").alias("order_date")
    return parsed.groupBy("source_file", "business_date", order_date).agg(
        row_count, *count_exprs
    )


def aggregate_check_counts(raw: DataFrame) -> DataFrame:
    """Count valid rows, late rows and the metrics for all but the duplicate check in one scan."""
    valid_rows = F.count_if(is_valid()).alias("valid_rows")
    late_rows = F.count_if("is_late_arrival").alias("late_rows")
    return aggregate_counts(
        raw,
        valid_rows,
        late_rows,
        *null_counts(),
        *rule_violation_counts(),
        by_order_date=True,
    )


def first_rows(raw: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the first row per order_id, valid or not. Null ids form one group."""
    deduplicated = raw.groupBy("order_id").agg(
        first_in_load_order(*columns).alias("row")
    )
    return deduplicated.select("order_id", "row.*").drop("path_key")


def count_first_rows(raw: DataFrame) -> DataFrame:
    """Count first occurrences of order ids per file. A file's remaining rows are duplicates."""
    return count_first_rows_by_file(raw.groupBy("order_id").agg(first_file()))


def first_file() -> Column:
    """Build an aggregate for an order's first source file, for jobs that already shuffle by id."""
    return first_in_load_order("source_file")["source_file"].alias("first_file")


def count_first_rows_by_file(order_ids: DataFrame) -> DataFrame:
    """Compute the ``first_rows`` count per file from the ``first_file`` of each order id."""
    grouped = order_ids.groupBy(F.col("first_file").alias("source_file"))
    return grouped.agg(F.count("*").alias("first_rows"))


def merge_counts(*partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts. At least one input must be grouped by order date."""
    counts = union_by_name(*partial_counts)
    return counts.groupBy("source_file", "order_date").agg(
        _file_date(), *_sum_count_columns(counts)
    )


def file_profile(*partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts per source_file. Counts by order date add an ``order_dates`` array."""
    counts = union_by_name(*partial_counts)
    measures = _sum_count_columns(counts)
    if "order_date" in counts.columns:
        measures.append(
            F.collect_list(F.struct("order_date", "row_count")).alias("order_dates")
        )
    return counts.groupBy("source_file").agg(_file_date(), *measures)


def _file_date() -> Column:
    return F.min("business_date").alias("business_date")


def _sum_count_columns(counts: DataFrame) -> list[Column]:
    count_columns = [name for name, dtype in counts.dtypes if dtype == "bigint"]
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns]
