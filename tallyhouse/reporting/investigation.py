"""Drill-down reports for auditing daily revenue: source files, removed rows and formula checks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import (
    has_valid_order,
    deduplicate_orders,
    order_outcomes,
)
from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions import money
from tallyhouse.functions.parsing import parse_date
from tallyhouse.operators.sequences import top_per_group
from tallyhouse.operators.stacking import full_outer_join_all, zero_if_absent
from tallyhouse.quality.checks import evaluate_profile, load_issues
from tallyhouse.quality.issues import is_open, severity_rank
from tallyhouse.quality.profile import (
    file_profile,
    first_file,
    aggregate_check_counts,
    count_first_rows_by_file,
)
from tallyhouse.schemas import AMOUNT_COLUMNS, NUMBER_COLUMNS
from tallyhouse.settings import REPORTING_PERIOD, SPIKE_THRESHOLDS
from tallyhouse.sources import tables
from tallyhouse.storage.catalog import Database
from tallyhouse.storage.scratch import checkpoint_result, stage
from tallyhouse.warehouse.layout import FACT_TABLE, ISSUE_TABLE, RAW_TABLE

_NUM_LARGEST_ORDERS = 5


@dataclass(frozen=True)
class DateDetail:
    """Drill-down reports for a single business date."""

    totals: DataFrame
    revenue_by_file: DataFrame
    open_issues: DataFrame
    largest_orders: DataFrame


def get_date_detail(warehouse: Database, day: date) -> DateDetail:
    """Build the reports for one date, reading only that date's warehouse partitions."""
    raw = warehouse.table(RAW_TABLE).filter(F.col("business_date") == day)
    fact = warehouse.table(FACT_TABLE).filter(F.col("business_date") == day)
    issues = warehouse.table(ISSUE_TABLE).filter(
        F.col("business_date") == day.isoformat()
    )
    return DateDetail(
        totals=date_totals(aggregate_check_counts(raw), fact, issues),
        revenue_by_file=revenue_by_file(fact),
        open_issues=open_issue_list(issues),
        largest_orders=largest_orders(fact),
    )


def date_totals(
    check_counts: DataFrame, orders: DataFrame, issues: DataFrame
) -> DataFrame:
    """Summarize raw rows, orders, revenue and open issues for each date in ``check_counts``."""
    raw_totals = check_counts.groupBy("business_date").agg(
        F.sum("row_count").alias("raw_rows"), (F.sum("late_rows") > 0).alias("any_late")
    )
    order_totals = orders.groupBy("business_date").agg(
        F.count("*").alias("clean_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        *money.totals(*AMOUNT_COLUMNS),
        money.average("net_revenue").alias("avg_order_value"),
    )
    issue_counts = issues.groupBy(
        parse_date("business_date").alias("business_date")
    ).agg(F.count_if(is_open()).alias("open_issues"))
    return (
        full_outer_join_all(
            raw_totals, order_totals, issue_counts, on=["business_date"]
        )
        .filter(F.col("raw_rows") > 0)
        .transform(zero_if_absent)
        .select(
            "business_date",
            "raw_rows",
            "clean_orders",
            (F.col("raw_rows") - F.col("clean_orders")).alias("rows_removed"),
            "unique_customers",
            *AMOUNT_COLUMNS,
            F.when(F.col("clean_orders") > 0, F.col("avg_order_value")).alias(
                "avg_order_value"
            ),
            "any_late",
            "open_issues",
        )
    )


def revenue_by_file(
    orders: DataFrame, file_keys: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Aggregate orders and revenue by date and file. ``units_sold`` is null on bigint overflow."""
    units = F.when(F.max("qty") < 2.0**63, F.try_sum(F.col("qty").try_cast("long")))
    return orders.groupBy("business_date", *file_keys).agg(
        F.count("*").alias("clean_orders"),
        units.alias("units_sold"),
        money.total("gross_revenue").alias("gross_revenue"),
        money.total("discount_amount").alias("discount_applied"),
        money.total("net_revenue").alias("net_revenue"),
    )


def trace_files(raw: DataFrame) -> DataFrame:
    """Return raw row counts and booked totals (zero if none) per date and file path."""
    keys = ["business_date", "source_path"]
    raw_totals = raw.groupBy(*keys).agg(
        F.when(F.bool_or("is_late_arrival"), "late")
        .otherwise("on_time")
        .alias("arrival_status"),
        F.count("*").alias("raw_rows"),
    )
    order_totals = revenue_by_file(deduplicate_orders(raw, *keys), ["source_path"])
    metrics = order_totals.drop(*keys).columns
    zero_filled = {
        name: F.expr(f"if(clean_orders IS NULL, 0, {name})") for name in metrics
    }
    return full_outer_join_all(raw_totals, order_totals, on=keys).withColumns(
        zero_filled
    )


def open_issue_list(issues: DataFrame) -> DataFrame:
    """Return open issues sorted by date, then by severity with critical first."""
    return (
        issues.filter(is_open())
        .orderBy("business_date", severity_rank(), "check_name", "affected_column")
        .select(
            "business_date",
            "check_name",
            "severity",
            "message",
            "affected_column",
            "affected_rows",
        )
    )


def largest_orders(fact: DataFrame, count: int = _NUM_LARGEST_ORDERS) -> DataFrame:
    """Return each date's largest orders, with net revenue recomputed from the stored values."""

    def round_to_cents(amount: Column) -> Column:
        return F.round(F.round(amount, 6), 2)

    top_orders = top_per_group(
        fact, count, keys=["business_date"], order=[F.desc("net_revenue"), "order_id"]
    )
    computed_net = round_to_cents(F.expr("qty * unit_price * (1 - discount_pct)"))
    return top_orders.select(
        "business_date",
        "position",
        "order_id",
        "product_name",
        *NUMBER_COLUMNS,
        *AMOUNT_COLUMNS,
        computed_net.alias("computed_net"),
        (computed_net == round_to_cents(F.col("net_revenue"))).alias("formula_matches"),
    )


def formula_breaks(fact: DataFrame) -> DataFrame:
    """Return orders whose stored amounts are inconsistent with their qty, price and discount.

    ``implied_qty`` shows the usual cause: a fractional quantity that was truncated after pricing.
    """
    expected = money.revenue_columns()
    mismatches = [
        F.when(money.amounts_differ(F.col(name), expected[name]), name)
        for name in expected
    ]
    return fact.select(
        "order_id",
        "business_date",
        F.concat_ws(", ", *mismatches).alias("off_columns"),
        "qty",
        F.try_divide("gross_revenue", "unit_price").alias("implied_qty"),
        "net_revenue",
        expected["net_revenue"].alias("expected_net"),
    ).filter(F.col("off_columns") != "")


def late_revenue(fact: DataFrame) -> DataFrame:
    """Split revenue into late and on-time amounts for each date with late-arriving orders."""
    is_late = F.col("is_late_arrival")
    delay_days = F.datediff(F.col("ingested_at").cast("date"), "business_date")
    return (
        fact.groupBy("business_date")
        .agg(
            F.count_if(is_late).alias("late_orders"),
            money.total_cents("if(is_late_arrival, net_revenue, 0d)").alias("late_net"),
            F.count_if(~is_late).alias("on_time_orders"),
            money.total_cents("if(is_late_arrival, 0d, net_revenue)").alias(
                "on_time_net"
            ),
            F.max(F.when(is_late, delay_days)).alias("max_delay_days"),
        )
        .filter(F.col("late_orders") > 0)
        .select(
            "business_date",
            "late_orders",
            money.from_cents("late_net").alias("late_net"),
            "on_time_orders",
            money.from_cents("on_time_net").alias("on_time_net"),
            money.ratio(F.col("late_net"), F.expr("late_net + on_time_net")).alias(
                "late_share"
            ),
            "max_delay_days",
        )
    )


def date_investigation(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Compute daily totals from raw orders, optionally for one date. Deduplication is global."""
    raw = tables.raw_orders(spark, data_dir)
    outcomes = order_outcomes(raw, "business_date", "customer_id", also=[first_file()])
    columns = [
        "valid_copies",
        "first_file",
        "business_date",
        "customer_id",
        *AMOUNT_COLUMNS,
    ]
    check_counts, staged_outcomes = run_concurrently(
        spark,
        lambda: checkpoint_result(aggregate_check_counts(raw)),
        lambda: stage(outcomes.select(columns)),
    )
    profile = checkpoint_result(
        file_profile(check_counts, count_first_rows_by_file(staged_outcomes))
    )
    issues = evaluate_profile(
        profile, tables.raw_files(spark, data_dir), REPORTING_PERIOD, SPIKE_THRESHOLDS
    )
    totals = date_totals(
        check_counts, staged_outcomes.filter(has_valid_order()), issues
    )
    return totals if day is None else totals.filter(F.col("business_date") == day)


def open_issues_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open issues in the raw orders and files, sorted by date with critical issues first."""
    return open_issue_list(load_issues(spark, data_dir))


def source_file_revenue_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace revenue in the raw orders back to its source files."""
    return trace_files(tables.raw_orders(spark, data_dir))


def booked_revenue_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored revenue by file delivery, for months without raw rows or source paths.

    All shops use the same file names, so deliveries are distinguished by ingestion timestamp.
    """
    delivery_keys = ["source_file", "ingested_at", "is_late_arrival"]
    return revenue_by_file(tables.stored_orders(spark, data_dir), delivery_keys)


def top_orders_formula_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five largest stored orders per date against the revenue formula."""
    return largest_orders(tables.stored_orders(spark, data_dir))


def revenue_formula_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored orders that violate the revenue formula."""
    return formula_breaks(tables.stored_orders(spark, data_dir))


def late_arrival_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored order revenue from late-arriving files."""
    return late_revenue(tables.stored_orders(spark, data_dir))
