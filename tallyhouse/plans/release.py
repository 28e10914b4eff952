"""Quality gate that decides which dates' revenue can be published. It never blocks the load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import deduplicate_orders
from tallyhouse.functions import money
from tallyhouse.functions.dates import date_sequence
from tallyhouse.functions.parsing import parse_date
from tallyhouse.operators.stacking import full_outer_join_all
from tallyhouse.quality.checks import (
    NULL_SPIKE_CHECK,
    BUSINESS_RULE_CHECK,
    SCHEMA_CHECK,
    run_checks,
)
from tallyhouse.settings import REPORTING_PERIOD, Period
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import new_scratch_path, checkpoint_result
from tallyhouse.storage.tables import Table

# Only these checks can report a critical issue or a null spike.
_RELEASE_CHECKS = (SCHEMA_CHECK, BUSINESS_RULE_CHECK, NULL_SPIKE_CHECK)


def release_decisions(
    raw: DataFrame,
    orders: DataFrame,
    issues: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return a release ``decision`` for every date in the period or in the raw rows.

    In order of precedence: ``hold`` if the date has a critical issue, ``no_data`` if it has no
    orders, ``unreliable`` if it has a null spike, otherwise ``release``.
    """
    expected_dates = raw.sparkSession.tvf.explode(date_sequence(period)).toDF(
        "business_date"
    )
    dates = (
        raw.select("business_date")
        .union(expected_dates)
        .distinct()
        .withColumn("due", F.lit(True))
    )
    aggregations = F.count("*").alias("orders"), *money.totals("net_revenue")
    daily_totals = orders.groupBy("business_date").agg(*aggregations)
    is_spike = (F.col("check_name") == NULL_SPIKE_CHECK) & (F.col("status") == "fail")
    issue_counts = issues.groupBy(
        parse_date("business_date").alias("business_date")
    ).agg(
        F.count_if(F.col("severity") == "critical").alias("critical_issues"),
        F.count_if(is_spike).alias("null_spikes"),
    )
    decision = (
        F.when(F.col("critical_issues") > 0, "hold")
        .when(F.col("orders") == 0, "no_data")
        .when(F.col("null_spikes") > 0, "unreliable")
        .otherwise("release")
    )
    return (
        full_outer_join_all(dates, daily_totals, issue_counts, on=["business_date"])
        .filter("due")
        .fillna(0, ["orders", "critical_issues", "null_spikes"])
        .withColumn("decision", decision)
        .drop("due", "orders")
    )


def publish_released_dates(decisions: DataFrame, location: str) -> None:
    """Overwrite the shared revenue table with the released dates, removing any now withheld."""
    released = decisions.filter(F.col("decision") == "release").select(
        "business_date", "net_revenue"
    )
    Table(decisions.sparkSession, location, released.schema).replace(released)


def revenue_release_gate(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish revenue for the dates that pass the quality gate and return all decisions."""
    raw = tables.raw_orders(spark, data_dir)
    issues = run_checks(raw, tables.raw_files(spark, data_dir), checks=_RELEASE_CHECKS)
    decisions = checkpoint_result(
        release_decisions(raw, deduplicate_orders(raw, "business_date"), issues)
    )
    publish_released_dates(
        decisions, location or new_scratch_path(spark, "shared-revenue")
    )
    return decisions
