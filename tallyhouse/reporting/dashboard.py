"""Metrics and filters for the finance dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.audit import stored_correction_stats
from tallyhouse.functions import money
from tallyhouse.functions.dates import within
from tallyhouse.operators.sequences import with_row_number
from tallyhouse.operators.stacking import full_outer_join_all, union_by_name
from tallyhouse.quality import checks
from tallyhouse.quality.history import open_issues_by_check
from tallyhouse.quality.issues import is_open, severity_rank, summarise_issues
from tallyhouse.settings import Period
from tallyhouse.sources import tables
from tallyhouse.storage.catalog import Database
from tallyhouse.warehouse.layout import FACT_TABLE, ISSUE_TABLE, RAW_TABLE
from tallyhouse.warehouse.marts import daily_revenue, region_revenue

_TOP_PRODUCTS = 10
# Target orders per task for the distinct customer count, which holds up to eight entries per order.
_ORDERS_PER_TASK = 50_000
_TOTALS = {
    "total_gross": "gross_revenue",
    "total_discount": "discount_amount",
    "total_net": "net_revenue",
}
# Maps each filter column to the flag that marks it as unfiltered.
_ALL_FLAGS = {
    "business_date": "all_dates",
    "region": "all_regions",
    "category": "all_categories",
}
# Issue panel titles, in display order.
_PANEL_TITLES = {
    checks.SCHEMA_CHECK: "Schema Drift",
    checks.DUPLICATE_CHECK: "Duplicate Orders",
    checks.DATE_MISMATCH_CHECK: "Date Mismatch (wrong-date file)",
    checks.NULL_SPIKE_CHECK: "Null Spike",
    checks.FRESHNESS_CHECK: "Missing / Late Files",
    checks.BUSINESS_RULE_CHECK: "Business Rule Violation",
}


@dataclass(frozen=True)
class OrderFilter:
    """A date, region and category filter. None matches all rows; an empty list matches none."""

    dates: Period | None = None
    regions: Sequence[str] | None = None
    categories: Sequence[str] | None = None

    def apply(self, fact: DataFrame) -> DataFrame:
        """Filter the orders. Values must match exactly, and null never matches."""
        if self.dates is not None:
            fact = fact.filter(within("business_date", self.dates))
        for column, allowed_values in (
            ("region", self.regions),
            ("category", self.categories),
        ):
            if allowed_values is not None:
                fact = fact.filter(F.col(column).isin(list(allowed_values)))
        return fact


NO_FILTER = OrderFilter()
HOLIDAY_SEASON = OrderFilter(
    dates=Period(date(2024, 12, 1), date(2025, 1, 31)),
    regions=("North", "East", "West"),
    categories=("Gadgets", "Kitchen", "Home & Garden", "Kids' Toys"),
)


def filter_choices(fact: DataFrame) -> DataFrame:
    """Return the distinct values for each filter, numbered in ascending order with nulls last."""
    options = (
        fact.select(*_ALL_FLAGS)
        .distinct()
        .withColumn("business_date", F.col("business_date").cast("string"))
        .unpivot([], None, "option_kind", "option_value")
        .distinct()
    )
    sort_order = [F.asc_nulls_last("option_value")]
    return (
        with_row_number(options, "position", keys=["option_kind"], order=sort_order)
        .select("option_kind", F.col("position").cast("int"), "option_value")
        .orderBy("option_kind", "position")
    )


def headline_metrics(fact: DataFrame) -> DataFrame:
    """Return one row of KPIs. For empty input, counts are 0 and amounts are null."""
    has_orders = F.count("*") > 0
    return fact.agg(
        *[
            F.when(has_orders, money.total(_TOTALS[name])).alias(name)
            for name in ("total_net", "total_gross", "total_discount")
        ],
        F.count("*").alias("total_orders"),
        money.average("net_revenue").alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def daily_trend(fact: DataFrame) -> DataFrame:
    """Return the order count and gross and net revenue per date."""
    return daily_revenue(fact).drop("unique_customers", "avg_order_value")


def top_products(fact: DataFrame, top_n: int = _TOP_PRODUCTS) -> DataFrame:
    """Return the ``top_n`` (product_name, category) pairs by net revenue."""
    return (
        fact.groupBy("product_name", "category")
        .agg(
            F.count("*").alias("orders_count"),
            F.sum("qty").alias("units_sold"),
            *money.totals("net_revenue"),
        )
        .orderBy(
            F.desc("net_revenue"), *map(F.asc_nulls_last, ["product_name", "category"])
        )
        .limit(top_n)
    )


def headline_cube(fact: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of one or all dates, regions and categories.

    Sums are rolled up from the finest grain. Distinct customer counts are not additive, and
    Spark's ``cube`` would shuffle every order eight times to compute them. Repartitioning by
    customer first defers the eightfold expansion until after the last large shuffle. Orders are
    counted up front so that more data produces more tasks rather than larger ones.
    """
    cube_keys = [*_ALL_FLAGS.values(), *_ALL_FLAGS]
    base_totals = fact.groupBy(*_ALL_FLAGS).agg(
        F.count("*").alias("orders"),
        *[money.exact_total(a).alias(a) for a in _TOTALS.values()],
    )
    total_exprs = [
        money.exact_to_dollars(money.sum_exact_totals(amount)).alias(name)
        for name, amount in _TOTALS.items()
    ]
    cube_totals = (
        _explode_filter_combinations(base_totals)
        .groupBy(*cube_keys)
        .agg(F.sum("orders").alias("total_orders"), *total_exprs)
    )
    parallelism = fact.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(-(-fact.count() // _ORDERS_PER_TASK), parallelism)
    # Deduplicating limits skew: even a guest account has at most one row per dimension combination.
    customer_dimensions = (
        fact.select("customer_id", *_ALL_FLAGS)
        .distinct()
        .repartition(num_partitions, "customer_id")
    )
    customer_counts = (
        _explode_filter_combinations(customer_dimensions)
        .distinct()
        .groupBy(*cube_keys)
        .agg(F.count("*").alias("unique_customers"))
    )
    metrics = full_outer_join_all(cube_totals, customer_counts, on=cube_keys)
    return metrics.select(*cube_keys, "total_orders", "unique_customers", *_TOTALS)


def _explode_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into its matching filter combinations: its own value or all, per column."""
    for column, flag in _ALL_FLAGS.items():
        df = df.withColumn(flag, F.explode(F.lit([False, True])))
        df = df.withColumn(column, F.when(~F.col(flag), F.col(column)))
    return df


def issue_panels(issues: DataFrame) -> DataFrame:
    """Return open issues with their panel's position, title, worst severity and issue count."""
    position = F.array_position(F.lit(list(_PANEL_TITLES)), F.col("check_name")).cast(
        "int"
    )
    panels = open_issues_by_check(issues).select(
        position.alias("panel_position"),
        F.get(F.lit(list(_PANEL_TITLES.values())), position - 1).alias("panel_title"),
        F.col("worst_severity").alias("panel_severity"),
        F.col("issue_count").alias("panel_issues"),
        "check_name",
    )
    display_columns = [
        "severity",
        "source_file",
        "business_date",
        "affected_column",
        "affected_rows",
        "message",
    ]
    # Safe to broadcast: there is only one row per check.
    open_issues = issues.filter(is_open()).join(F.broadcast(panels), "check_name")
    return open_issues.select(*panels.columns, *display_columns).orderBy(
        "panel_position", severity_rank(), *display_columns
    )


@dataclass(frozen=True)
class DashboardPanels:
    """The DataFrames that make up the dashboard."""

    audit: DataFrame
    headline: DataFrame
    daily: DataFrame
    products: DataFrame
    regions: DataFrame
    quality: DataFrame
    open_issues: DataFrame
    issue_rows: DataFrame


def dashboard_panels(
    warehouse: Database, choice: OrderFilter = NO_FILTER
) -> DashboardPanels:
    """Build the dashboard panels using only warehouse tables.

    The filter applies to the revenue panels; the audit trail and the quality panels always cover
    the full load.
    """
    all_orders = warehouse.table(FACT_TABLE)
    issues = warehouse.table(ISSUE_TABLE)
    fact = choice.apply(all_orders)
    return DashboardPanels(
        audit=stored_correction_stats(warehouse.table(RAW_TABLE), all_orders).select(
            "raw_rows",
            "dup_rows_removed",
            "invalid_dropped",
            "clean_rows",
            "dup_revenue_saved",
        ),
        headline=headline_metrics(fact),
        daily=daily_trend(fact),
        products=top_products(fact),
        regions=region_revenue(fact),
        quality=summarise_issues(issues),
        open_issues=open_issues_by_check(issues),
        issue_rows=issue_panels(issues),
    )


def dashboard_figures(
    warehouse: Database, choice: OrderFilter = NO_FILTER
) -> DataFrame:
    """Return the main ``dashboard_panels`` metrics in long format: panel, label, detail, value."""
    panels = dashboard_panels(warehouse, choice)
    count_exprs = ["critical_issues AS critical", "warning_issues AS warning", "passed"]

    def select_revenue(
        panel: str, df: DataFrame, label: str, detail: str = "NULL"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{panel}' AS panel",
            f"string({label}) AS label",
            f"string({detail}) AS detail",
            "net_revenue AS value",
        )

    def unpivot_metrics(panel: str, df: DataFrame) -> DataFrame:
        metrics = df.unpivot([], None, "label", "value")
        return metrics.selectExpr(
            f"'{panel}' AS panel", "label", "coalesce(value, 0d) AS value"
        )

    return union_by_name(
        select_revenue("daily", panels.daily, "business_date"),
        select_revenue("region", panels.regions, "region"),
        select_revenue("product", panels.products, "product_name", "category"),
        unpivot_metrics("audit", panels.audit),
        unpivot_metrics("kpi", panels.headline.drop("avg_order_value")),
        unpivot_metrics("quality", panels.quality.selectExpr(*count_exprs)),
        panels.quality.selectExpr("'badge' AS panel", "badge AS label"),
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, region and category filter options for the stored orders."""
    return filter_choices(tables.stored_orders(spark, data_dir))


def filtered_kpis(
    spark: SparkSession, data_dir: str, choice: OrderFilter = HOLIDAY_SEASON
) -> DataFrame:
    """Return the KPIs for stored orders matching the filter."""
    return headline_metrics(choice.apply(tables.stored_orders(spark, data_dir)))


def filtered_daily_revenue(
    spark: SparkSession, data_dir: str, choice: OrderFilter = HOLIDAY_SEASON
) -> DataFrame:
    """Return the daily revenue trend for stored orders matching the filter."""
    return daily_trend(choice.apply(tables.stored_orders(spark, data_dir)))


def filtered_top_products(
    spark: SparkSession, data_dir: str, choice: OrderFilter = HOLIDAY_SEASON
) -> DataFrame:
    """Return the top ten products by net revenue for stored orders matching the filter."""
    return top_products(choice.apply(tables.stored_orders(spark, data_dir)))


def filtered_region_revenue(
    spark: SparkSession, data_dir: str, choice: OrderFilter = HOLIDAY_SEASON
) -> DataFrame:
    """Return revenue per region for stored orders matching the filter."""
    return region_revenue(choice.apply(tables.stored_orders(spark, data_dir)))


def kpis_for_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute dashboard KPIs over the stored orders for all single-value filter combinations."""
    return headline_cube(tables.stored_orders(spark, data_dir))
