"""Revenue trend reports. Weeks start on Monday and are based on business date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.dates import month_start, week_start, weekly_date_sequence
from tallyhouse.operators.sequences import top_per_group
from tallyhouse.settings import REVIEW_PERCENT
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import checkpoint_result

_TOP_MOVERS = 10
_BRIDGE_COLUMNS = (
    "net_difference",
    "volume_effect",
    "price_effect",
    "discount_effect",
    "assortment_effect",
)


def category_mix(fact: DataFrame) -> DataFrame:
    """Compute monthly orders, units, net revenue and net revenue share per category."""
    category_totals = checkpoint_result(
        fact.groupBy(month_start("business_date").alias("month_start"), "category").agg(
            F.count("*").alias("orders_count"),
            F.sum("qty").alias("units_sold"),
            money.total_cents("net_revenue").alias("net_revenue"),
        )
    )
    monthly_totals = category_totals.groupBy("month_start").agg(
        F.sum("net_revenue").alias("month_net")
    )
    # Safe to broadcast: there is only one row per month.
    return (
        category_totals.join(F.broadcast(monthly_totals), "month_start")
        .withColumn("net_share", money.ratio(F.col("net_revenue"), F.col("month_net")))
        .withColumn("net_revenue", money.from_cents("net_revenue"))
        .drop("month_net")
    )


def weekly_changes(fact: DataFrame, percent: int = REVIEW_PERCENT) -> DataFrame:
    """Compute week-on-week revenue changes, overall and per region. Empty weeks count as zero."""
    regional_totals = fact.groupBy(
        week_start("business_date").alias("week"), "region"
    ).agg(
        F.count("*").alias("orders"),
        money.exact_total("gross_revenue").alias("gross"),
        money.exact_total("net_revenue").alias("net"),
    )
    amounts = [
        money.exact_to_cents(money.sum_exact_totals(name)).alias(name)
        for name in ("gross", "net")
    ]
    totals = F.struct(F.sum("orders").alias("orders"), *amounts)
    # Collect each time series into a map keyed by week.
    series = (
        regional_totals.groupingSets([["week"], ["week", "region"]], "week", "region")
        .agg((F.grouping("region") == 1).alias("all_regions"), totals.alias("totals"))
        .groupBy("all_regions", "region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "totals"))).alias(
                "by_week"
            )
        )
        .withColumn("span", date_span(fact))
    )

    def get_metric(name: str, weeks_ago: int = 0) -> Column:
        return F.zeroifnull(
            F.col("by_week")[F.date_sub("week_start", 7 * weeks_ago)][name]
        )

    def relative_change(name: str) -> Column:
        return money.ratio(get_metric(name) - get_metric(name, 1), get_metric(name, 1))

    weeks = weekly_date_sequence(week_start("span.first"), "span.last")
    return series.withColumn("week_start", F.explode(weeks)).select(
        "week_start",
        "all_regions",
        "region",
        get_metric("orders").alias("orders_count"),
        money.from_cents(get_metric("gross")).alias("gross_revenue"),
        money.from_cents(get_metric("net")).alias("net_revenue"),
        relative_change("gross").alias("gross_change"),
        relative_change("net").alias("net_change"),
        money.changed_by_at_least(
            get_metric("net"), get_metric("net", 1), percent
        ).alias("needs_review"),
    )


def top_movers(fact: DataFrame, count: int = _TOP_MOVERS) -> DataFrame:
    """Return each week's top products by absolute net revenue change, new and lapsed included."""
    changes = (
        _weekly_product_totals(fact, net=money.total_cents("net_revenue"))
        .selectExpr("*", "net AS net_revenue", "net - previous_net AS net_difference")
        .filter(F.col("net_difference") != 0)
    )
    sort_order = [F.abs("net_difference").desc(), "product_id"]
    amounts = ["previous_net", "net_revenue", "net_difference"]
    movers = top_per_group(changes, count, keys=["week_start"], order=sort_order)
    movers = movers.withColumns({name: money.from_cents(name) for name in amounts})
    return movers.select("week_start", "position", "product_id", *amounts)


def weekly_effects(fact: DataFrame) -> DataFrame:
    """Decompose weekly net revenue changes into volume, price, discount and assortment effects.

    For products sold in both weeks, effects are applied in order: units, average price, discount.
    For all other products, the entire change is attributed to assortment. The discount effect is
    computed as the residual, so the four effects sum exactly to the change despite rounding.
    """
    in_both_weeks = "previous_units > 0 AND previous_gross > 0 AND units > 0"
    units_ratio = "(units / previous_units)"
    gross_ratio = "(gross / previous_gross)"
    effects = {
        "net_difference": "net - previous_net",
        "volume_effect": f"if({in_both_weeks}, previous_net * ({units_ratio} - 1), 0)",
        "price_effect": f"if({in_both_weeks}, previous_net * ({gross_ratio} - {units_ratio}), 0)",
        "assortment_effect": f"if({in_both_weeks}, 0, net - previous_net)",
    }
    totals = {name: money.total(f"{name}_revenue") for name in ("gross", "net")}
    return (
        _weekly_product_totals(fact, units=F.sum("qty"), **totals)
        .withColumns({name: F.expr(effect) for name, effect in effects.items()})
        .groupBy("week_start")
        .agg(*[money.total_cents(name).alias(name) for name in effects])
        .withColumn("discount_effect", F.expr(" - ".join(effects)))
        .select(
            "week_start",
            *[money.from_cents(name).alias(name) for name in _BRIDGE_COLUMNS],
        )
    )


def _weekly_product_totals(fact: DataFrame, **totals: Column) -> DataFrame:
    """Return current and previous totals per product and week after the first, 0 if missing."""
    aggregations = [
        F.expr(
            f"coalesce(sum(if(week_start {operator} week, {name}, NULL)), 0) AS {prefix}{name}"
        )
        for prefix, operator in (("", "="), ("previous_", ">"))
        for name in totals
    ]
    # Emit each week's totals twice: for that week, and as the next week's previous totals.
    return (
        fact.groupBy(week_start("business_date").alias("week"), "product_id")
        .agg(*[total.alias(name) for name, total in totals.items()])
        .selectExpr("*", "explode(array(week, week + 7)) AS week_start")
        .withColumn("span", date_span(fact))
        .filter("week_start > span.first AND week_start <= span.last")
        .groupBy("week_start", "product_id")
        .agg(*aggregations)
    )


def date_span(fact: DataFrame) -> Column:
    """Return a struct of the ``first`` and ``last`` business dates as a scalar subquery."""
    span = F.struct(
        F.min("business_date").alias("first"), F.max("business_date").alias("last")
    )
    return fact.agg(span).scalar()


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly category mix of the stored orders."""
    return category_mix(tables.stored_orders(spark, data_dir))


def weekly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly revenue from the stored orders, flagging changes that need review."""
    return weekly_changes(tables.stored_orders(spark, data_dir))


def product_revenue_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the largest revenue change per week in the stored orders."""
    return top_movers(tables.stored_orders(spark, data_dir))


def weekly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute weekly changes in stored revenue to volume, price, discount and assortment."""
    return weekly_effects(tables.stored_orders(spark, data_dir))
