"""Drill down into each week-over-week revenue change to find the top contributing order slice."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.dates import week_start, weekly_date_sequence
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import checkpoint_result

# Dimensions to slice by. Ties go to the dimension listed first.
DIMENSIONS = ("region", "category", "product_id", "customer_id")


def drill_down(fact: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Return one row per week and depth with the selected slice and its week-over-week change.

    Depth 0 covers all orders. Each further depth filters on one more dimension, choosing the value
    with the largest change in the same direction as the total, if there is one. All weeks are
    processed together, so the orders are scanned once per depth.
    """
    # Emit each order twice: as current revenue for its own week and as the next week's baseline.
    contributions = fact.withColumn("week", week_start("business_date")).selectExpr(
        *dimensions,
        "stack(2, week, net_revenue, 0d, week + 7, 0d, net_revenue) AS (week_start, now, before)",
    )
    levels = [checkpoint_result(_weekly_root_slices(contributions))]
    for _ in dimensions:
        levels.append(
            checkpoint_result(
                _drill_down_one_level(contributions, levels[-1], list(dimensions))
            )
        )
    return union_by_name(*levels).select(
        "week_start",
        F.size("fixed").alias("depth"),
        "dimension",
        "dimension_value",
        money.from_cents("net_difference").alias("net_difference"),
    )


def _net_difference() -> Column:
    return (money.total_cents("now") - money.total_cents("before")).alias(
        "net_difference"
    )


def _weekly_root_slices(contributions: DataFrame) -> DataFrame:
    """Return the depth 0 slice for every week after the first, including weeks without orders."""
    changes = F.map_from_entries(
        F.collect_list(F.struct("week_start", "net_difference"))
    )
    weeks = weekly_date_sequence(
        F.min("week_start"), F.date_sub(F.max("week_start"), 7)
    )
    return (
        contributions.groupBy("week_start")
        .agg(_net_difference())
        .agg(changes.alias("changes"), weeks.alias("weeks"))
        .select("changes", F.posexplode("weeks").alias("index", "week_start"))
        .filter(F.col("index") > 0)
        .select(
            "week_start",
            F.create_map().cast("map<string,string>").alias("fixed"),
            F.zeroifnull(F.col("changes")[F.col("week_start")]).alias("net_difference"),
        )
    )


def _drill_down_one_level(
    contributions: DataFrame, slices: DataFrame, dimensions: list[str]
) -> DataFrame:
    """Compute the next depth. ``fixed`` maps a slice's filtered dimensions to their values."""
    # Safe to broadcast: there is at most one row per week.
    slices = F.broadcast(
        slices.filter(F.col("net_difference") != 0).selectExpr(
            "week_start", "fixed", "int(sign(net_difference)) AS direction"
        )
    )
    slice_predicate = " AND ".join(
        f"(NOT map_contains_key(fixed, '{name}') OR fixed['{name}'] <=> {name})"
        for name in dimensions
    )
    directional_change = F.col("net_difference") * F.col("direction")
    sort_key = F.struct(
        -directional_change,
        F.array_position(F.lit(dimensions), F.col("dimension")),
        F.isnull("dimension_value"),
        "dimension_value",
    )
    top_contributor = F.min_by(
        F.struct("dimension", "dimension_value", "net_difference"), sort_key
    )
    return (
        contributions.join(slices, "week_start")
        .filter(slice_predicate)
        .unpivot(
            [*slices.columns, "now", "before"],
            dimensions,
            "dimension",
            "dimension_value",
        )
        .filter("NOT map_contains_key(fixed, dimension)")
        .groupBy("week_start", "direction", "dimension", "dimension_value")
        .agg(_net_difference())
        .filter(directional_change > 0)
        .groupBy("week_start")
        .agg(top_contributor.alias("best"))
        .join(slices, "week_start")
        .selectExpr(
            "week_start",
            "map_concat(fixed, map(best.dimension, best.dimension_value)) AS fixed",
            "best.*",
        )
    )


def revenue_change_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top contributors to each weekly net revenue change in the stored orders."""
    return drill_down(tables.stored_orders(spark, data_dir))
