"""Profile label spellings and impute missing names and prices. Booked amounts are never changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import (
    ROW_RULES,
    is_valid,
    deduplicate_orders,
    parse_raw_rows,
)
from tallyhouse.functions import money
from tallyhouse.functions.dates import hour_index
from tallyhouse.functions.labels import clean_label, null_if_empty
from tallyhouse.functions.paths import first_in_load_order
from tallyhouse.operators.histograms import weighted_mode
from tallyhouse.operators.lookups import KEY_ROWS, join_lookup, key_rows
from tallyhouse.operators.sequences import with_previous_value
from tallyhouse.schemas import LABEL_COLUMNS, NUMBER_COLUMNS
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import stage


def label_spellings(
    raw: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """List each raw label with its normalized value and the number of spellings that map to it."""
    spellings = stage(
        raw.unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(
            clean_label("raw_value").alias("clean_value"),
            F.count("*").alias("row_count"),
        )
    )
    join_keys = ["column_name", "clean_value"]
    counts = spellings.groupBy(*join_keys).agg(
        key_rows(), F.count("*").alias("spellings")
    )
    return join_lookup(spellings, counts, join_keys)


def filled_product_names(raw: DataFrame) -> DataFrame:
    """Impute missing names on booked orders from item_name, else the product's most common name."""
    orders = stage(
        deduplicate_orders(
            raw, "product_id", "business_date", "product_name", "item_name"
        ).select("order_id", "product_id", "business_date", "product_name", "item_name")
    )
    is_name_missing = F.col("product_name").isNull()
    # Pre-aggregate by raw spelling so each is normalized once rather than once per order.
    most_common_names = (
        orders.groupBy("product_id", "product_name")
        .count()
        .groupBy("product_id", clean_label("product_name").alias("product_name"))
        .agg(F.sum("count").alias("votes"))
        .groupBy("product_id")
        .agg(
            F.sum(F.when(is_name_missing, F.col("votes"))).alias(KEY_ROWS),
            weighted_mode(null_if_empty("product_name"), "votes").alias("usual_name"),
        )
    )
    unnamed_orders = orders.filter(is_name_missing).withColumn(
        "own_name", null_if_empty(clean_label("item_name"))
    )
    name_source = (
        F.when(F.col("own_name").isNotNull(), "item_name")
        .when(F.col("usual_name").isNotNull(), "other_orders")
        .otherwise("none")
    )
    return join_lookup(
        unnamed_orders, most_common_names, ["product_id"], where=F.col(KEY_ROWS) > 0
    ).select(
        "order_id",
        "product_id",
        "business_date",
        F.coalesce("own_name", "usual_name").alias("filled_name"),
        name_source.alias("name_source"),
    )


def unpriced_revenue(raw: DataFrame) -> DataFrame:
    """Estimate daily revenue of orders rejected only for a missing price, at last known prices."""
    columns = ["product_id", "order_timestamp", "business_date", *NUMBER_COLUMNS]
    missing_price_rules = {**ROW_RULES, "unit_price": "unit_price IS NULL"}
    is_only_price_missing = F.expr(" AND ".join(missing_price_rules.values()))
    representative_row = F.coalesce(
        first_in_load_order(*columns, where=is_valid()),
        first_in_load_order(*columns, where=is_only_price_missing),
    )
    orders = stage(
        parse_raw_rows(raw)
        .groupBy("order_id")
        .agg(representative_row.alias("row"))
        .filter(F.col("row").isNotNull())
        .select("order_id", *[f"row.{name}" for name in columns])
    )
    unpriced_orders = orders.filter(F.col("unit_price").isNull())
    return (
        join_lookup(
            unpriced_orders,
            _last_known_prices(orders),
            ["product_id", "order_timestamp"],
        )
        .groupBy("business_date")
        .agg(
            F.count("*").alias("unpriced_orders"),
            F.count("last_price").alias("valued_orders"),
            money.total("qty * last_price * (1 - discount_pct)").alias("estimated_net"),
        )
    )


def _last_known_prices(orders: DataFrame) -> DataFrame:
    """Forward-fill ``last_price`` for each product and timestamp that has an unpriced order."""
    priced_order_id = F.when(F.col("unit_price").isNotNull(), F.col("order_id"))
    price_history = stage(
        orders.groupBy("product_id", "order_timestamp").agg(
            F.max_by("unit_price", priced_order_id).alias("price"),
            F.count_if(F.col("unit_price").isNull()).alias(KEY_ROWS),
        )
    )
    price_history = with_previous_value(
        price_history,
        "earlier_price",
        "price",
        keys=["product_id"],
        order=["order_timestamp"],
        bucket=hour_index("order_timestamp"),
    )
    last_price = F.coalesce("price", "earlier_price").alias("last_price")
    return price_history.filter(F.col(KEY_ROWS) > 0).select(
        "product_id", "order_timestamp", KEY_ROWS, last_price
    )


def label_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized form of every region, category and product name in the raw orders."""
    return label_spellings(tables.raw_orders(spark, data_dir))


def product_name_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing product names in the raw orders so rankings do not split a product."""
    return filled_product_names(tables.raw_orders(spark, data_dir))


def unpriced_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue left unbooked because of missing prices in the raw orders."""
    return unpriced_revenue(tables.raw_orders(spark, data_dir))
