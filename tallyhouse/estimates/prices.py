"""Suggest a unit price for raw rows that lack one.

The prediction is the median training price for the row's product, falling back to its product
name, then its category, then all rows. The median minimises absolute error and is robust to
promotions and typos.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import clean_label, null_if_empty
from tallyhouse.functions.parsing import parse_number
from tallyhouse.operators.histograms import with_middle_values
from tallyhouse.operators.lookups import KEY_ROWS, join_lookup
from tallyhouse.schemas import ROW_ID_COLUMNS
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import stage

_PRODUCT_KEY = ["product_id", "name", "category"]
# Every n-th row of a file is held out of training for evaluation.
_HOLDOUT_MODULUS = 5
# Prices are grouped into bins 0.1 percent wide, which bounds the histogram size.
_BINS_PER_LOG_UNIT = 1_000


def suggest_prices(raw: DataFrame) -> DataFrame:
    """Return a ``predicted_price`` for each row without a valid price and each holdout row."""
    role = F.when(F.col("price").isNull(), "missing").when(
        F.col("row_number_in_file") % _HOLDOUT_MODULUS == 0, "holdout"
    )
    parsed = (
        raw.withColumn("name", F.coalesce("product_name", "item_name"))
        .withColumn("price", parse_number("unit_price"))
        .withColumn("price", F.when(F.col("price") >= 0, F.col("price")))
        .withColumn("row_role", role)
    )
    # Mask holdout prices as null so that they are predicted the same way as missing prices.
    training_price = F.when(F.col("row_role").isNull(), F.col("price")).alias("price")
    counts = (
        stage(
            parsed.groupBy(*_PRODUCT_KEY, training_price)
            .count()
            .withColumn("peers", _peer_groups())
        )
        .select(
            *_PRODUCT_KEY,
            "price",
            "count",
            F.posexplode("peers").alias("level", "peer"),
        )
        .filter(F.col("peer").isNotNull())
    )
    closest_median = F.min_by(
        "median", F.when(F.col("median").isNotNull(), F.col("level"))
    )
    predictions = (
        join_lookup(
            counts.filter(F.col("price").isNull()),
            _median_prices_by_group(counts),
            ["level", "peer"],
        )
        .groupBy(*_PRODUCT_KEY)
        .agg(
            F.max("count").alias(KEY_ROWS),
            F.zeroifnull(closest_median).alias("predicted_price"),
        )
    )
    return join_lookup(
        parsed.filter(F.col("row_role").isNotNull()), predictions, _PRODUCT_KEY
    ).select(
        *ROW_ID_COLUMNS,
        "row_role",
        F.col("price").alias("actual_price"),
        "predicted_price",
    )


def _peer_groups() -> Column:
    """Return a product's peer groups, from the most specific to the global group."""
    labels = [null_if_empty(clean_label(column)) for column in ("name", "category")]
    return F.array("product_id", *labels, F.lit("all"))


def _median_prices_by_group(counts: DataFrame) -> DataFrame:
    """Build a lookup of each group's median training price, null if it has no training prices."""
    group_keys = ["level", "peer"]
    histogram = counts.groupBy(
        *group_keys, F.floor(F.log1p("price") * _BINS_PER_LOG_UNIT)
    ).agg(
        F.min("price").alias("price"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("count")).otherwise(0)).alias(
            "rows"
        ),
        F.count_if(F.col("price").isNull()).alias("asking"),
    )
    return (
        with_middle_values(histogram, group_keys, F.col("price"), F.col("rows"))
        .groupBy(*group_keys)
        .agg(F.min("lower_middle").alias("median"), F.sum("asking").alias(KEY_ROWS))
    )


def missing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest prices for raw orders to estimate a null spike's impact without booking revenue."""
    return suggest_prices(tables.raw_orders(spark, data_dir))
