"""Predict missing product categories by weighted voting over the words in the product name.

Each word votes for the categories it occurs with in training, with a higher weight the more
specific it is to a category. A word like "kettle" therefore outweighs brands and adjectives, which
would dominate under naive Bayes in a small catalogue. The model is a table of word weights, so the
vocabulary size is not limited.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import clean_label, null_if_empty
from tallyhouse.operators.histograms import weighted_mode
from tallyhouse.operators.lookups import join_lookup, key_rows
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import stage

# Products whose id matches this pattern are held out of training for evaluation.
_HOLDOUT_ID_PATTERN = r"[05]\z"
# A word's weight is the share of its occurrences in the category, raised to this power.
_WEIGHT_EXPONENT = 3


def build_product_catalogue(raw: DataFrame) -> DataFrame:
    """Return each named product's most frequent cleaned product_name and known_category."""
    label_counts = (
        raw.filter(F.col("product_id").isNotNull())
        .unpivot("product_id", ["product_name", "category"], "kind", "label")
        .groupBy("product_id", "kind", "label")
        .count()
        .groupBy(
            "product_id", "kind", null_if_empty(clean_label("label")).alias("label")
        )
        .agg(F.sum("count").alias("votes"))
    )
    name, category = (
        weighted_mode(F.when(F.col("kind") == kind, F.col("label")), "votes")
        for kind in ("product_name", "category")
    )
    return (
        label_counts.groupBy("product_id")
        .agg(name.alias("product_name"), category.alias("known_category"))
        .filter(F.col("product_name").isNotNull())
    )


def fit_word_weights(training_set: DataFrame) -> DataFrame:
    """Fit the model: a ``weight`` for each co-occurring word and category.

    Weights are integers, so their sums do not depend on summation order.
    """
    counts = stage(
        training_set.select(_explode_words(), F.col("known_category").alias("category"))
        .groupBy("word", "category")
        .count()
    )
    word_totals = counts.groupBy("word").agg(
        key_rows(), F.sum("count").alias("products")
    )
    # Smooth the denominator by one so that a word seen only once does not get full confidence.
    share = F.col("count") / (F.col("products") + 1)
    weight = F.ceil(share**_WEIGHT_EXPONENT * 1e9).alias("weight")
    return join_lookup(counts, word_totals, ["word"]).select("word", "category", weight)


def classify(products: DataFrame, weights: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for each product_id whose name has an in-vocabulary word."""
    words = products.select("product_id", _explode_words())
    weight_lookup = weights.join(words.groupBy("word").agg(key_rows()), "word")
    return (
        join_lookup(words, weight_lookup, ["word"])
        .groupBy("product_id", "category")
        .agg(F.sum("weight").alias("score"))
        .groupBy("product_id")
        .agg(weighted_mode(F.col("category"), "score").alias("predicted_category"))
    )


def suggest_categories(raw: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for each uncategorised product and each holdout product."""
    role = F.when(F.col("known_category").isNull(), "missing").when(
        F.col("product_id").rlike(_HOLDOUT_ID_PATTERN), "holdout"
    )
    products = stage(build_product_catalogue(raw).withColumn("row_role", role))
    training_set = products.filter(F.col("row_role").isNull())
    to_predict = products.filter(F.col("row_role").isNotNull())
    category_counts = training_set.groupBy("known_category").count()
    modal_category = category_counts.agg(
        weighted_mode(F.col("known_category"), "count")
    ).scalar()
    predicted = F.coalesce("predicted_category", modal_category).alias(
        "predicted_category"
    )
    return to_predict.join(
        classify(to_predict, stage(fit_word_weights(training_set))),
        "product_id",
        "left",
    ).select("product_id", "product_name", "row_role", "known_category", predicted)


def _explode_words() -> Column:
    words = F.regexp_extract_all("product_name", F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.explode(F.array_distinct(words)).alias("word")


def missing_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for raw order products to reduce the category mix's unknown share."""
    return suggest_categories(tables.raw_orders(spark, data_dir))
