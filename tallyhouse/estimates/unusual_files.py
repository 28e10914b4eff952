"""Rank each shop's files by their deviation from that shop's baseline.

This detects anomalies that the rule-based checks miss: half the usual volume, prices in cents
instead of dollars, a blanket discount, or a delivery that is days late but not marked as late.
Issues that a rule-based check already reports are listed beside the score and do not add to it.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import is_valid, parse_raw_rows
from tallyhouse.functions.paths import extract_shop
from tallyhouse.functions.ratios import ratio_exceeds
from tallyhouse.operators.lookups import join_lookup, key_rows
from tallyhouse.operators.sequences import with_row_number
from tallyhouse.quality.deliveries import due_at
from tallyhouse.quality.nulls import MONITORED_COLUMNS
from tallyhouse.quality.profile import null_counts
from tallyhouse.schemas import BUSINESS_COLUMNS
from tallyhouse.settings import SPIKE_THRESHOLDS
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import stage


class _Feature(NamedTuple):
    value_sql: str
    # Lower bound on the spread: roughly the sampling noise for a file of that size, so that small
    # files and low-variance shops do not dominate the ranking.
    least_spread_sql: str
    explained_by: tuple[str, ...] = ()


_NULL_ISSUES = ("missing_column", "null_spike")
_FEATURES = {
    "volume": _Feature(
        "log1p(row_count)",
        "greatest(0.1, pow(row_count + 1, -0.5))",
        ("unreadable", "late_folder"),
    ),
    "nulls": _Feature("null_share", "0.005 + 0.05 / sqrt(row_count + 1)", _NULL_ISSUES),
    "invalid_rows": _Feature(
        "invalid_share", "0.01 + 0.25 / sqrt(row_count + 1)", _NULL_ISSUES
    ),
    "prices": _Feature("log1p(typical_price)", "0.02 + 1 / sqrt(valid_rows + 1)"),
    "discounts": _Feature("mean_discount", "0.005 + 0.15 / sqrt(valid_rows + 1)"),
    "delay": _Feature("asinh(hours_late / 24)", "0.25", ("late_folder",)),
}
# The standard outlier threshold for a robust z-score (Iglewicz and Hoaglin, 1993).
_ANOMALY_THRESHOLD = 3.5
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def extract_file_features(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each file's features and its ``known_issues`` according to the rule-based checks.

    An empty file has only the volume and delay features.
    """
    file_stats = (
        parse_raw_rows(raw)
        .groupBy(F.col("source_path").alias("file_path"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_valid()).alias("valid_rows"),
            F.expm1(F.avg(F.when(is_valid(), F.log1p("unit_price")))).alias(
                "typical_price"
            ),
            F.avg(F.when(is_valid(), F.col("discount_pct"))).alias("mean_discount"),
            *null_counts(),
        )
    )
    null_cells = F.expr(" + ".join(f"null_{name}" for name in BUSINESS_COLUMNS))
    row_count = F.col("row_count")
    return (
        files.join(file_stats, "file_path", "left")
        .fillna(0, ["row_count", "valid_rows"])
        .select(
            extract_shop("file_path").alias("shop"),
            "file_path",
            "business_date",
            ((F.col("delivered_at") - due_at()).cast("long") / 3600).alias(
                "hours_late"
            ),
            "row_count",
            "valid_rows",
            F.try_divide(null_cells, row_count * len(BUSINESS_COLUMNS)).alias(
                "null_share"
            ),
            F.try_divide(row_count - F.col("valid_rows"), row_count).alias(
                "invalid_share"
            ),
            # Round away floating-point noise that depends on summation order.
            *[
                F.round(name, 6).alias(name)
                for name in ("typical_price", "mean_discount")
            ],
            _known_issues().alias("known_issues"),
        )
    )


def score_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file's features, ``score``, most anomalous feature and rank within its shop.

    The score is the largest robust z-score among features not explained by a known issue: the
    distance from the shop's median, in standard deviations estimated from the shop's IQR.
    """
    features = stage(extract_file_features(raw, files))
    quartiles = [
        F.percentile_approx(F.expr(feature.value_sql), [0.25, 0.5, 0.75]).alias(
            f"usual_{name}"
        )
        for name, feature in _FEATURES.items()
    ]
    baselines = features.groupBy("shop").agg(key_rows(), *quartiles)
    scored = (
        join_lookup(features, baselines, ["shop"])
        .withColumn("oddest", F.greatest(*map(_score_feature, _FEATURES)))
        .select(*features.columns, "oddest.*")
        .withColumn("is_unusual", F.col("score") > _ANOMALY_THRESHOLD)
    )
    return with_row_number(
        scored, "shop_rank", keys=["shop"], order=[F.desc("score"), "file_path"]
    )


def _known_issues() -> Column:
    def max_null_count(columns: tuple[str, ...]) -> Column:
        return F.greatest(*[f"null_{name}" for name in columns])

    issues = {
        "late_folder": F.col("is_late_arrival"),
        "missing_column": max_null_count(BUSINESS_COLUMNS) == F.col("row_count"),
        "null_spike": ratio_exceeds(
            max_null_count(MONITORED_COLUMNS), "row_count", SPIKE_THRESHOLDS.share
        ),
        "unreadable": F.col("header_columns").isNull(),
    }
    return F.concat_ws(
        ", ", *[F.when(condition, name) for name, condition in issues.items()]
    )


def _score_feature(name: str) -> Column:
    feature = _FEATURES[name]
    q1, median, q3 = (F.col(f"usual_{name}")[index] for index in range(3))
    spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.expr(feature.least_spread_sql))
    z_score = F.zeroifnull((F.expr(feature.value_sql) - median) / spread)
    if feature.explained_by:
        is_explained = F.col("known_issues").rlike("|".join(feature.explained_by))
        z_score = F.when(is_explained, 0.0).otherwise(z_score)
    return F.struct(
        F.round(F.abs(z_score), 4).alias("score"),
        F.lit(name).alias("oddest_trait"),
        F.when(z_score < 0, "low")
        .when(z_score > 0, "high")
        .otherwise("usual")
        .alias("direction"),
    )


def unusual_file_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw files against their shop's baseline for anomalies that no check covers."""
    return score_files(
        tables.raw_orders(spark, data_dir), tables.raw_files(spark, data_dir)
    )
