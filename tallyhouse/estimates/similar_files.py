"""Find near-duplicate files by their order ids, without an all-pairs comparison.

Files are compared by the Jaccard similarity of their id sets. Files with identical sets share a
``content`` fingerprint, which is processed once regardless of the number of copies. Candidate pairs
come from MinHash with LSH banding (Broder 1997; Leskovec, Rajaraman and Ullman, "Mining of Massive
Datasets", chapter 3), and are scored with theta sketches, which are exact up to 4,096 ids.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ratios import ratio_exceeds
from tallyhouse.operators.lookups import KEY_ROWS, join_lookup, key_rows
from tallyhouse.operators.stacking import full_outer_join_all
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import stage

# Pairs of this similarity share a band with probability 1 - (1 - 0.8**5)**24, over 99.99 percent.
_TARGET_SIMILARITY = Fraction(4, 5)
_BANDS = 24
_HASHES_PER_BAND = 5
# The reporting threshold is below the target to allow for sketch estimation error.
_MIN_REPORTED_SIMILARITY = 0.7
# Large groups of matching files are salted into tiles of about this size, one per task.
_TILE_FILES = 500


def similar_files(raw: DataFrame) -> DataFrame:
    """Return file pairs with a similarity of about 0.8 or more, and their distinct id counts."""
    file_ids = stage(_candidate_file_ids(raw))
    files = stage(
        file_ids.groupBy("source_path").agg(
            _content_fingerprint(),
            F.count("*").alias("ids"),
            F.theta_sketch_agg("id_hash").alias("sketch"),
        )
    )
    contents = stage(
        files.groupBy("content").agg(
            _tile_count(),
            key_rows(),
            F.min("ids").alias("ids"),
            F.min("sketch").alias("sketch"),
        )
    )
    duplicates = contents.filter(F.col(KEY_ROWS) > 1).select("content", "content")
    matches = _filter_similar_pairs(
        _find_candidate_pairs(file_ids).union(duplicates), contents
    )
    paths = join_lookup(
        files.select("source_path", "content"),
        contents.drop("ids", "sketch"),
        ["content"],
    )
    return _expand_to_file_pairs(matches, paths)


def _content_fingerprint() -> Column:
    """Aggregate a file's set of ids into a fingerprint."""
    return F.xxhash64(F.count("*"), F.bit_xor("id_hash")).alias("content")


def _tile_count() -> Column:
    return F.ceil(F.count("*") / _TILE_FILES).alias("tiles")


def _candidate_file_ids(raw: DataFrame) -> DataFrame:
    """Return the distinct id hashes of each file with a low share of ids exclusive to it.

    This prunes nearly all files, including the many small ones that share only a test order.
    """
    file_ids = raw.filter(F.col("order_id").isNotNull()).select(
        "source_path", "order_id"
    )
    row_counts = file_ids.groupBy("source_path").agg(key_rows())
    exclusive_id_counts = (
        file_ids.groupBy("order_id")
        .agg(
            F.min("source_path").alias("source_path"),
            F.max("source_path").alias("last_path"),
        )
        .filter(F.col("source_path") == F.col("last_path"))
        .groupBy("source_path")
        .agg(F.count("*").alias("own_ids"))
    )
    counts = full_outer_join_all(
        row_counts, exclusive_id_counts, on=["source_path"]
    ).fillna(0)
    # The row count is an upper bound on the distinct id count, so no true match is pruned.
    can_match = ~ratio_exceeds("own_ids", KEY_ROWS, 1 - _TARGET_SIMILARITY)
    return (
        join_lookup(file_ids, counts, ["source_path"], where=can_match)
        .select("source_path", F.xxhash64("order_id").alias("id_hash"))
        .distinct()
    )


def _find_candidate_pairs(file_ids: DataFrame) -> DataFrame:
    """Return distinct fingerprint pairs whose MinHash signatures match in at least one band."""
    minhashes = [
        F.min(F.xxhash64("id_hash", "band", F.lit(i))) for i in range(_HASHES_PER_BAND)
    ]
    buckets = stage(
        file_ids.withColumn("band", F.explode(F.lit(list(range(_BANDS)))))
        .groupBy("source_path", "band")
        .agg(_content_fingerprint(), F.xxhash64("band", *minhashes).alias("bucket"))
        .select("content", "bucket")
        .distinct()
    )
    bucket_sizes = buckets.groupBy("bucket").agg(key_rows(), _tile_count())
    collisions = join_lookup(
        buckets, bucket_sizes, ["bucket"], where=F.col(KEY_ROWS) > 1
    )
    left, right = (
        collisions.withColumnRenamed("content", f"content_{side}") for side in "ab"
    )
    return (
        _salted_join(left, right, "bucket", spread_by="content_b")
        .filter(F.col("content_a") < F.col("content_b"))
        .select("content_a", "content_b")
        .distinct()
    )


def _filter_similar_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Keep pairs that meet the similarity threshold, with the second fingerprint's ``tiles``."""

    def join_side(df: DataFrame, suffix: str) -> DataFrame:
        key = f"content_{suffix}"
        side = contents.toDF(*[f"{name}_{suffix}" for name in contents.columns])
        return join_lookup(
            df, pairs.groupBy(key).agg(key_rows()).join(side, key), [key]
        )

    pairs = stage(pairs)
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("sketch_a", "sketch_b"))
    identical = F.col("content_a") == F.col("content_b")
    jaccard = F.when(identical, 1.0).otherwise(
        F.least(intersection_size / union_size, F.lit(1.0))
    )
    return (
        join_side(join_side(pairs, "a"), "b")
        .withColumns({"similarity_estimate": jaccard, "tiles": F.col("tiles_b")})
        .filter(F.col("similarity_estimate") >= _MIN_REPORTED_SIMILARITY)
        .select(
            "content_a", "content_b", "ids_a", "ids_b", "similarity_estimate", "tiles"
        )
    )


def _expand_to_file_pairs(matches: DataFrame, paths: DataFrame) -> DataFrame:
    """Expand matching fingerprint pairs into file pairs, with the smaller path first."""
    left = matches.join(
        paths.selectExpr("source_path path_a", "content content_a"), "content_a"
    )
    right = paths.selectExpr("source_path path_b", "content content_b", "tiles")
    file_structs = [
        F.expr(f"struct(path_{side} AS path, ids_{side} AS ids)") for side in "ab"
    ]
    return (
        _salted_join(left, right, "content_b", spread_by="path_b")
        .filter("content_a != content_b OR path_a < path_b")
        .withColumns({"a": F.least(*file_structs), "b": F.greatest(*file_structs)})
        .select("a.path", "b.path", "a.ids", "b.ids", "similarity_estimate")
        .toDF("path_a", "path_b", "ids_a", "ids_b", "similarity_estimate")
    )


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join on a skewed key, salting right rows and replicating left rows across its ``tiles``."""
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = left.withColumn("tile", all_salts).drop("tiles")
    right = right.withColumn("tile", F.pmod(F.xxhash64(spread_by), "tiles")).drop(
        "tiles"
    )
    # Repartition explicitly: Spark sizes tasks by input, and this join's output is far larger.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(num_partitions, key, "tile") for side in (left, right)
    )
    return left.join(right, [key, "tile"])


def approx_similar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate raw order files, regardless of file name."""
    return similar_files(tables.raw_orders(spark, data_dir))
