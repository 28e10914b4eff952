"""Diagnose the causes of duplicate orders and find files that share order ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.orders import typed_values
from tallyhouse.functions.paths import first_in_load_order, load_order_key, extract_shop
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookups import KEY_ROWS, join_lookup, key_rows
from tallyhouse.operators.sieves import split_duplicate_candidates
from tallyhouse.operators.stacking import full_outer_join_all, union_by_name
from tallyhouse.schemas import BUSINESS_COLUMNS, NUMBER_COLUMNS, ROW_ID_COLUMNS
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import checkpoint_result, stage


def repeated_orders(raw: DataFrame) -> DataFrame:
    """Return one row per duplicated order id, distinguishing exact duplicates from amendments.

    ``versions`` counts distinct raw records; ``amounts_differ`` compares parsed numbers, so "2"
    and "2.0" are equal. The expensive distinct counts run only on duplicate candidates.
    They are computed separately because a single aggregation would sort every row four times.
    """
    candidates = split_duplicate_candidates(
        raw.filter(F.col("order_id").isNotNull()), "order_id"
    ).held
    candidates = stage(
        candidates.select(*BUSINESS_COLUMNS, "business_date", *ROW_ID_COLUMNS)
    )
    sort_key = load_order_key("source_path")
    typed = typed_values()
    amounts = F.struct(*[typed[name].alias(name) for name in NUMBER_COLUMNS])
    by_id = candidates.groupBy("order_id")
    versions = (
        candidates.select(*BUSINESS_COLUMNS).distinct().withColumn("amounts", amounts)
    )
    order_stats = full_outer_join_all(
        by_id.agg(
            F.count("*").alias("copies"), F.count_distinct("source_path").alias("files")
        ),
        by_id.agg(F.count_distinct("business_date").alias("business_dates")),
        versions.groupBy("order_id").agg(
            F.count("*").alias("versions"),
            (F.min("amounts") != F.max("amounts")).alias("amounts_differ"),
        ),
        by_id.agg(
            F.min(sort_key)["source_path"].alias("first_path"),
            F.max(sort_key)["source_path"].alias("last_path"),
        ),
        on=["order_id"],
    )
    return order_stats.filter(F.col("copies") > 1)


def duplicate_causes(raw: DataFrame) -> DataFrame:
    """Count duplicate rows per shop, classified by where the order id first appeared.

    Each ``cause`` needs a different fix: ``within_file`` (a faulty export), ``resent_date``
    (a second file for the date), ``other_date`` (overlapping exports) or ``other_shop``
    (id collisions).
    """
    cause = (
        F.when(F.col("source_path") == F.col("origin.source_path"), "within_file")
        .when(
            extract_shop("source_path") != extract_shop("origin.source_path"),
            "other_shop",
        )
        .when(F.col("business_date") == F.col("origin.business_date"), "resent_date")
        .otherwise("other_date")
    )
    return (
        _find_duplicate_rows(raw, "business_date")
        .groupBy(extract_shop("source_path").alias("shop"), cause.alias("cause"))
        .agg(
            F.count("*").alias("duplicate_rows"),
            F.count_distinct("source_path").alias("files"),
        )
    )


def _find_duplicate_rows(raw: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate rows, with the first occurrence's row id and ``columns`` in ``origin``."""
    rows = raw.filter(F.col("order_id").isNotNull())
    origin = (
        first_in_load_order("source_path", *columns)
        .dropFields("path_key")
        .alias("origin")
    )
    origins = rows.groupBy("order_id").agg(key_rows(), origin)
    is_duplicate = " OR ".join(f"{name} != origin.{name}" for name in ROW_ID_COLUMNS)
    return join_lookup(rows, origins, ["order_id"], where=F.col(KEY_ROWS) > 1).filter(
        is_duplicate
    )


def redelivered_files(raw: DataFrame) -> DataFrame:
    """Find files where more than half of the order ids first appeared in a single other file."""
    files = checkpoint_result(
        raw.groupBy("source_path").agg(
            F.count("order_id").alias("id_rows"),
            F.min("business_date").alias("file_date"),
        )
    )
    # Distinct ids per file = non-duplicate rows + ids first seen in another file.
    # This limits the distinct count to the duplicate rows.
    shared_id = F.when(
        F.col("source_path") != F.col("origin.source_path"), F.col("order_id")
    )
    main_origins = (
        _find_duplicate_rows(raw)
        .groupBy("source_path", F.col("origin.source_path").alias("origin_path"))
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(shared_id).alias("shared_ids"),
        )
        .groupBy("source_path")
        .agg(
            F.max(F.struct("shared_ids", "origin_path")).alias("main"),
            F.sum("shared_ids").alias("all_shared_ids"),
            F.sum("copies").alias("copies"),
        )
        .select("source_path", "main.*", "all_shared_ids", "copies")
    )
    redeliveries = stage(
        main_origins.join(files, "source_path")
        .withColumn("file_ids", F.expr("id_rows - copies + all_shared_ids"))
        .filter(F.col("shared_ids") * 2 > F.col("file_ids"))
    )
    origin_dates = files.selectExpr(
        "source_path AS origin_path", "file_date AS origin_date"
    )
    origins = (
        redeliveries.groupBy("origin_path")
        .agg(key_rows())
        .join(origin_dates, "origin_path")
    )
    return join_lookup(redeliveries, origins, ["origin_path"]).select(
        "source_path",
        "origin_path",
        "file_ids",
        "shared_ids",
        (F.col("shared_ids") / F.col("file_ids")).alias("shared_share"),
        (F.col("all_shared_ids") == F.col("file_ids")).alias("all_duplicates"),
        (F.col("file_date") != F.col("origin_date")).alias("wrong_date"),
    )


def file_groups(raw: DataFrame) -> DataFrame:
    """Group files into connected components linked by shared order ids.

    Reloading one file can change which copy of an order is kept, so a group is reloaded together.
    """
    # Link each file only to the id's first file, so an id in n files yields n - 1 edges, not n^2.
    edges = _find_duplicate_rows(raw).selectExpr(
        "source_path", "origin.source_path AS origin_path"
    )
    components = connected_components(edges)
    files = stage(
        union_by_name(
            raw.groupBy("source_path").count(),
            components.toDF("source_path", "group_path"),
        )
        .groupBy("source_path")
        .agg(
            F.coalesce(F.min("group_path"), "source_path").alias("group_path"),
            F.sum("count").alias("file_rows"),
        )
    )
    group_sizes = files.groupBy("group_path").agg(
        key_rows(),
        F.count("*").alias("group_files"),
        F.sum("file_rows").alias("group_rows"),
    )
    return join_lookup(files, group_sizes, ["group_path"]).drop("file_rows")


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ids that appear more than once in the raw orders."""
    return repeated_orders(tables.raw_orders(spark, data_dir))


def duplicate_causes_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the raw orders by shop and cause."""
    return duplicate_causes(tables.raw_orders(spark, data_dir))


def redelivered_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each redelivered raw order file with the file it mostly duplicates."""
    return redelivered_files(tables.raw_orders(spark, data_dir))


def linked_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw order file to the group of files it must be reloaded with."""
    return file_groups(tables.raw_orders(spark, data_dir))
