"""Ordered window operations on groups that may be too large for one task.

A plain window sorts a whole group in one task. These operators split each group into buckets, sort
each bucket independently, and run the group-level window over just one summary row per bucket.
``bucket`` must be non-decreasing in ``order``, such as a timestamp truncated to the hour. The
bucket and keys must be non-null. The input is read twice, so stage it if it is costly to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import checkpoint_result


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_previous_value(
    rows: DataFrame,
    name: str,
    value_column: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value_column`` in the group's preceding rows."""
    rows = rows.withColumn("bucket", bucket)
    bucket_keys = [*keys, "bucket"]
    last_value = F.max(
        F.when(F.col(value_column).isNotNull(), F.struct(*order, value_column))
    )[value_column]
    bucket_summaries = rows.groupBy(*bucket_keys).agg(last_value.alias("latest"))
    previous_bucket_value = F.last("latest", ignorenulls=True).over(
        preceding_rows_window(keys, ["bucket"])
    )
    previous_in_bucket = F.last(value_column, ignorenulls=True).over(
        preceding_rows_window(bucket_keys, order)
    )
    return (
        rows.withColumn(name, previous_in_bucket)
        .join(
            bucket_summaries.select(
                *bucket_keys, previous_bucket_value.alias("carried")
            ),
            bucket_keys,
        )
        .withColumn(name, F.coalesce(name, "carried"))
        .drop("bucket", "carried")
    )


def with_row_number(
    rows: DataFrame,
    name: str,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group.

    If ``bucket`` is omitted, the rows are range-partitioned into buckets of roughly equal size,
    which costs an extra shuffle.
    """
    if bucket is None:
        partitioned = rows.repartitionByRange(*keys, *order)
        rows = checkpoint_result(
            partitioned.withColumn("bucket", F.spark_partition_id())
        )
    else:
        rows = rows.withColumn("bucket", bucket)
    bucket_keys = [*keys, "bucket"]
    bucket_offset = F.coalesce(
        F.sum("count").over(preceding_rows_window(keys, ["bucket"])), F.lit(0)
    )
    offsets = (
        rows.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, bucket_offset.alias("rows_before"))
    )
    return (
        rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order))
        )
        .join(offsets, bucket_keys)
        .withColumn(name, F.col(name) + F.col("rows_before"))
        .drop("bucket", "rows_before")
    )


def top_per_group(
    rows: DataFrame, limit: int, *, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``position``.

    No bucketing is needed: Spark pushes a row number limit below the shuffle, so each task
    shuffles at most ``limit`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)
