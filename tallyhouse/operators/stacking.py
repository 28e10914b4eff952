"""Combine several DataFrames into one."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(*dfs: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Full outer join all DataFrames in a single aggregation, returning one row per key.

    Each input must have at most one row per key. With no join keys, this combines single-row
    DataFrames into one row.
    """
    unioned = union_by_name(*dfs)
    return unioned.groupBy(*on).agg(
        *[F.max(c).alias(c) for c in unioned.columns if c not in on]
    )


def zero_if_absent(rows: DataFrame) -> DataFrame:
    """Replace nulls in numeric columns with 0. Unlike ``fillna``, this preserves NaN."""
    numeric_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    return rows.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in numeric_columns}
    )
