"""Lookup joins that salt skewed keys to spread them across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import stage

KEY_ROWS = "key_rows"
# Target number of rows per salt, and maximum number of salts per key.
ROWS_PER_SALT = 256
MAX_SALTS = 8192
# Salt only this many of the most frequent keys, to bound the broadcast size. Any other key holds
# under 1/10,000 of all rows.
BROADCAST_KEYS = 10_000


def key_rows() -> Column:
    """Return the ``key_rows`` count aggregate that ``join_lookup`` requires in a lookup table."""
    return F.count("*").alias(KEY_ROWS)


def filter_by_load_keys(history: DataFrame, load: DataFrame, key: str) -> DataFrame:
    """Filter a large history table to the rows whose key occurs in ``load``.

    An outer or anti join could not broadcast the load and would shuffle the entire history.
    The load's keys are staged first, so Spark knows their size and broadcasts them if they are
    small enough.
    """
    return history.join(stage(load.select(key).distinct()), key, "left_semi")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    is_staged: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` with a null-safe join, salting skewed keys.

    ``lookup`` has one or a few rows per key, with the key's row count in ``rows`` as ``key_rows``.
    Rows with a skewed key are salted by their input partition id, which is stable across task
    retries, and the lookup row is replicated for each salt. Only the hashes and salt counts of the
    skewed keys are broadcast.

    ``how`` is ``inner`` or ``left``. Filter the lookup with ``where`` rather than beforehand, so
    that unmatched skewed keys are salted too. The lookup is read more than once, so it is staged
    here unless ``is_staged`` is set.
    """
    is_skewed = F.col(KEY_ROWS) > ROWS_PER_SALT
    lookup_filter = F.lit(True) if where is None else where
    lookup = lookup.withColumn("is_wanted", lookup_filter).filter(
        F.col("is_wanted") | is_skewed
    )
    lookup = lookup if is_staged else stage(lookup)

    key_hash = F.xxhash64(
        *[F.col(key).cast(lookup.schema[key].dataType) for key in keys]
    )
    num_salts = F.least(F.ceil(F.max(KEY_ROWS) / ROWS_PER_SALT), F.lit(MAX_SALTS))
    skewed_keys = lookup.filter(is_skewed).select(key_hash.alias("large_key"), KEY_ROWS)
    top_keys = skewed_keys.orderBy(F.desc(KEY_ROWS), "large_key").limit(BROADCAST_KEYS)
    salt_counts = F.broadcast(
        top_keys.groupBy("large_key").agg(num_salts.alias("salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(salt_counts, key_hash == F.col("large_key"), "left")
        return df.withColumn("salt", salt).drop("large_key", "salts")

    row_salt = F.coalesce(F.spark_partition_id() % F.col("salts"), F.lit(0))
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(F.col("salts") - 1, F.lit(0)))
    )
    key_aliases = {key: f"lookup_{key}" for key in [*keys, "salt"]}
    salted_lookup = with_salt(
        lookup.filter("is_wanted"), exploded_salts
    ).withColumnsRenamed(key_aliases)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = with_salt(rows, row_salt).join(salted_lookup, join_condition, how)
    return joined.drop(KEY_ROWS, "is_wanted", "salt", *key_aliases.values())
