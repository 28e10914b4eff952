"""Split off the rows that a join or aggregation may affect, so that only those are shuffled.

The split uses a Bloom filter of bounded size. It has no false negatives, but its false positive
rate grows as it fills up, so an exact join or aggregation must follow.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import stage

# Bloom filter size in 64-bit words. Bounds the broadcast size regardless of the number of keys.
SIEVE_WORDS = 1 << 20
_BITS_PER_KEY = 4


class BloomSplit(NamedTuple):
    """Rows split into possible matches (``held``) and definite non-matches (``passed``).

    Every row is in exactly one part. Rows with the same key, including null, are in the same part.
    """

    held: DataFrame
    passed: DataFrame


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> BloomSplit:
    """Split off the rows whose key may occur in ``keys``. Each part rescans the input."""
    key_hash = F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType))
    return _split_by_bloom_filter(rows, keys.select(key_hash.alias("hash")), key)


def split_duplicate_candidates(rows: DataFrame, key: str) -> BloomSplit:
    """Split off the rows that may have a duplicate key. The input is scanned three times."""
    hash_counts = rows.groupBy(F.xxhash64(key).alias("hash")).count()
    return _split_by_bloom_filter(rows, hash_counts.filter("count > 1"), key)


def union_split_parts(
    candidates: DataFrame, passthrough: DataFrame, date_column: str = "business_date"
) -> DataFrame:
    """Rebalance the shuffled ``candidates`` by date and union ``passthrough`` on their columns."""
    return candidates.hint("rebalance", date_column).union(
        passthrough.select(*candidates.columns)
    )


def _split_by_bloom_filter(rows: DataFrame, hashes: DataFrame, key: str) -> BloomSplit:
    word_index, mask = _bloom_word_and_mask(F.col("hash"))
    bloom_filter = hashes.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    word_index, mask = _bloom_word_and_mask(F.xxhash64(key))
    joined = rows.join(
        F.broadcast(stage(bloom_filter)), word_index == F.col("sieve_word"), "left"
    )
    is_candidate = F.col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
    return BloomSplit(
        *(
            joined.filter(predicate).drop(*bloom_filter.columns)
            for predicate in (is_candidate, ~is_candidate)
        )
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a hash's word index in the Bloom filter and its bit mask within that word."""
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % SIEVE_WORDS
    return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
