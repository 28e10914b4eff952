"""Screen order ids against a Bloom filter of loaded ids to reduce the number of exact lookups.

The filter is stored as a table, so it never has to be collected or broadcast. It is a split block
Bloom filter, as in the Parquet format: each id hashes to one row and sets one bit in each of that
row's eight words. It uses under two bytes per id, has no false negatives, and has a false positive
rate of about 0.3 percent.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.sources import tables
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.storage.tables import Table

_IDS_PER_BLOCK = 40
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


class OrderIdBloomFilter:
    """A persisted Bloom filter of order ids."""

    def __init__(self, spark: SparkSession, location: str):
        fields = [
            StructField(name, LongType())
            for name in ("blocks", "block", *_WORD_COLUMNS)
        ]
        self.table = Table(spark, location, StructType(fields))

    def rebuild(self, orders: DataFrame) -> None:
        """Rebuild the filter from the given orders, sized by their row count."""
        num_blocks = max(1, math.ceil(orders.count() / _IDS_PER_BLOCK))
        words = [
            F.bit_or(_bit_mask(index)).alias(word)
            for index, word in enumerate(_WORD_COLUMNS)
        ]
        blocks = _with_bloom_hashes(orders, num_blocks).groupBy("block").agg(*words)
        self.table.replace(blocks.withColumn("blocks", F.lit(num_blocks).cast("long")))

    def screen(self, raw: DataFrame) -> DataFrame:
        """Return each distinct raw order id with its ``copies`` count and ``maybe_loaded`` flag."""
        blocks = self.table.read()
        first_row = blocks.select("blocks").first()
        id_counts = (
            raw.filter(F.col("order_id").isNotNull()).groupBy("order_id").count()
        )
        bit_checks = [
            F.col(word).bitwiseAND(_bit_mask(index)) != 0
            for index, word in enumerate(_WORD_COLUMNS)
        ]
        return (
            _with_bloom_hashes(id_counts, first_row.blocks if first_row else 1)
            .join(blocks, "block", "left")
            .select(
                "order_id",
                F.col("count").alias("copies"),
                F.coalesce(F.least(*bit_checks), F.lit(False)).alias("maybe_loaded"),
            )
        )


def _with_bloom_hashes(ids: DataFrame, num_blocks: int) -> DataFrame:
    """Add each id's block index and an independent hash that determines its bit positions."""
    block = F.pmod(F.xxhash64("order_id"), F.lit(num_blocks))
    return ids.withColumns(
        {"block": block, "bits": F.xxhash64(F.lit("bits"), "order_id")}
    )


def _bit_mask(word_index: int) -> Column:
    return F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63))")


def approx_loaded_order_screen(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Persist a Bloom filter of stored order ids and screen raw orders using only the filter."""
    bloom_filter = OrderIdBloomFilter(
        spark, location or new_scratch_path(spark, "booked-ids")
    )
    bloom_filter.rebuild(tables.stored_orders(spark, data_dir))
    return bloom_filter.screen(tables.raw_orders(spark, data_dir))
