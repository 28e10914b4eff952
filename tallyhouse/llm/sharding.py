"""Assign documents to balanced shards using longest-processing-time scheduling (Graham, 1969).

Groups of rows that must be co-located are assigned, largest first, to the least-loaded shard.
Groups of equal size are interchangeable, so the heap only needs the number of groups of each size.
That histogram has fewer than ``sqrt(2 * bytes)`` rows, and no document or group is ever collected
to the driver.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import passthrough_columns, read_table
from tallyhouse.operators.lookups import KEY_ROWS, join_lookup, key_rows
from tallyhouse.operators.sequences import with_row_number
from tallyhouse.storage.scratch import stage

# Number of independently sorted buckets per key when assigning row numbers.
_BUCKETS = 4096
_PLAN_SCHEMA = pa.schema(
    {
        "group_size": pa.int64(),
        KEY_ROWS: pa.int64(),
        "takers": pa.list_(pa.int32()),
        "last_ranks": pa.list_(pa.int64()),
    }
)


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    together: Column | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and contiguous zero-based ``slot`` within it.

    The size is the text's UTF-8 byte length plus one, with null treated as empty. Rows with the
    same value of ``together`` (the text by default) share a shard regardless of group size, so
    shard sizes differ by at most the size of the largest group. Ties in load go to the lower shard
    index. Slots are ordered by a hash of the ``keep`` columns, giving each shard a deterministic
    pseudorandom order. Duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keep = passthrough_columns(keep, ["size", "shard", "slot"])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    group_key = text if together is None else F.to_json(F.array(together))
    rows = stage(
        documents.select(
            F.struct(
                *keep, (F.octet_length(text).cast("long") + 1).alias("size")
            ).alias("row"),
            F.unhex(F.md5(group_key)).alias("group"),
        )
    )
    groups = stage(
        rows.groupBy("group").agg(key_rows(), F.sum("row.size").alias("group_size"))
    )
    assigned = join_lookup(
        rows, _assign_groups_to_shards(groups, num_shards), ["group"]
    )
    assigned = stage(
        assigned.select("row", "shard", F.xxhash64("row", "group").alias("draw"))
    )
    numbered = with_row_number(
        assigned, "slot", keys=["shard"], order=["draw"], bucket=_top_bits("draw")
    )
    return numbered.select("row.*", "shard", (F.col("slot") - 1).alias("slot"))


def allocate_runs(
    runs: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[list[int]]:
    """Yield per-shard group counts for each (size, count) run, given in descending size order."""
    heap = [(0, shard) for shard in range(num_shards)]
    for size, count in runs:
        allocation = [0] * num_shards
        if count > num_shards:
            # Bulk-fill the least-loaded shards to the level one-by-one assignment would reach.
            cumulative_loads = accumulate(load for load, _ in sorted(heap))
            target_load = min(
                (total + size * count) // n
                for n, total in enumerate(cumulative_loads, start=1)
            )
            for load, shard in heap:
                allocation[shard] = max(target_load - load, 0) // size
            heap = sorted(
                (load + allocation[shard] * size, shard) for load, shard in heap
            )
        for _ in range(count - sum(allocation)):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            allocation[shard] += 1
        yield allocation


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents to a new Parquet directory, partitioned by shard and sorted by slot."""
    assigned = assign_shards(documents, num_shards, keep=documents.columns)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    histogram = groups.groupBy("group_size").count().toArrow()
    histogram = histogram.sort_by([("group_size", "descending")])
    sizes, counts = (column.to_pylist() for column in histogram.columns)
    target_shards, last_ranks = [], []
    for allocation in allocate_runs(zip(sizes, counts), num_shards):
        target_shards.append([shard for shard, count in enumerate(allocation) if count])
        last_ranks.append(list(accumulate(filter(None, allocation))))
    plan = pa.table([sizes, counts, target_shards, last_ranks], schema=_PLAN_SCHEMA)

    hashed = groups.withColumn("draw", F.xxhash64("group")).withColumnRenamed(
        KEY_ROWS, "members"
    )
    ranked = with_row_number(
        hashed,
        "rank",
        keys=["group_size"],
        order=["draw", "group"],
        bucket=_top_bits("draw"),
    )
    with_plan = join_lookup(
        ranked, groups.sparkSession.createDataFrame(plan), ["group_size"]
    )
    target_index = F.size(
        F.filter("last_ranks", lambda last_rank: last_rank < F.col("rank"))
    )
    return with_plan.select(
        "group",
        F.col("members").alias(KEY_ROWS),
        F.col("takers")[target_index].alias("shard"),
    )


def _top_bits(hash_col: str) -> Column:
    return F.shiftright(hash_col, 65 - _BUCKETS.bit_length())


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight shards of near-equal byte size, co-locating identical texts."""
    checksum = F.crc32(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text_crc32"
    )
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", checksum
    )
    return assign_shards(documents, 8, keep=("doc_id", "text_crc32")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
