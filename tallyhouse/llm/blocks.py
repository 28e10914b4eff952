"""Batched per-word lookups against a table that is too large to broadcast.

Documents are hash-partitioned into blocks of a few megabytes. Each block deduplicates its keys and
sends one request per key bucket, and responses preserve the order of the requested keys. This
avoids shuffling a row per word and handles skew: even a hot key costs only one entry per block.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import from_binary, run_offsets, to_binary
from tallyhouse.llm.corpus import passthrough_columns, estimate_text_bytes, valid_text
from tallyhouse.llm.texts import TextBatch

BLOCK = "_block"
BLOCK_BYTES = 4 << 20
# Sentinel that replaces a null doc_id.
MAX_DOC_ID = 2**63 - 1
_MAX_COUNT = np.iinfo(np.uint32).max
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {
        BLOCK: pa.int64(),
        "bucket": pa.int64(),
        "counts": pa.binary(),
        "keys": pa.binary(),
    }
)

CorpusCounts = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """Hash-partitioned documents, stable across retries. All uses in a plan share one shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        keep: Sequence[str] = (),
        size: int = BLOCK_BYTES,
        by_id: bool = False,
    ) -> Self:
        """Partition doc_id, text and the ``keep`` columns into blocks of about ``size`` bytes.

        The partition key is (doc_id, text), so null or heavily duplicated ids do not cause skew.
        With ``by_id``, rows that share an id are co-located in the block given by
        ``block_for_doc_id``.
        """
        extra_columns = passthrough_columns(keep, ["doc_id", "text", BLOCK])
        df = documents.select(
            F.col("doc_id").cast("long"), valid_text(), *extra_columns
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(estimate_text_bytes(documents) / size), parallelism)
        block_id = (
            block_for_doc_id(num_blocks)
            if by_id
            else F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        )
        return cls(df.withColumn(BLOCK, block_id), num_blocks)

    def apply(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType
    ) -> DataFrame:
        """Apply ``func`` to each block."""
        return self.rows.groupBy(BLOCK).applyInArrow(func, schema)

    def meet(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup the blocks with ``responses`` by block id and apply ``func`` to each group."""
        return (
            self.rows.groupBy(BLOCK)
            .cogroup(responses.groupBy(BLOCK))
            .applyInArrow(func, schema)
        )


def block_for_doc_id(num_blocks: int) -> Column:
    """Return the block id for a row's doc_id when documents are partitioned with ``by_id``."""
    return F.pmod(
        F.xxhash64(F.coalesce("doc_id", F.lit(MAX_DOC_ID))), F.lit(num_blocks)
    )


def block_id_column(block: pa.Table, num_rows: int) -> pa.Array:
    """Return a column that repeats the block's id for each of its outgoing messages."""
    return pa.repeat(block[BLOCK][0], num_rows)


def with_corpus_counts(
    blocks: Blocks,
    extract_keys: Callable[[TextBatch], np.ndarray],
    func: Callable[[pa.Table, CorpusCounts], pa.Table],
    schema: pa.Schema,
    num_buckets: int,
) -> DataFrame:
    """Count 64-bit keys across the corpus, then apply ``func`` to each block with those counts.

    ``func`` receives a block and a lookup function that maps all of that block's keys, in any
    order, to their counts. Keys are truncated to 32 bits within a bucket, so collisions inflate
    about one count in ten thousand. Counts are never too low, and equal keys get equal counts.
    """

    def to_bucketed_keys(keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(num_buckets) >> 32 << 32) | keys.astype(
            np.uint32
        )

    def count_block_keys(block: pa.Table) -> pa.Table:
        unique_keys, counts = np.unique(
            to_bucketed_keys(extract_keys(TextBatch.of(block["text"]))),
            return_counts=True,
        )
        bucket_ids = (unique_keys >> 32).astype(np.int64)
        offsets = run_offsets(bucket_ids)
        payload = [
            to_binary(values.astype(np.uint32), offsets)
            for values in (counts, unique_keys)
        ]
        return pa.table(
            [
                block_id_column(block, len(offsets) - 1),
                bucket_ids[offsets[:-1]],
                *payload,
            ],
            schema=_PARTIAL_COUNTS_SCHEMA,
        )

    def aggregate_counts(bucket: pa.Table) -> pa.Table:
        keys, offsets = from_binary(bucket["keys"], np.uint32)
        key_codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(key_codes, from_binary(bucket["counts"], np.uint32)[0])
        totals = np.minimum(totals, _MAX_COUNT).astype(np.uint32)
        routing_keys = bucket.select([BLOCK, "bucket"])
        return routing_keys.append_column(
            "counts", to_binary(totals[key_codes], offsets)
        )

    def apply_with_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
        totals, _ = from_binary(responses.sort_by("bucket")["counts"], np.uint32)
        return func(
            block,
            lambda keys: totals[
                np.unique(to_bucketed_keys(keys), return_inverse=True)[1]
            ],
        )

    partial_counts = blocks.apply(
        count_block_keys, from_arrow_schema(_PARTIAL_COUNTS_SCHEMA)
    )
    responses = partial_counts.groupBy("bucket").applyInArrow(
        aggregate_counts, partial_counts.drop("keys").schema
    )
    return blocks.meet(responses, apply_with_counts, from_arrow_schema(schema))
