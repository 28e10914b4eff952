"""A distributed table of next-word counts for each context in the trunk.

Each (context, word) pair is encoded as one key. Keys are hash-partitioned into buckets, so frequent
contexts and frequent words do not cause skew. Each table row stores a whole bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.blocks import BLOCK, block_id_column
from tallyhouse.llm.contexts import Contexts
from tallyhouse.llm.packing import (
    group_by_bucket,
    from_planes,
    from_records,
    iter_row_tables,
    hash_to_buckets,
    to_planes,
    to_records,
)

PAIR_FIELDS = {"pairs": pa.binary(), "counts": pa.binary()}
MESSAGES_SCHEMA = pa.schema(
    {BLOCK: pa.int64(), "bucket": pa.int64(), "records": pa.binary()}
)
_PARTIAL_COUNTS_SCHEMA = pa.schema({"bucket": pa.int64(), "records": pa.binary()})
_COUNT_TABLE_SCHEMA = pa.schema({"bucket": pa.int64()} | PAIR_FIELDS)


class FollowerCounts(NamedTuple):
    """Distinct (context, word) keys and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def counted(cls, keys: Iterable[np.ndarray]) -> Self:
        """Count the keys across all arrays, returning them in ascending order."""
        return cls(
            *np.unique(
                np.concatenate([np.empty(0, np.int64), *keys]), return_counts=True
            )
        )

    @classmethod
    def unpacked(cls, row: pa.Table) -> Self:
        """Deserialize the ``PAIR_FIELDS`` columns of a table with at most one row."""
        return cls(np.cumsum(from_planes(row["pairs"])), from_planes(row["counts"]))

    def packed(self) -> list[pa.Array]:
        """Serialize to the ``PAIR_FIELDS`` columns of one row. Keys must be in ascending order."""
        return [to_planes(np.diff(self.keys, prepend=0)), to_planes(self.counts)]

    def count_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is missing."""
        return np.append(self.counts, 0)[pd.Index(self.keys).get_indexer(keys)]


def aggregate_pair_counts(
    trunk: Contexts, blocks: DataFrame, count_fn: Callable[[pa.Table], FollowerCounts]
) -> DataFrame:
    """Build the count table by summing the results of ``count_fn`` over the rows of ``blocks``."""

    def merge_counts(bucket: pa.Table) -> pa.Table:
        (keys, counts), _ = from_records(bucket["records"], _bit_widths(trunk))
        codes, unique_keys = pd.factorize(keys, sort=True)
        pairs = FollowerCounts(unique_keys, np.bincount(codes, counts).astype(np.int64))
        return pa.table(
            [bucket["bucket"][:1], *pairs.packed()], schema=_COUNT_TABLE_SCHEMA
        )

    partials = _partial_counts(trunk, blocks, count_fn, lambda keys: keys)
    return partials.groupBy("bucket").applyInArrow(
        merge_counts, from_arrow_schema(_COUNT_TABLE_SCHEMA)
    )


def context_totals(trunk: Contexts, table: DataFrame) -> np.ndarray:
    """Return the total next-word count for each context."""

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in map(FollowerCounts.unpacked, iter_row_tables(batches)):
            yield _partial_sums(trunk.split(keys)[0], [counts])

    partials = table.mapInArrow(sum_counts, _sums_schema(1))
    return _collect_sums(partials, len(trunk.parents)).astype(np.int64).ravel()


def context_sums(
    trunk: Contexts,
    table: DataFrame,
    metrics_fn: Callable[[FollowerCounts], Iterable[np.ndarray]],
    num_metrics: int,
) -> np.ndarray:
    """Sum the per-pair values from ``metrics_fn`` into a matrix of shape (contexts, metrics).

    ``metrics_fn`` receives all pairs for a word in one call. A word has at most one per context.
    """

    def sum_metrics(bucket: pa.Table) -> pa.Table:
        pairs = FollowerCounts(*from_records(bucket["records"], _bit_widths(trunk))[0])
        return pa.table(_partial_sums(trunk.split(pairs.keys)[0], metrics_fn(pairs)))

    by_word = _partial_counts(
        trunk, table, FollowerCounts.unpacked, lambda keys: trunk.split(keys)[1]
    )
    partials = by_word.groupBy("bucket").applyInArrow(
        sum_metrics, _sums_schema(num_metrics)
    )
    return _collect_sums(partials, len(trunk.parents))


def look_up(
    trunk: Contexts,
    table: DataFrame,
    blocks: DataFrame,
    keys_fn: Callable[[pa.Table], np.ndarray],
) -> DataFrame:
    """Look up the keys each block requests. Responses hold only counts; decode with ``answered``."""
    key_bits, count_bits = _bit_widths(trunk)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_tables(batches):
            keys = keys_fn(block)
            order, buckets, offsets = _partition_keys(trunk, keys)
            records = to_records([keys[order]], [key_bits], offsets)
            yield pa.record_batch(
                [block_id_column(block, len(buckets)), buckets, records],
                schema=MESSAGES_SCHEMA,
            )

    def build_responses(bucket: pa.Table, requests: pa.Table) -> pa.Table:
        (keys,), offsets = from_records(requests["records"], [key_bits])
        records = to_records(
            [FollowerCounts.unpacked(bucket).count_of(keys)], [count_bits], offsets
        )
        return pa.table(
            [requests[BLOCK], requests["bucket"], records], schema=MESSAGES_SCHEMA
        )

    requests_df = blocks.mapInArrow(build_requests, from_arrow_schema(MESSAGES_SCHEMA))
    cogrouped = table.groupBy("bucket").cogroup(requests_df.groupBy("bucket"))
    return cogrouped.applyInArrow(build_responses, requests_df.schema)


def answered(trunk: Contexts, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Decode a block's lookup responses into counts aligned with the requested ``keys``."""
    (decoded,), _ = from_records(
        responses.sort_by("bucket")["records"], _bit_widths(trunk)[1:]
    )
    counts = np.empty(len(keys), np.int64)
    counts[_partition_keys(trunk, keys)[0]] = decoded
    return counts


def _bit_widths(trunk: Contexts) -> tuple[int, int]:
    """Return the bit widths of a key and a count."""
    vocabulary = trunk.vocabulary
    return (
        len(trunk.parents).bit_length() + vocabulary.bits,
        int(vocabulary.counts[0]).bit_length(),
    )


def _partition_keys(
    trunk: Contexts, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return group_by_bucket(hash_to_buckets(keys, trunk.vocabulary.buckets))


def _partial_counts(
    trunk: Contexts,
    df: DataFrame,
    count_fn: Callable[[pa.Table], FollowerCounts],
    partition_key_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    def partition_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in map(count_fn, iter_row_tables(batches)):
            order, buckets, offsets = _partition_keys(trunk, partition_key_fn(keys))
            records = to_records(
                [keys[order], counts[order]], _bit_widths(trunk), offsets
            )
            yield pa.record_batch([buckets, records], schema=_PARTIAL_COUNTS_SCHEMA)

    return df.mapInArrow(partition_counts, from_arrow_schema(_PARTIAL_COUNTS_SCHEMA))


def _sums_schema(num_metrics: int) -> str:
    return ", ".join(["context long", *(f"sum_{i} double" for i in range(num_metrics))])


def _partial_sums(
    contexts: np.ndarray, metrics: Iterable[np.ndarray]
) -> pa.RecordBatch:
    present = np.flatnonzero(np.bincount(contexts))
    sums = {
        f"sum_{i}": np.bincount(contexts, metric)[present]
        for i, metric in enumerate(metrics)
    }
    return pa.record_batch({"context": present, **sums})


def _collect_sums(partials: DataFrame, num_contexts: int) -> np.ndarray:
    sum_cols = partials.columns[1:]
    sums = np.zeros((num_contexts, len(sum_cols)))
    for context, *values in (
        partials.groupBy("context").agg(*map(F.sum, sum_cols)).collect()
    ):
        sums[context] = values
    return sums
