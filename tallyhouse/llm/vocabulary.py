"""Assign word ids in descending frequency order, and encode text blocks with those ids.

An id takes a third of the space of a fingerprint and also determines the word's count: words with
equal counts have contiguous ids, and n tokens have fewer than ``sqrt(2 * n)`` distinct counts. Only
that histogram is collected to the driver. The words stay in a table, where each block looks up its
distinct words.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary,
)
from tallyhouse.llm.blocks import BLOCK, block_id_column
from tallyhouse.llm.packing import (
    CODEC,
    group_by_bucket,
    from_planes,
    from_records,
    to_single_row,
    iter_row_tables,
    hash_to_buckets,
    to_planes,
    to_records,
)
from tallyhouse.llm.texts import TextBatch
from tallyhouse.storage.scratch import stage, staged_briefly

# Each row packs a few megabytes of text: its distinct words and each token's index into them.
PACKED_TOKENS_SCHEMA = pa.schema(
    dict.fromkeys(["words", "counts", "tokens", "offsets"], pa.binary())
)
_END = np.uint64(0xE0D)
_TABULATED_WORDS = 1 << 16
# A bucket's words sorted by ascending count, with the distinct counts and the words per count.
_WORD_COUNTS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "words": pa.binary()}
    | dict.fromkeys(["count", "size"], pa.list_(pa.int64()))
)


class Vocabulary(NamedTuple):
    """Word frequencies by id range.

    Words in the range starting at ``starts[i]`` occur ``counts[i]`` times each. The last entry is
    the out-of-vocabulary word.
    """

    counts: np.ndarray
    starts: np.ndarray
    buckets: int

    @property
    def size(self) -> int:
        """The number of distinct words, which is also the out-of-vocabulary id."""
        return int(self.starts[-1])

    @property
    def bits(self) -> int:
        """The bit width of a word id."""
        return self.size.bit_length()

    @property
    def dtype(self) -> type:
        """An integer type wide enough for any word id."""
        return np.int32 if self.bits < 32 else np.int64

    @property
    def total(self) -> int:
        """The number of tokens."""
        return int(self.counts[:-1] @ np.diff(self.starts))

    def reaching(self, min_count: float) -> int:
        """Return the number of known words that occur at least ``min_count`` times."""
        return int(self.starts[np.count_nonzero(self.counts[:-1] >= min_count)])

    def count_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the corpus frequency of each word id."""

        def search_counts(ids: np.ndarray) -> np.ndarray:
            return self.counts[np.searchsorted(self.starts, ids, "right") - 1]

        counts = search_counts(np.arange(_TABULATED_WORDS)).take(word_ids, mode="clip")
        rare_indices = np.flatnonzero(word_ids >= _TABULATED_WORDS)
        counts[rare_indices] = search_counts(word_ids[rare_indices])
        return counts

    def spell(self, word_table: DataFrame, packed: DataFrame) -> DataFrame:
        """Encode the tokens of the ``packed`` blocks as word ids from ``word_table``."""

        def look_up_ids(bucket_words: pa.Table, bucket_requests: pa.Table) -> pa.Table:
            counts, sizes, class_offsets = (
                field.to_numpy()
                for field in bucket_words["classes"]
                .combine_chunks()
                .flatten()
                .flatten()
            )
            start_ids = (
                self.starts[np.searchsorted(-self.counts, -counts)] + class_offsets
            )
            word_ids = np.append(concat_ranges(start_ids, sizes), self.size)
            words, offsets = from_binary(bucket_requests["words"], np.uint64)
            indices = pd.Index(
                from_binary(bucket_words["words"], np.uint64)[0]
            ).get_indexer(words)
            packed_ids = to_records([word_ids[indices]], [self.bits], offsets)
            return bucket_requests.select([BLOCK, "bucket"]).append_column(
                "numbers", packed_ids
            )

        def encode_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            (word_ids,), _ = from_records(
                block_responses.sort_by("bucket")["numbers"], [self.bits]
            )
            tokens = to_planes(word_ids[from_planes(block["tokens"])])
            return block.set_column(
                block.column_names.index("tokens"), "tokens", tokens
            )

        requests = _messages(packed.select(BLOCK, "words"), self.buckets)
        cogrouped = word_table.groupBy("bucket").cogroup(requests.groupBy("bucket"))
        responses = cogrouped.applyInArrow(
            look_up_ids, f"{BLOCK} long, bucket long, numbers binary"
        )
        blocks = packed.drop("words", "counts")
        cogrouped = blocks.groupBy(BLOCK).cogroup(responses.groupBy(BLOCK))
        return cogrouped.applyInArrow(encode_block, blocks.schema)

    def read(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the word ids and per-text token offsets from a row produced by ``spell``."""
        return from_planes(block["tokens"], self.dtype), from_planes(block["offsets"])


def pack_tokens(texts: TextBatch, num_buckets: int) -> list[pa.Array]:
    """Pack the texts into one ``PACKED_TOKENS_SCHEMA`` row, with the words ordered by bucket."""
    words, offsets = texts.lowercased().word_fingerprints()
    codes, distinct = pd.factorize(np.insert(words, offsets[1:], _END))
    order, _, _ = group_by_bucket(hash_to_buckets(distinct, num_buckets))
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    int_arrays = (
        np.bincount(codes)[order],
        inverse_order[codes],
        offsets + np.arange(len(offsets)),
    )
    return [to_single_row(distinct[order]), *map(to_planes, int_arrays)]


def count_words(packed: DataFrame, num_buckets: int) -> tuple[Vocabulary, DataFrame]:
    """Count the words in all ``packed`` blocks and return the vocabulary and its word table."""

    def aggregate_counts(messages: pa.Table) -> pa.Table:
        codes, words = pd.factorize(from_binary(messages["words"], np.uint64)[0])
        counts = np.bincount(
            codes, from_binary(messages["counts"], np.uint32)[0]
        ).astype(np.int64)
        order = np.argsort(counts)
        offsets = run_offsets(counts[order])
        freq_classes = [counts[order[offsets[:-1]]]], [np.diff(offsets)]
        return pa.table(
            [messages["bucket"][:1], to_single_row(words[order]), *freq_classes],
            schema=_WORD_COUNTS_SCHEMA,
        )

    partial_counts = _messages(packed.select(BLOCK, "words", "counts"), num_buckets)
    word_counts = partial_counts.groupBy("bucket").applyInArrow(
        aggregate_counts, from_arrow_schema(_WORD_COUNTS_SCHEMA)
    )
    with staged_briefly(word_counts, CODEC) as word_counts:
        freq_classes = word_counts.select(
            "bucket", F.inline(F.arrays_zip("count", "size"))
        )
        histogram = sorted(
            freq_classes.groupBy("count").sum("size").collect(), reverse=True
        )
        class_offset = F.sum("size").over(
            Window.partitionBy("count").orderBy("bucket")
        ) - F.col("size")
        sorted_classes = F.sort_array(
            F.collect_list(F.struct("count", "size", "before"))
        ).alias("classes")
        freq_classes = (
            freq_classes.withColumn("before", class_offset)
            .groupBy("bucket")
            .agg(sorted_classes)
        )
        word_table = stage(
            word_counts.select("bucket", "words").join(freq_classes, "bucket"),
            compression=CODEC,
        )
    counts, sizes = np.array(histogram, np.int64).reshape(-1, 2).T
    return (
        Vocabulary(np.append(counts, 0), lengths_to_offsets(sizes), num_buckets),
        word_table,
    )


def _messages(packed: DataFrame, num_buckets: int) -> DataFrame:
    """Split each block's words, and their counts if present, into one row per bucket."""

    def split_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_tables(batches):
            words, _ = from_binary(block["words"], np.uint64)
            bucket_ids = hash_to_buckets(words, num_buckets)
            offsets = run_offsets(bucket_ids)
            columns = {
                BLOCK: block_id_column(block, len(offsets) - 1),
                "words": to_binary(words, offsets),
            }
            if "counts" in block.column_names:
                columns["counts"] = to_binary(
                    from_planes(block["counts"]).astype(np.uint32), offsets
                )
            yield pa.record_batch(columns | {"bucket": bucket_ids[offsets[:-1]]})

    return packed.mapInArrow(split_by_bucket, f"{packed.schema.toDDL()}, bucket long")
