"""Store a corpus as one stream of token ids, in patched frame-of-reference blocks.

A store has two Parquet tables. ``segments`` holds the stream, range-partitioned by doc_id. Each
partition is written by one task as segments of whole documents; see ``frames`` for a segment's
binary format. ``parts`` records each partition's start offset in the stream. It is written last, so
a store without it is incomplete and cannot be read.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tallyhouse.llm import byte_level, frames
from tallyhouse.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    slices_by_weight,
    to_binary,
)
from tallyhouse.llm.byte_level import Encoded, TokenizerFile, encode_by_piece
from tallyhouse.llm.corpus import (
    read_table,
    split_batches,
    estimate_text_bytes,
    valid_text,
)
from tallyhouse.llm.texts import TextBatch
from tallyhouse.operators.sequences import preceding_rows_window
from tallyhouse.storage.filesystem import FileSystem, literal_path
from tallyhouse.storage.scratch import new_scratch_path, releasing_shuffles

# Caps the size of the parts table, which readers broadcast. Beyond this, partitions grow instead.
MAX_PARTS = 1_000_000
_SEGMENT_IDS = 1 << 16
_CACHED_PIECES = 500_000
_SEGMENTS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "blocks": pa.binary(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Segments are large and already compressed. Small row groups keep readers' batches small.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "8",
}


def write_token_store(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    percentile: float = 90,
    part_bytes: int = 48 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new directory in doc_id order.

    A null or empty text produces only ``end_id``. Rows with a null doc_id come last. Rows that
    share an id are all written, ordered by a hash of the text. Each partition holds about
    ``part_bytes`` of text.
    """
    spark = documents.sparkSession
    tokenizer_json, _, _, added_ids = TokenizerFile.read(tokenizer_path)

    def encode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_pieces = _make_library_encoder(tokenizer_json, added_ids)
        tokens_written = 0
        for batch in split_batches(batches, byte_level.BATCH_BYTES):
            ids, offsets = encode_by_piece(
                TextBatch.of(batch["text"]), added_ids, encode_pieces
            )
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            lengths = np.diff(offsets)
            for row_slice in slices_by_weight(lengths, _SEGMENT_IDS):
                segment_tokens = ids[offsets[row_slice.start] : offsets[row_slice.stop]]
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                blocks = frames.pack(segment_tokens, percentile)
                row = (
                    batch["part"][0],
                    tokens_written,
                    len(segment_tokens),
                    doc_ids,
                    lengths[row_slice],
                    blocks,
                )
                yield pa.record_batch(
                    [[value] for value in row], schema=_SEGMENTS_SCHEMA
                )
                tokens_written += len(segment_tokens)

    rows = documents.select(F.col("doc_id").cast("long"), valid_text())
    num_partitions = max(
        math.ceil(estimate_text_bytes(rows) / part_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned = rows.repartitionByRange(
        min(num_partitions, MAX_PARTS), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with_part_id = partitioned.withColumn("part", F.spark_partition_id())
    with releasing_shuffles(spark):
        writer = with_part_id.mapInArrow(
            encode_segments, from_arrow_schema(_SEGMENTS_SCHEMA)
        ).write
        writer.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")

    part_sizes = (
        _read_segments(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    part_start = F.coalesce(
        F.sum("tokens").over(preceding_rows_window([], ["part"])), F.lit(0)
    )
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return each stored document's doc_id, ``start`` in the stream, ``n_tokens`` and ``ids``.

    The ids include the end id and are encoded as little-endian unsigned 32-bit integers, the layout
    that data loaders memory-map.
    """

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            offsets = lengths_to_offsets(segment["doc_tokens"])
            ids = to_binary(
                frames.unpack(segment["blocks"]).astype("<u4", copy=False), offsets
            )
            columns = [
                segment["doc_ids"],
                segment["start"] + offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, schema=_DOCUMENTS_SCHEMA)

    return _read_segments_with_global_offsets(spark, path).mapInArrow(
        decode_documents, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as a row of ``start`` and ``token_ids`` per segment."""

    def slice_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            slice_start = max(start, segment["start"])
            ids = frames.unpack(
                segment["blocks"],
                slice_start - segment["start"],
                stop - segment["start"],
            )
            yield pa.record_batch(
                {"start": [slice_start], "token_ids": [ids.astype(np.int64)]}
            )

    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    segments = (
        _read_segments_with_global_offsets(spark, path)
        .where(overlaps)
        .select("start", "blocks")
    )
    return segments.mapInArrow(slice_segments, "start long, token_ids array<long>")


def _make_library_encoder(
    tokenizer_json: str, added_ids: dict[bytes, int]
) -> Callable[[TextBatch], Encoded]:
    """Build an encoder that uses the tokenizers library and caches each piece's ids per task."""
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    added_encodings = {
        token: np.uint32(token_id).tobytes() for token, token_id in added_ids.items()
    }
    cache = dict(added_encodings)

    def encode_pieces(distinct_pieces: TextBatch) -> Encoded:
        if len(cache) > _CACHED_PIECES:
            cache.clear()
            cache.update(added_encodings)
        pieces = to_binary(*distinct_pieces).to_numpy(zero_copy_only=False)
        encoded = np.array(list(map(cache.get, pieces)), object)
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        ids, offsets = [], [0]
        for piece in pieces[cache_misses]:
            ids += [
                token.id for token in tokenize(byte_level.bytes_to_token_string(piece))
            ]
            offsets.append(len(ids))
        new_encodings = to_binary(np.array(ids, np.uint32), np.array(offsets))
        encoded[cache_misses] = new_encodings.to_numpy(zero_copy_only=False)
        cache.update(zip(pieces[cache_misses], encoded[cache_misses]))
        return from_binary(pa.array(encoded, pa.binary()), np.uint32)

    return encode_pieces


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENTS_SCHEMA)).parquet(
        literal_path(f"{path}/segments")
    )


def _read_segments_with_global_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments, with ``start`` relative to the beginning of the whole stream."""
    parts = spark.read.parquet(literal_path(f"{path}/parts"))
    segments = _read_segments(spark, path).join(F.broadcast(parts), "part")
    return segments.withColumn("start", F.col("part_start") + F.col("start"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a temporary token store and read back a summary of each."""
    path = new_scratch_path(spark, "tokens")
    write_token_store(read_table(spark, data_dir, "documents"), path, end_id=2)
    FileSystem(spark, path).remove_at_exit(path)
    return (
        read_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
