"""Compact integer encodings for shuffle payloads and staged arrays."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import from_binary, run_offsets, to_binary

# Staged tables mostly hold arrays of small integers, which Parquet's default codec compresses poorly.
CODEC = "zstd"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_records(
    columns: Sequence[np.ndarray], bit_widths: Sequence[int], offsets: np.ndarray
) -> pa.Array:
    """Bit-pack columns of at most 57 bits each into records, split into rows at ``offsets``."""
    num_records = len(columns[0])
    record_size = _record_bytes(bit_widths)
    bit_offset = 0
    lanes = [np.zeros(num_records, "<u8") for _ in range(sum(bit_widths) // 64 + 1)]
    for values, width in zip(columns, bit_widths, strict=True):
        values = values.astype(np.uint64)
        if int(values.max(initial=0)) >> width:
            raise OverflowError(f"{values.max()} does not fit {width} bits.")
        lane, shift = divmod(bit_offset, 64)
        if shift + width > 64:
            lanes[lane + 1] |= values >> (64 - shift)
        values <<= shift
        lanes[lane] |= values
        bit_offset += width
    records = np.ndarray(
        num_records,
        f"V{record_size}",
        np.column_stack(lanes),
        strides=(8 * len(lanes),),
    )
    return to_binary(records.copy().view(np.uint8), offsets * record_size)


def from_records(
    column: pa.ChunkedArray, bit_widths: Sequence[int]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Unpack the output of ``to_records`` into the original columns and offsets."""
    data, offsets = from_binary(column, np.uint8)
    record_size = _record_bytes(bit_widths)
    bit_offset = 0
    columns = []
    padded = np.concatenate([data, np.zeros(record_size + 8, np.uint8)])
    for width in bit_widths:
        values = (
            np.ndarray(
                len(data) // record_size, "<i8", padded, bit_offset // 8, (record_size,)
            )
            >> bit_offset % 8
        )
        values &= (1 << width) - 1
        columns.append(values)
        bit_offset += width
    return columns, offsets // record_size


def to_single_row(values: np.ndarray) -> pa.Array:
    """Serialize an array as a single-row binary column."""
    return to_binary(values, np.array([0, len(values)]))


def to_planes(values: np.ndarray) -> pa.Array:
    """Encode values as one row of byte planes, least significant first, to improve compression."""
    width = _record_bytes([int(values.max(initial=0)).bit_length()])
    raw_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8)
    return to_single_row(
        np.concatenate([np.uint8([width]), *(raw_bytes[n::8] for n in range(width))])
    )


def from_planes(column: pa.ChunkedArray, dtype=np.int64) -> np.ndarray:
    """Decode the output of ``to_planes``. The column must have at most one row."""
    data, _ = from_binary(column, np.uint8)
    planes = data[1:].reshape(data[0] if len(data) else 1, -1)
    values = planes[-1].astype(dtype)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def iter_row_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each row as a single-row Arrow table."""
    return (
        pa.table(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def hash_to_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash each 64-bit key to a bucket ID."""
    hashes = keys.view(np.uint64) * _MULTIPLIER
    hashes >>= 32
    hashes *= np.uint64(num_buckets)
    hashes >>= 32
    return hashes.view(np.int64)


def group_by_bucket(
    bucket_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by bucket, the non-empty bucket IDs and their offsets."""
    # Downcast so that NumPy can use its linear-time radix sort for narrow integers.
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    offsets = run_offsets(downcast_ids[order])
    return order, bucket_ids[order[offsets[:-1]]], offsets


def _record_bytes(bit_widths: Sequence[int]) -> int:
    return max(-(-sum(bit_widths) // 8), 1)
