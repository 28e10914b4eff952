"""Patched frame-of-reference (PFOR) encoding of uint32 values (Zukowski et al., ICDE 2006).

Values are encoded in blocks of 128. Each block subtracts its minimum and bit-packs the deltas at
the width needed for a given percentile. The high bits of outliers are stored in an exception list.

Segment layout (little-endian):

    header      ``_HEADER_DTYPE``
    index       one ``_INDEX_DTYPE`` entry per block, plus an end sentinel
    planes      per block, one 16-byte bit plane (one bit of all 128 values) per bit of width
    exceptions  each outlier's position in its block (1 byte), then each outlier's high bits
"""

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, row_indices

BLOCK = 128
_PLANE_DTYPE = b"PFR1"
_PLANE = np.dtype((np.void, BLOCK // 8))
_HEADER_DTYPE = np.dtype([("magic", "S4"), ("count", "<u4"), ("high_bytes", "u1")])
_INDEX_DTYPE = np.dtype(
    [("minimum", "<u4"), ("first_plane", "<u4"), ("first_exception", "<u4")]
)


def pack(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode a segment, choosing bit widths that fit at least ``percentile`` percent per block."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK)
    )
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    cutoffs = np.sort(deltas, axis=1)[
        :, max(int(np.ceil(BLOCK * percentile / 100)) - 1, 0)
    ]
    widths = np.frexp(cutoffs)[1].astype(np.uint32)

    index = np.zeros(len(blocks) + 1, _INDEX_DTYPE)
    index["minimum"][:-1] = minimums
    index["first_plane"] = offsets = lengths_to_offsets(widths)
    planes = np.empty(offsets[-1], _PLANE)
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            octets = (deltas >> bit).astype(np.uint8)
        active = np.flatnonzero(widths > bit)
        planes[offsets[active] + bit] = np.packbits(octets & 1 << bit % 8).view(_PLANE)[
            active
        ]

    high_bits = (deltas >> widths[:, None]).ravel()
    outliers = np.flatnonzero(high_bits > 0)
    index["first_exception"] = np.searchsorted(outliers, np.arange(len(index)) * BLOCK)
    high_bits = high_bits[outliers].astype(
        np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")
    )
    header = np.array((_PLANE_DTYPE, len(values), high_bits.itemsize), _HEADER_DTYPE)
    positions = (outliers % BLOCK).astype(np.uint8)
    return b"".join(
        part.tobytes() for part in (header, index, planes, positions, high_bits)
    )


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, reading only the blocks that contain them."""
    magic, count, high_bytes = np.frombuffer(segment, _HEADER_DTYPE, 1).item()
    if magic != _PLANE_DTYPE:
        raise ValueError("This is no segment of patched frame-of-reference blocks.")
    index = np.frombuffer(
        segment, _INDEX_DTYPE, -(-count // BLOCK) + 1, offset := _HEADER_DTYPE.itemsize
    )
    _, num_planes, num_exceptions = index[-1].item()
    planes = np.frombuffer(segment, _PLANE, num_planes, offset := offset + index.nbytes)
    positions = np.frombuffer(
        segment, np.uint8, num_exceptions, offset := offset + planes.nbytes
    )
    high_bits = np.frombuffer(
        segment, f"<u{high_bytes}", num_exceptions, offset + num_exceptions
    )

    stop = count if stop is None else min(stop, count)
    start = min(start, stop)
    entries = index[start // BLOCK : -(-stop // BLOCK) + 1]
    widths = np.diff(entries["first_plane"])
    deltas = np.zeros((len(widths), BLOCK), np.uint32)
    for low_bit in range(0, widths.max(initial=0), 8):
        octets = np.zeros(deltas.size, np.uint8)
        for bit in range(low_bit, low_bit + 8):
            active = np.flatnonzero(widths > bit)
            plane = np.zeros(len(widths), _PLANE)
            plane[active] = planes[entries["first_plane"][active] + bit]
            octets |= np.unpackbits(plane.view(np.uint8)) * np.uint8(1 << bit % 8)
        deltas |= octets.reshape(deltas.shape).astype(np.uint32) << low_bit

    bounds = entries["first_exception"].astype(np.int64)
    block_ids = row_indices(bounds)
    span = slice(bounds[0], bounds[-1])
    deltas[block_ids, positions[span]] |= (
        high_bits[span].astype(np.uint32) << widths[block_ids]
    )
    deltas += entries["minimum"][:-1, None]
    return deltas.ravel()[start % BLOCK :][: stop - start]
