"""Split texts into overlapping chunks so that identical fixed-length substrings share a key.

Each window of that length has an anchor (minimizer): its short substring with the smallest hash,
taking the leftmost on ties. The anchor depends only on the window's content. Adjacent windows
usually share an anchor, and each such run forms a chunk. See Schleimer, Wilkerson and Aiken,
"Winnowing" (SIGMOD 2003).
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import mix64, concat_ranges, run_offsets
from tallyhouse.llm.texts import TextBatch

MIN_WINDOW = 8
# Number of windows processed per iteration, chosen so the arrays fit in the CPU cache.
_STRIDE = 1 << 14
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class AnchoredChunks(NamedTuple):
    """Ordered byte ranges of the chunks and the fingerprints of their anchors."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def split_at_anchors(texts: TextBatch, window_size: int) -> AnchoredChunks:
    """Split texts into chunks so that every window within a text belongs to exactly one chunk."""
    anchor_bytes = 1 << max(window_size // 3, MIN_WINDOW).bit_length() - 1
    octets = texts.octets()
    anchor_positions = np.full(len(octets), -1, np.int32)
    num_windows = len(octets) - window_size + 1
    for start in range(0, num_windows, _STRIDE):
        stop = min(start + _STRIDE, num_windows)
        hashes = _substring_hashes(octets[start : stop + window_size - 8], anchor_bytes)
        anchor_positions[start:stop] = start + _sliding_argmin(
            hashes, window_size - anchor_bytes + 1
        )
    tail_lengths = np.minimum(np.diff(texts.offsets), window_size - 1)
    anchor_positions[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = -1

    runs = run_offsets(anchor_positions)
    valid_runs = np.flatnonzero(anchor_positions[runs[:-1]] >= 0)
    anchors = anchor_positions[runs[valid_runs]].astype(np.int64)
    fingerprints = texts.fingerprints(anchors, anchors + anchor_bytes)
    return AnchoredChunks(
        runs[valid_runs], np.diff(runs)[valid_runs] + window_size - 1, fingerprints
    )


def _substring_hashes(octets: np.ndarray, length: int) -> np.ndarray:
    hashes, span = mix64(octets.copy()), 8
    while span < length:
        hashes = hashes[:-span] * (_MULTIPLIER + np.uint64(span)) + hashes[span:]
        span *= 2
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's minimum by packing the index into each hash's low bits."""
    index_bits = 24
    minima = (hashes >> index_bits << index_bits) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima & np.uint64((1 << index_bits) - 1)
