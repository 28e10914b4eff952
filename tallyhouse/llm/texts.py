"""Vectorized operations on a batch of texts in one UTF-8 buffer, avoiding per-word Python loops."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    combine_hashes,
    from_binary,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class ByteSpans(NamedTuple):
    """Ordered byte ranges. Text ``i`` has those at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch(NamedTuple):
    """Texts concatenated into one byte buffer, with offsets marking their boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch from a string or binary column, treating null as empty text."""
        return cls(*from_binary(column, np.uint8))

    def lowercased(self) -> Self:
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return self._replace(data=self.data + is_upper.view(np.uint8) * np.uint8(32))

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a word."""
        return (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)

    def is_letter(self) -> np.ndarray:
        """Return a mask of the bytes that are ASCII letters or part of a non-ASCII character."""
        return ((self.data | np.uint8(32)) - np.uint8(ord("a")) < 26) | (
            self.data > 127
        )

    def is_digit(self) -> np.ndarray:
        """Return a mask of the bytes that are ASCII digits."""
        return self.data - np.uint8(ord("0")) < 10

    def words(self) -> ByteSpans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self.runs(self.in_word())

    def runs(self, labels: np.ndarray) -> ByteSpans:
        """Return the runs of bytes with the same nonzero label within each text."""
        padded = np.zeros(len(labels) + 2, labels.dtype)
        padded[1:-1] = labels
        is_boundary = padded[1:] != padded[:-1]
        is_boundary[self.offsets] = True
        is_nonzero = padded.astype(bool, copy=False)
        starts = np.flatnonzero(is_boundary & is_nonzero[1:])
        ends = np.flatnonzero(is_boundary & is_nonzero[:-1])
        return ByteSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of all bytes in each range. Ranges must be non-empty."""
        octets = self.octets()

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (np.maximum(8 - remaining, 0) * 8).view(np.uint64)
            return combine_hashes(remaining, mix64(octets[positions] << excess_bits))

        lengths = ends - starts
        hashes = hash_blocks(starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_indices] - 1) >> 3
        positions = np.repeat(starts[long_indices], tail_counts) + 8 * concat_ranges(
            np.ones_like(long_indices), tail_counts
        )
        tail_hashes = hash_blocks(
            positions, np.repeat(ends[long_indices], tail_counts) - positions
        )
        hashes[long_indices] += row_sums(tail_hashes, lengths_to_offsets(tail_counts))
        return hashes

    def word_fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint of every word and the per-text offsets."""
        words = self.words()
        return self.fingerprints(words.starts, words.ends), words.offsets

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of each text's distinct lowercased word n-grams, with offsets.

        Fingerprints are in ascending order within each text. A text with fewer than
        ``shingle_size`` words produces one shingle, and a text without words produces none.
        """
        word_hashes, offsets = self.lowercased().word_fingerprints()
        word_counts = np.diff(offsets)
        padding = np.maximum(shingle_size - word_counts, 0)
        word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
        hashes = word_hashes[: len(word_hashes) - shingle_size + 1]
        for position in range(1, shingle_size):
            hashes = combine_hashes(
                hashes, word_hashes[position : position + len(hashes)]
            )
        shingle_counts = (word_counts + padding - shingle_size + 1) * (word_counts > 0)
        hashes = hashes[
            concat_ranges(
                lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
            )
        ]

        offsets = lengths_to_offsets(shingle_counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_indices = run_offsets(hashes, row_indices(offsets))[:-1]
        return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
