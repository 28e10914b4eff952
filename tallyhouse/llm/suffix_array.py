"""Find maximal repeats using an enhanced suffix array.

Suffixes that share a prefix form a longest-common-prefix (LCP) interval of the array, and these
intervals nest like a suffix tree. A single stack-based scan visits them all. An interval is a
maximal repeat if it is left-diverse, meaning its suffixes are not all preceded by the same byte.
See Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.texts import TextBatch


class EnhancedSuffixArray(NamedTuple):
    """Suffixes of short strings in sorted order.

    ``common`` is the LCP array: ``common[i]`` is the length of the prefix shared by entries ``i``
    and ``i - 1``, with 0 at both ends. ``preceding`` holds the byte before each suffix, or a unique
    sentinel if there is none.
    """

    order: np.ndarray
    common: np.ndarray
    preceding: np.ndarray

    @classmethod
    def of(
        cls, strings: TextBatch, string_indices: np.ndarray, suffix_offsets: np.ndarray
    ) -> Self:
        """Build the array from one or more suffixes, each a string index and a byte offset."""
        starts = strings.offsets[string_indices] + suffix_offsets
        lengths = strings.offsets[string_indices + 1] - starts
        width = int(lengths.max()) + 4
        padded = np.concatenate([strings.data, np.zeros(width, np.uint8)])
        keys = sliding_window_view(padded, width)[starts]
        keys *= np.tri(width, k=-1, dtype=np.uint8)[lengths]
        # Use the length as a tiebreaker to distinguish zero padding from actual trailing zeros.
        keys[:, -4:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
        order = np.argsort(keys.view(f"V{width}").ravel(), kind="stable")

        keys, lengths = keys[order], lengths[order]
        mismatches = keys[1:] != keys[:-1]
        mismatches[:, -1] = True
        lcp = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        preceding = np.where(
            suffix_offsets > 0, padded[starts - 1], 256 + np.arange(len(starts))
        )
        return cls(order, np.pad(lcp, 1), preceding[order])

    def maximal_repeats(self, min_length: int) -> np.ndarray:
        """Return three rows: each maximal repeat's length, interval start and interval end."""
        depths = self.common * (self.common >= min_length)
        # Entries i to j are left-diverse if and only if change_counts[j] > change_counts[i].
        change_counts = lengths_to_offsets(self.preceding[1:] != self.preceding[:-1])
        # Skip outermost intervals that are not left-diverse, as none of their subintervals can be.
        outer_bounds = np.flatnonzero(depths == 0)
        is_left_diverse = (
            change_counts[outer_bounds[1:] - 1] > change_counts[outer_bounds[:-1]]
        )
        depths[:-1] *= np.repeat(is_left_diverse, np.diff(outer_bounds))

        boundaries = np.flatnonzero(np.diff(depths)) + 1
        open_intervals, closed_intervals = [(0, 0)], []
        for index, depth in zip(boundaries.tolist(), depths[boundaries].tolist()):
            start = index - 1
            while depth < open_intervals[-1][0]:
                length, start = open_intervals.pop()
                closed_intervals += (length, start, index)
            if depth > open_intervals[-1][0]:
                open_intervals.append((depth, start))
        _, starts, ends = intervals = (
            np.array(closed_intervals, np.int64).reshape(-1, 3).T
        )
        return intervals[:, change_counts[ends - 1] > change_counts[starts]]
