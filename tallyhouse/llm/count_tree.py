"""An R-tree over count vectors that generates candidates for set similarity search.

Each set's elements are hashed into groups, and the per-group counts form a point. The overlap of
two sets is at most the sum of their element-wise minima, and a bounding box's upper corner bounds
that sum for every point in the box. See Zhang et al., "An Efficient Framework for Exact Set
Similarity Search Using Tree Structure Indexes" (ICDE 2017).
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import row_indices

_FAN_OUT = 8


def count_vectors(
    elements: np.ndarray, offsets: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count the elements in each group for every set of 64-bit hashes."""
    bins = row_indices(offsets) * num_groups + (elements % np.uint64(num_groups)).view(
        np.int64
    )
    counts = np.bincount(bins, minlength=(len(offsets) - 1) * num_groups)
    return counts.astype(np.int32).reshape(-1, num_groups)


class _TreeLevel(NamedTuple):
    """One tree level: each node's upper corner and its minimum and maximum set size."""

    upper: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """A packed R-tree in which node ``i`` has up to ``_FAN_OUT`` children from ``i * _FAN_OUT``.

    A point may omit elements that are unique to its set, but ``sizes`` must include them.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _packing_order(
            np.column_stack([sizes, points]), np.arange(len(sizes))
        )
        level = _TreeLevel(points[self._order], sizes[self._order], sizes[self._order])
        self._levels = [level]
        while len(level.upper) > _FAN_OUT:
            starts = np.arange(0, len(level.upper), _FAN_OUT)
            reducers = (np.maximum, np.minimum, np.maximum)
            level = _TreeLevel(
                *(op.reduceat(bound, starts) for op, bound in zip(reducers, level))
            )
            self._levels.insert(0, level)

    def candidates(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Return indices of sets that may reach ``percent`` Jaccard similarity, likeliest first."""
        nodes = np.zeros(1, np.int64)
        for level in self._levels:
            nodes = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            nodes = nodes[nodes < len(level.upper)]
            max_overlap = np.minimum(
                np.minimum(level.upper[nodes], point).sum(axis=1), level.largest[nodes]
            )
            slack = 100 * max_overlap - percent * (
                size + level.smallest[nodes] - max_overlap
            )
            nodes = nodes[slack >= 0]
            slack = slack[slack >= 0]
        return self._order[nodes[np.argsort(-slack, kind="stable")]]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order indices by recursively splitting the widest dimension at subtree boundaries."""
    if len(indices) <= _FAN_OUT:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _packing_order(points, indices[:split]),
            _packing_order(points, indices[split:]),
        ]
    )
