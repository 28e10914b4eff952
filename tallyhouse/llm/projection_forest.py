"""A forest of random-projection trees (Dasgupta and Freund, 2008) with best-first search."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class _Split(NamedTuple):
    direction: np.ndarray
    threshold: float
    # Index of the child for projections up to the threshold. The other child is at lower + 1.
    lower: int


class Forest:
    """Trees that split at the median of a random projection. Equal vectors always share a leaf."""

    def __init__(self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int):
        rng = np.random.default_rng(seed)
        self._trees = trees
        self._nodes: list[np.ndarray | _Split] = [
            np.arange(len(vectors), dtype=np.int32)
        ] * trees
        for node_id, rows in enumerate(self._nodes):
            if len(rows) <= leaf_size:
                continue
            direction = rng.standard_normal(vectors.shape[1])
            direction /= np.linalg.norm(direction)
            projections = np.einsum("ij,j->i", vectors[rows], direction)
            threshold = float(np.median(projections))
            is_lower = (
                projections <= threshold
                if projections.max() > threshold
                else projections < threshold
            )
            if is_lower.any():
                self._nodes[node_id] = _Split(direction, threshold, len(self._nodes))
                self._nodes += [rows[is_lower], rows[~is_lower]]

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of every leaf in best-first order.

        All trees share one priority queue. A branch's cost is the sum of squared distances from
        the query to the hyperplanes that separate it from that branch.
        """
        queue = [(0.0, root) for root in range(self._trees)]
        while queue:
            cost, node_id = heapq.heappop(queue)
            while isinstance(node := self._nodes[node_id], _Split):
                margin = float(query.dot(node.direction)) - node.threshold
                node_id = node.lower + (margin > 0)
                heapq.heappush(
                    queue, (cost + margin * margin, node.lower + (not margin > 0))
                )
            yield node
