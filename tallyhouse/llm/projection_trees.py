"""Random-projection trees over unit vectors, with best-first search using one priority queue across all trees."""

from dataclasses import dataclass

import numpy as np

_REFINEMENTS = 3
_ROWS_PER_SPLIT = 2048
_QUEUE_ENTRIES = 1 << 16
_POPS_PER_QUEUE = 8


def to_unit_vectors(vectors: np.ndarray, radius: float | None) -> np.ndarray:
    """Convert to unit vectors with one extra dimension, reducing maximum inner product search to angular search.

    Indexed vectors are lifted onto a sphere whose `radius` is the largest vector norm. For queries, `radius` is None
    and the extra component is 0 (Bachrach et al., 2014).
    """
    scaled = vectors / (radius or np.abs(vectors).max(axis=1, keepdims=True))
    squared_norms = np.square(scaled).sum(axis=1, keepdims=True)
    if radius is None:
        return np.hstack([scaled / np.sqrt(squared_norms), 0 * squared_norms]).astype(
            np.float32
        )
    return np.hstack([scaled, np.sqrt(np.maximum(1 - squared_norms, 0))]).astype(
        np.float32
    )


def build_tree(unit_vectors: np.ndarray, depth: int, seed: int) -> np.ndarray:
    """Build a complete binary tree and return its hyperplanes, each stored as a normal followed by an offset.

    Node n has children 2n and 2n + 1. Each node projects its rows onto a random direction, refines that direction a few
    times using the difference between the two sides' centroids, and splits at the median.
    """
    rng = np.random.default_rng(seed)
    planes = np.zeros((1 << depth, unit_vectors.shape[1] + 1), np.float32)
    node_rows = {1: np.arange(len(unit_vectors))}
    for node in range(1, len(planes)):
        rows = node_rows.pop(node)
        normal = rng.standard_normal(unit_vectors.shape[1], np.float32)
        sample = unit_vectors[rng.permutation(rows)[:_ROWS_PER_SPLIT]]
        for _ in range(_REFINEMENTS if len(sample) > 1 else 0):
            above = (projections := sample @ normal) > projections.mean()
            if (
                0 < above.sum() < len(sample)
                and (
                    centroid_diff := sample[above].mean(axis=0)
                    - sample[~above].mean(axis=0)
                ).any()
            ):
                normal = centroid_diff / np.abs(centroid_diff).max()
        normal /= np.linalg.norm(normal)
        projections = unit_vectors[rows] @ normal
        planes[node] = [*normal, offset := np.median(projections) if len(rows) else 0]
        node_rows[2 * node], node_rows[2 * node + 1] = (
            rows[projections <= offset],
            rows[projections > offset],
        )
    return planes


@dataclass(frozen=True)
class Forest:
    """Trees of equal depth, with `planes` indexed by tree and node. Leaf ids are consecutive across all trees."""

    planes: np.ndarray
    radius: float

    @property
    def trees(self) -> int:
        return self.planes.shape[0]

    @property
    def leaves_per_tree(self) -> int:
        return self.planes.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return a matrix of leaf ids with one row per indexed vector and one column per tree."""
        unit_vectors = to_unit_vectors(vectors, self.radius)
        leaves = []
        for tree in range(self.trees):
            nodes = np.ones(len(vectors), np.int32)
            while nodes[0] < self.leaves_per_tree:
                nodes = 2 * nodes + (self._margins(unit_vectors, tree, nodes) > 0)
            leaves.append(nodes + (tree - 1) * self.leaves_per_tree)
        return np.stack(leaves, axis=1)

    def best_leaves(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return one row per query with its `count` highest-priority leaves, in priority order."""
        chunk_size = max(_QUEUE_ENTRIES // count, 1)
        unit_vectors = to_unit_vectors(queries, None)
        return np.vstack(
            [
                self._search(unit_vectors[start : start + chunk_size], count)
                for start in range(0, len(queries), chunk_size)
            ]
        )

    def _search(self, unit_vectors: np.ndarray, count: int) -> np.ndarray:
        """Run a vectorized best-first search for a batch of queries, with one priority queue per query.

        Each queue starts with all roots. A node's priority is the query's minimum signed margin over the ancestor
        hyperplanes, capped at 0. The top nodes are followed down to a leaf, which inherits their slot and priority, and
        each sibling along the path is enqueued. Only the top `count` entries can affect the result, and the search ends
        when they are all leaves.
        """
        first_leaf = self.leaves_per_tree
        max_pops = max(count // _POPS_PER_QUEUE, self.trees)
        trees = np.tile(np.arange(self.trees, dtype=np.int32), (len(unit_vectors), 1))[
            :, :count
        ]
        nodes, priorities = np.ones_like(trees), np.zeros(trees.shape, np.float32)
        while (is_internal := nodes < first_leaf).any():
            pop_order = np.cumsum(is_internal, axis=1)
            rows, columns = np.nonzero(is_internal & (pop_order <= max_pops))
            # Pad unused slots with lowest-priority leaves.
            shape = (
                first_leaf.bit_length() - 1,
                len(unit_vectors),
                pop_order[rows, columns].max(),
            )
            siblings = (
                np.full(shape, -np.inf, np.float32),
                np.zeros(shape, np.int32),
                np.full(shape, first_leaf, np.int32),
            )
            for sibling_priorities, sibling_trees, sibling_nodes in zip(
                *siblings, strict=True
            ):
                popped = (rows, columns)
                queued = (rows, pop_order[rows, columns] - 1)
                margins = self._margins(
                    unit_vectors[rows], trees[popped], nodes[popped]
                )
                nodes[popped] = near_child = 2 * nodes[popped] + (margins > 0)
                sibling_priorities[queued] = np.minimum(
                    priorities[popped], -np.abs(margins)
                )
                sibling_trees[queued], sibling_nodes[queued] = (
                    trees[popped],
                    near_child ^ 1,
                )
                rows = rows[near_child < first_leaf]
                columns = columns[near_child < first_leaf]
            queue = [
                np.hstack([old, *new])
                for old, new in zip((priorities, trees, nodes), siblings, strict=True)
            ]
            top_idx = np.argsort(-queue[0], axis=1, kind="stable")[:, :count]
            priorities, trees, nodes = (
                np.take_along_axis(entries, top_idx, axis=1) for entries in queue
            )
        return nodes + (trees - 1) * first_leaf

    def _margins(
        self, unit_vectors: np.ndarray, trees: np.ndarray | int, nodes: np.ndarray
    ) -> np.ndarray:
        planes = self.planes[trees, nodes]
        return np.einsum("ij,ij->i", unit_vectors, planes[:, :-1]) - planes[:, -1]
