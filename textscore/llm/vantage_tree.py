"""A vantage-point tree for batched nearest-neighbor search over one shard of vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Allows for floating-point error in distances between unit vectors, so that ties are never pruned.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _Node:
    """A subtree whose ``rows`` are at a distance between ``near`` and ``far`` from the parent's vantage point."""

    rows: np.ndarray
    near: float
    far: float
    vantage: int | None = None
    children: tuple[Self, ...] = ()


class TopKNeighbors:
    """The running top-k ``rows`` and ``scores`` for each query. Empty slots hold an out-of-range row index."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, tree: "VantageTree"
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._tree = tree
        self._scales = _l2_norms(queries) * tree.scale
        self.scores = np.full((len(queries), k), -np.inf)
        self.rows = np.full(self.scores.shape, len(tree.ids))

    def radius(self, active: np.ndarray) -> np.ndarray:
        """Return each active query's search radius on the unit sphere. Any better neighbor must lie within it."""
        return _chord_distance(self.scores[active, -1] / self._scales[active])

    def offer(self, rows: np.ndarray, active: np.ndarray) -> None:
        """Update the top k of the ``active`` queries with the candidate vectors at ``rows``.

        Matrix multiplication can round identical vectors differently, so it is only used to shortlist candidates,
        which are then rescored deterministically.
        """
        k, vectors = self._k, self._tree.vectors
        approx_scores = self._queries[active] @ vectors[rows].T
        not_self = self._query_ids[active, None] != self._tree.ids[rows]
        cutoffs = self.scores[active, -1]
        if len(rows) > k and np.isinf(cutoffs).any():
            cutoffs = np.maximum(
                cutoffs,
                np.partition(np.where(not_self, approx_scores, -np.inf), -k, axis=1)[
                    :, -k
                ],
            )
        query_idx, row_idx = np.nonzero(
            not_self
            & (approx_scores >= (cutoffs - _TOLERANCE * self._scales[active])[:, None])
        )
        query_idx = active[query_idx]
        row_idx = rows[row_idx]
        scores = np.zeros(len(query_idx))
        for query_axis, vector_axis in zip(self._queries.T, vectors.T):
            scores += query_axis[query_idx] * vector_axis[row_idx]

        updated_queries = np.unique(query_idx)
        query_idx = np.concatenate((np.repeat(updated_queries, k), query_idx))
        row_idx = np.concatenate((self.rows[updated_queries].ravel(), row_idx))
        scores = np.concatenate((self.scores[updated_queries].ravel(), scores))
        order = np.lexsort((row_idx, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.rows[updated_queries], self.scores[updated_queries] = (
            row_idx[top_idx],
            scores[top_idx],
        )


class VantageTree:
    """An index for maximum inner product search over vectors sorted by id.

    Vectors are scaled into the unit ball and mapped onto the unit sphere by adding one dimension. A larger inner
    product then means a smaller Euclidean distance to the normalized query, so the triangle inequality applies.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        norms = _l2_norms(vectors)
        self.ids = ids
        self.vectors = vectors
        self.scale = norms.max()
        self._points = np.column_stack(
            (vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2))
        )
        self._root = self._build(np.arange(len(ids)), np.zeros(1), leaf_size)

    def scan(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> TopKNeighbors:
        """Find the top k neighbors of each query by brute force."""
        neighbors = TopKNeighbors(query_ids, queries, k, self)
        neighbors.offer(self._root.rows, np.arange(len(queries)))
        return neighbors

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> TopKNeighbors:
        """Scan each query's own leaf for an initial radius, then all other leaves not pruned by the relaxed bound."""
        neighbors = TopKNeighbors(query_ids, queries, k, self)
        unit_queries = np.pad(queries / _l2_norms(queries)[:, None], ((0, 0), (0, 1)))

        def visit(
            node: _Node, active: np.ndarray, on_path: np.ndarray, is_first_pass: bool
        ) -> None:
            if not node.children:
                neighbors.offer(node.rows, active[on_path == is_first_pass])
                return
            distances = _chord_distance(
                unit_queries[active] @ self._points[node.vantage]
            )
            is_inner = distances <= node.children[0].far
            for child, child_on_path in zip(
                node.children, (on_path & is_inner, on_path & ~is_inner)
            ):
                lower_bound = (
                    np.maximum(child.near - distances, distances - child.far)
                    - _TOLERANCE
                )
                should_visit = (
                    child_on_path
                    if is_first_pass
                    else relaxation * lower_bound <= neighbors.radius(active)
                )
                if should_visit.any():
                    visit(
                        child,
                        active[should_visit],
                        child_on_path[should_visit],
                        is_first_pass,
                    )

        for is_first_pass in (True, False):
            visit(
                self._root,
                np.arange(len(queries)),
                np.ones(len(queries), bool),
                is_first_pass,
            )
        return neighbors

    def _build(
        self, rows: np.ndarray, parent_distances: np.ndarray, leaf_size: int
    ) -> _Node:
        """Build a subtree from rows sorted by distance from the parent's vantage point.

        The farthest row becomes the new vantage point, and the rows are split at the median distance from it.
        """
        if len(rows) <= leaf_size:
            return _Node(rows, parent_distances[0], parent_distances[-1])
        distances = _chord_distance(self._points[rows] @ self._points[rows[-1]])
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        children = tuple(
            self._build(rows[half], distances[half], leaf_size) for half in halves
        )
        return _Node(
            rows, parent_distances[0], parent_distances[-1], rows[-1], children
        )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(abs(vectors), axis=1)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
