"""A vantage-point tree (Yianilos, 1993) for batched cosine similarity search.

Uses Euclidean distance between unit vectors, which ranks neighbors the same way as cosine
similarity and satisfies the triangle inequality. The tree is stored implicitly in the vector order.
Each node is a range: the vantage point, then the half of the remaining vectors that lie within its
radius, then the outer half.
"""

from dataclasses import dataclass

import numpy as np

from chatlens.llm.arrays import run_starts

LEAF_SIZE = 48

# Well above the rounding error of a cosine or a near-zero distance, so ties are never pruned.
_COSINE_TOLERANCE = 1e-9
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VantageTree:
    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "VantageTree":
        unit_vectors = _to_unit_vectors(vectors)
        order = np.argsort(ids, kind="stable")
        radii = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, stop = stack.pop()
            if stop - start > LEAF_SIZE:
                # Choose the point farthest from the parent's vantage point. It lies at the edge
                # of its subset, where distances have the widest spread.
                order[[start, stop - 1]] = order[[stop - 1, start]]
                descendants = order[start + 1 : stop]
                distances = _cosine_to_distance(
                    unit_vectors[descendants] @ unit_vectors[order[start]]
                )
                distance_order = np.argsort(distances, kind="stable")
                descendants[:] = descendants[distance_order]
                middle = _split_index(start, stop)
                radii[start] = distances[distance_order[middle - start - 1]]
                stack += [(start + 1, middle), (middle, stop)]
        return cls(ids[order], vectors[order], radii)


class KnnSearch:
    """Find the k nearest neighbors of each query, excluding vectors with the query's own id.

    A branch is pruned if `relaxation` times its distance lower bound exceeds the current k-th best
    distance. A factor of 1 gives exact results; otherwise each returned distance is within that
    factor of the optimum. `comparisons` counts distance computations.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._ids = ids
        self._k = k
        self._relaxation = relaxation
        self._points = _rescale_vectors(tree.vectors)
        self._queries = _rescale_vectors(vectors)
        self._point_units = _to_unit_vectors(tree.vectors)
        self._query_units = _to_unit_vectors(vectors)
        self._scores = np.full((len(ids), k), -np.inf)
        self._found = np.zeros((len(ids), k), np.int64)
        self._home = np.full(len(ids), -1)
        self.comparisons = 0

        # Scan each query's own leaf first to get an initial pruning bound for the traversal.
        self._go_home(0, len(tree.ids), np.arange(len(ids)))
        self._walk(0, len(tree.ids), np.arange(len(ids)))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query ids, neighbor ids, cosines), sorted per query by distance, then by id."""
        is_valid = np.isfinite(self._scores)
        return (
            self._ids[np.nonzero(is_valid)[0]],
            self._found[is_valid],
            self._scores[is_valid],
        )

    def _go_home(self, start: int, stop: int, queries: np.ndarray) -> None:
        if stop - start <= LEAF_SIZE:
            self._home[queries] = start
            self._offer(start, stop, queries)
        elif len(queries):
            cosines = self._cosines(start, start + 1, queries)[:, 0]
            in_radius = _cosine_to_distance(cosines) < self._tree.radii[start]
            self._go_home(start + 1, _split_index(start, stop), queries[in_radius])
            self._go_home(_split_index(start, stop), stop, queries[~in_radius])

    def _walk(self, start: int, stop: int, queries: np.ndarray) -> None:
        if stop - start <= LEAF_SIZE:
            self._offer(start, stop, queries[self._home[queries] != start])
        elif len(queries):
            cosines = self._offer(start, start + 1, queries)[:, 0]
            margins = _cosine_to_distance(cosines) - self._tree.radii[start]
            middle = _split_index(start, stop)
            for child, lower_bounds in (
                ((start + 1, middle), margins),
                ((middle, stop), -margins),
            ):
                relaxed_bounds = self._relaxation * (lower_bounds - _DISTANCE_TOLERANCE)
                self._walk(
                    *child,
                    queries[
                        relaxed_bounds <= _cosine_to_distance(self._scores[queries, -1])
                    ]
                )

    def _cosines(self, start: int, stop: int, queries: np.ndarray) -> np.ndarray:
        self.comparisons += len(queries) * (stop - start)
        return self._query_units[queries] @ self._point_units[start:stop].T

    def _offer(self, start: int, stop: int, queries: np.ndarray) -> np.ndarray:
        """Update each query's top k with a range of points, and return the full cosine matrix."""
        cosines = self._cosines(start, stop, queries)
        is_candidate = cosines >= self._scores[queries, -1:] - _COSINE_TOLERANCE
        rows, points = np.nonzero(
            is_candidate & (self._tree.ids[start:stop] != self._ids[queries, None])
        )
        if len(rows):
            self._keep_best(queries[rows], start + points)
        return cosines

    def _keep_best(self, queries: np.ndarray, points: np.ndarray) -> None:
        # Recompute scores pairwise, since a matrix product may round identical pairs differently.
        a = self._queries[queries]
        b = self._points[points]
        cosines = (a * b).sum(axis=1) / (
            np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        )
        unique_queries = np.unique(queries)
        queries = np.concatenate([np.repeat(unique_queries, self._k), queries])
        scores = np.concatenate([self._scores[unique_queries].ravel(), cosines])
        neighbor_ids = np.concatenate(
            [self._found[unique_queries].ravel(), self._tree.ids[points]]
        )
        order = np.lexsort([neighbor_ids, -scores, queries])
        top_k = order[
            np.flatnonzero(run_starts(queries[order]))[:, None] + np.arange(self._k)
        ]
        self._scores[unique_queries], self._found[unique_queries] = (
            scores[top_k],
            neighbor_ids[top_k],
        )


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two to keep squares in range without changing their cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
