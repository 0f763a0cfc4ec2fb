"""Exact maximum inner product search over the vectors around one pivot, within a single task."""

from dataclasses import dataclass

import numpy as np

# Sentinel score threshold for a query that has fewer than k results so far.
NO_SCORE_THRESHOLD = np.iinfo(np.int64).min + 1
# Relative tolerance added to upper bounds so that rounding errors never prune a valid result.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ShellBounds:
    """Shells around `pivots` with radii `inner` to `outer` and maximum vector norm `longest`."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each query and shell.

        Uses the tighter of two bounds for query q, vector v and pivot p. The distance bound
        follows from 2 * q.v = |q|^2 + |v|^2 - |q - v|^2, where |q - v| >= `min_dist` by the
        triangle inequality. The pivot bound is q.v <= q.p + |q| * |v - p|.
        """
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        pivot_dist = pairwise_distances(queries, self.pivots)
        min_dist = np.maximum(
            np.maximum(self.inner - pivot_dist, pivot_dist - self.outer), 0
        )
        distance_bound = (norms**2 + self.longest**2 - min_dist**2) / 2
        pivot_bound = queries @ self.pivots.T + norms * self.outer
        tolerance = _BOUND_TOLERANCE * (norms + self.longest + self.outer) ** 2
        return np.minimum(distance_bound, pivot_bound) + tolerance


def pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    vectors = vectors.astype(np.float64)
    squared_norm_sums = (vectors**2).sum(axis=1, keepdims=True) + (pivots**2).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norm_sums - 2 * vectors @ pivots.T, 0))


class TopKAccumulator:
    """Running top `k` vectors for each query. `compared` counts the scores computed."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.floors = thresholds.copy()
        self.compared = 0
        self._scores = np.full((len(queries), k), NO_SCORE_THRESHOLD)
        self._ids = np.zeros((len(queries), k), np.int64)

    def expand(
        self,
        pivot: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        rows: int,
    ) -> None:
        """Search vectors sorted by their `radii` from `pivot`, in annuli of `rows` vectors.

        Each query starts at the annulus matching its distance from the pivot and scans outward,
        then inward. Annuli whose upper bound is below its k-th best score are pruned.
        """
        starts = np.arange(0, len(ids), rows)
        outer = np.maximum.reduceat(radii, starts)
        max_norms = np.maximum.reduceat(np.linalg.norm(vectors, axis=1), starts)
        bounds = ShellBounds(pivot[None], radii[starts], outer, max_norms).ceilings(
            self.queries
        )
        query_annuli = np.searchsorted(
            outer, pairwise_distances(self.queries, pivot[None]).ravel()
        )

        outward = [(annulus, query_annuli <= annulus) for annulus in range(len(starts))]
        inward = [(annulus, ~visited) for annulus, visited in reversed(outward)]
        for annulus, query_mask in outward + inward:
            query_idx = np.flatnonzero(query_mask & (bounds[:, annulus] >= self.floors))
            annulus_slice = slice(starts[annulus], starts[annulus] + rows)
            self._compare(query_idx, ids[annulus_slice], vectors[annulus_slice])

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query IDs, vector IDs and scores of top-k results meeting the query threshold."""
        is_valid = (self._scores > NO_SCORE_THRESHOLD) & (
            self._scores >= self.floors[:, None]
        )
        return (
            self.query_ids[np.nonzero(is_valid)[0]],
            self._ids[is_valid],
            self._scores[is_valid],
        )

    def _compare(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        scores = _inner_products(self.queries[query_idx], vectors)
        scores[self.query_ids[query_idx, None] == ids] = NO_SCORE_THRESHOLD
        self.compared += scores.size
        rows, columns = np.nonzero(scores >= self.floors[query_idx, None])

        k = self._ids.shape[1]
        all_rows = np.append(np.repeat(np.arange(len(query_idx)), k), rows)
        all_scores = np.append(self._scores[query_idx], scores[rows, columns])
        all_ids = np.append(self._ids[query_idx], ids[columns])
        order = np.lexsort((all_ids, -all_scores, all_rows))
        starts = np.searchsorted(all_rows[order], np.arange(len(query_idx)))
        top_k = order[starts[:, None] + np.arange(k)]
        self._scores[query_idx], self._ids[query_idx] = (
            all_scores[top_k],
            all_ids[top_k],
        )
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self._scores[query_idx, -1]
        )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using float64 for speed when it is lossless."""
    bound = (
        float(np.abs(left).max(initial=0))
        * float(np.abs(right).max(initial=0))
        * left.shape[1]
    )
    dtype = np.float64 if bound < 2**53 else np.int64
    return (left.astype(dtype) @ right.T.astype(dtype)).astype(np.int64)
