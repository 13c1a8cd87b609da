"""One-bit vector quantization with random rotation and an error bound (Gao and Long, 2024).

Each unit vector's residual from a centre is randomly rotated, and only the sign bits are stored.
Two scalars per vector convert a query's dot product with those signs into an unbiased estimate of
its dot product with the vector, and give the standard error of that estimate.
"""

from typing import NamedTuple

import numpy as np

_CANDIDATES_PER_TILE = 4096
_QUERIES_PER_TILE = 256
_COMPONENTS_PER_RERANK = 1 << 20
# Rerank this many top estimates per neighbour first to establish a tight pruning threshold.
_SHORTLIST_PER_NEIGHBOUR = 8
# Tolerance for rounding error in the float32 estimates.
_ROUNDING_TOLERANCE = 1e-5


class QuantizedVectors(NamedTuple):
    """Per-vector packed sign bits, their ``scale``, the estimate's standard ``error`` for a query
    at unit distance from the centre, and the residual's dot product with the centre."""

    bits: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    along_centre: np.ndarray


class Neighbours(NamedTuple):
    """Query and candidate indices with their exact cosine similarities."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray


def random_rotation(n_dimensions: int, min_bits: int, seed: int) -> np.ndarray:
    """Return a random rotation matrix with orthonormal rows and one column per code bit."""
    n_bits = -(-max(n_dimensions, min_bits) // 64) * 64
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_bits, n_dimensions)))
    return (q * np.sign(np.diag(r))).T


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length."""
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def encode(
    vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray
) -> QuantizedVectors:
    """Quantize non-zero vectors, which need not be normalized."""
    residuals = l2_normalize(vectors) - centre
    rotated = residuals @ rotation
    n_bits = rotation.shape[1]
    squared_norm = (residuals * residuals).sum(axis=1)
    scale = squared_norm / np.maximum(np.abs(rotated).sum(axis=1), np.finfo(float).tiny)
    error = np.sqrt(np.maximum(n_bits * scale**2 - squared_norm, 0) / (n_bits - 1))
    scalars = (
        values.astype(np.float32) for values in (scale, error, residuals @ centre)
    )
    return QuantizedVectors(np.packbits(rotated > 0, axis=1), *scalars)


def estimate_cosines(
    queries: np.ndarray,
    codes: QuantizedVectors,
    centre: np.ndarray,
    rotation: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate cosines and standard errors from the codes, each shaped (queries, candidates)."""
    residuals = l2_normalize(queries) - centre
    signs = np.unpackbits(codes.bits, axis=1).astype(np.float32) * 2 - 1
    cosines = (residuals @ rotation).astype(
        np.float32
    ) @ signs.T * codes.scale + codes.along_centre
    cosines += (l2_normalize(queries) @ centre).astype(np.float32)[:, None]
    return cosines, np.outer(
        np.linalg.norm(residuals, axis=1).astype(np.float32), codes.error
    )


class IndexBlock(NamedTuple):
    """Indexed vectors, sorted by ID."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: QuantizedVectors
    centre: np.ndarray
    rotation: np.ndarray

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, error_margin: float
    ) -> Neighbours:
        """Return each query's ``k`` nearest neighbours, excluding its own ID."""
        results = []
        for start in range(0, len(queries), _QUERIES_PER_TILE):
            tile = slice(start, start + _QUERIES_PER_TILE)
            top_k = self._search_tile(query_ids[tile], queries[tile], k, error_margin)
            results.append(top_k._replace(query=top_k.query + start))
        return Neighbours(*map(np.concatenate, zip(*results)))

    def _search_tile(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, error_margin: float
    ) -> Neighbours:
        """Rerank a shortlist, then all candidates whose upper bound reaches the k-th exact score."""
        top_k = Neighbours(np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        for start in range(0, len(self.ids), _CANDIDATES_PER_TILE):
            tile = slice(start, start + _CANDIDATES_PER_TILE)
            codes = QuantizedVectors(*(column[tile] for column in self.codes))
            cosines, errors = estimate_cosines(
                queries, codes, self.centre, self.rotation
            )
            is_eligible = query_ids[:, None] != self.ids[tile]
            if start == 0:
                n_shortlist = min(_SHORTLIST_PER_NEIGHBOUR * k, cosines.shape[1])
                in_shortlist = (
                    cosines >= np.partition(cosines, -n_shortlist)[:, [-n_shortlist]]
                )
                top_k = self._rerank(
                    top_k, queries, is_eligible & in_shortlist, start, k
                )
                is_eligible &= ~in_shortlist
            thresholds = np.full(len(queries), -np.inf)
            is_kth = _positions_in_group(top_k.query) == k - 1
            thresholds[top_k.query[is_kth]] = top_k.score[is_kth] - _ROUNDING_TOLERANCE
            meets_threshold = cosines + error_margin * errors >= thresholds[:, None]
            top_k = self._rerank(
                top_k, queries, is_eligible & meets_threshold, start, k
            )
        return top_k

    def _rerank(
        self,
        top_k: Neighbours,
        queries: np.ndarray,
        mask: np.ndarray,
        tile_start: int,
        k: int,
    ) -> Neighbours:
        pairs = np.argwhere(mask) + (0, tile_start)
        results = [top_k]
        n_batches = pairs.size * queries.shape[1] // _COMPONENTS_PER_RERANK + 1
        for batch in np.array_split(pairs, n_batches):
            a = queries[batch[:, 0]]
            b = self.vectors[batch[:, 1]]
            norm_products = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
            results.append(Neighbours(*batch.T, (a * b).sum(axis=1) / norm_products))
        query, candidate, score = map(np.concatenate, zip(*results))
        order = np.lexsort((candidate, -score, query))
        order = order[_positions_in_group(query[order]) < k]
        return Neighbours(query[order], candidate[order], score[order])


def _positions_in_group(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
