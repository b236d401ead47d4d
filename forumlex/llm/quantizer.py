"""Inverted file index with product-quantized residuals (IVF-PQ; Jégou, Douze and Schmid, 2011)."""

import numpy as np

from forumlex.llm.batches import find_run_offsets

SUBSPACE_WIDTH = 4
CODEBOOK_SIZE = 256
_ITERATIONS = 8
_POINTS_PER_CENTROID = 32
_ROWS_PER_CHUNK = 1024


class ProductQuantizer:
    """Coarse centroids (``centres``) plus a codebook of up to 256 codes per residual subspace."""

    def __init__(self, sample: np.ndarray, lists: int):
        """Fit on shuffled unit vectors whose dimension is a multiple of ``SUBSPACE_WIDTH``."""
        sample = sample.astype(np.float32)
        self.centres = _k_means(sample, lists)
        residuals = _split_subspaces(
            sample - self.centres[_find_nearest_centroids(sample, self.centres)[:, 0]]
        )
        self._books = np.array(
            [_k_means(subvectors, CODEBOOK_SIZE) for subvectors in residuals]
        )

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's nearest inverted lists, starting with the one it is assigned to."""
        return _find_nearest_centroids(
            vectors.astype(np.float32), self.centres, min(n_probes, len(self.centres))
        )

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes and reconstruction errors of vectors assigned to ``lists``."""
        residuals = _split_subspaces((vectors - self.centres[lists]).astype(np.float32))
        codes = np.array(
            [
                _find_nearest_centroids(*pair)[:, 0]
                for pair in zip(residuals, self._books)
            ]
        )
        decoded = self._books[np.arange(len(codes))[:, None], codes]
        errors = np.sqrt(np.square(residuals - decoded).sum(axis=(0, 2)))
        return np.ascontiguousarray(codes.T, np.uint8), errors

    def squared_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's codes to raw queries with one lookup per subspace."""
        residuals = (queries - self.centres[list_id]).astype(np.float32)
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for codebook, subvectors, subspace_codes in zip(
            self._books, _split_subspaces(residuals), codes.T
        ):
            lookup_table = (
                np.square(codebook).sum(axis=1)[:, None] - 2 * codebook @ subvectors.T
            )
            distances += lookup_table.take(subspace_codes, axis=0)
        return distances


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    nearest = []
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    for start in range(0, len(points), _ROWS_PER_CHUNK):
        distances = (
            half_squared_norms - points[start : start + _ROWS_PER_CHUNK] @ centroids.T
        )
        order = (
            distances.argmin(axis=1)[:, None] if k == 1 else distances.argsort(axis=1)
        )
        nearest.append(order[:, :k].astype(np.int32))
    return np.concatenate(nearest)


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    points, centroids = (
        points[: n_clusters * _POINTS_PER_CENTROID],
        points[:n_clusters].copy(),
    )
    for _ in range(_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)[:, 0]
        order = assignments.argsort(kind="stable")
        offsets = find_run_offsets(assignments[order])
        sums = np.add.reduceat(points[order], offsets[:-1])
        centroids[assignments[order[offsets[:-1]]]] = sums / np.diff(offsets)[:, None]
    return centroids
