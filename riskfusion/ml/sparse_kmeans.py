"""K-means on sparse vectors of bounded dimensionality. All restarts share each pass over the data."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.operators.blocks import Blocks, as_matrix
from riskfusion.presets import SEED

BATCH_SIZE = 256
MAX_ITERATIONS = 50
N_LOCAL_TRIALS = 4
# Stop when the best restart's between-cluster sum of squares improves by no more than this fraction.
TOLERANCE = 1e-3


def encode_sparse_row(entries: Column, n_features: int) -> Column:
    """Flatten (column index, value) pairs into one array.

    A leading ``(n_features, 1)`` sentinel marks the start of the row and gives the row count when summed.
    """
    return F.flatten(
        F.array_prepend(F.sort_array(entries), F.lit([float(n_features), 1.0]))
    )


def fit_centroids(
    df: DataFrame,
    sample_df: DataFrame,
    n_features: int,
    k: int,
    n_restarts: int,
    seed: int = SEED,
) -> np.ndarray:
    """Run k-means and return the centroids of the best restart's non-empty clusters.

    The bounded ``sample_df`` is only used for initialisation. Both DataFrames must have a ``row`` column produced by
    ``encode_sparse_row``.
    """
    blocks = Blocks(df, "row", 2).packed()
    rng = np.random.default_rng(seed)
    ((columns, sample_matrix),) = _iter_dense_batches(
        as_matrix(sample_df.select("row").toArrow()["row"], 2), n_features, n_rows=None
    )
    centroids, previous_best = np.zeros((n_restarts, k, n_features + 1)), -np.inf
    centroids[:, :, columns] = [
        _init_kmeans_plus_plus(sample_matrix, k, rng) for _ in range(n_restarts)
    ]
    for _ in range(MAX_ITERATIONS):
        sums = blocks.total(
            lambda entries, current=centroids: _compute_cluster_sums(entries, current)
        ).reshape(centroids.shape)
        sizes = sums[:, :, -1:]
        centroids = np.where(sizes > 0, sums / sizes.clip(1), centroids)
        ss_between = (
            (sizes * (centroids - sums[0].sum(axis=0) / sizes[0].sum()) ** 2)
            .sum(axis=(1, 2))
            .round(6)
        )
        if ss_between.max() - previous_best <= TOLERANCE * ss_between.max():
            break
        previous_best = ss_between.max()
    return centroids[ss_between.argmax(), sizes[ss_between.argmax(), :, 0] > 0, :-1]


def _iter_dense_batches(
    entries: np.ndarray, n_features: int, n_rows: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the populated column indices and their dense matrix for each batch of ``n_rows`` (all rows if None)."""
    row_offsets = np.flatnonzero(entries[:, 0] == n_features)
    for batch in np.split(entries, row_offsets[n_rows::n_rows] if n_rows else []):
        columns, col_indices = np.unique(batch[:, 0].astype(int), return_inverse=True)
        row_indices = np.cumsum(batch[:, 0] == n_features) - 1
        matrix = np.zeros((row_indices[-1] + 1, len(columns)))
        matrix[row_indices, col_indices] = batch[:, 1]
        yield columns, matrix


def _compute_cluster_sums(entries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Sum the rows nearest to each centroid, for every restart."""
    n_restarts, k, n_columns = centroids.shape
    flat_centroids = centroids.reshape(-1, n_columns)
    sums = np.zeros_like(flat_centroids)
    half_sq_norms = (flat_centroids**2).sum(axis=1) / 2
    for columns, matrix in _iter_dense_batches(entries, n_columns - 1, BATCH_SIZE):
        scores = (
            (matrix @ flat_centroids[:, columns].T - half_sq_norms)
            .round(9)
            .reshape(-1, n_restarts, k)
        )
        sums[:, columns] += (
            np.eye(k)[scores.argmax(axis=2)].reshape(len(matrix), -1).T @ matrix
        )
    return sums


def _init_kmeans_plus_plus(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates weighted by squared distance and keeps the one that minimises inertia.
    """
    sq_norms = (points**2).sum(axis=1)

    def compute_sq_distances(indices: np.ndarray) -> np.ndarray:
        return (
            (sq_norms[indices, None] + sq_norms - 2 * points[indices] @ points.T)
            .round(9)
            .clip(0)
        )

    centroid_indices = list(rng.integers(len(points), size=1))
    (min_sq_dist,) = compute_sq_distances(centroid_indices)
    while len(centroid_indices) < k:
        candidates = rng.choice(
            len(points),
            N_LOCAL_TRIALS,
            p=min_sq_dist / min_sq_dist.sum() if min_sq_dist.any() else None,
        )
        candidate_sq_dist = np.minimum(min_sq_dist, compute_sq_distances(candidates))
        best_idx = candidate_sq_dist.sum(axis=1).round(6).argmin()
        centroid_indices = [*centroid_indices, candidates[best_idx]]
        min_sq_dist = candidate_sq_dist[best_idx]
    return points[centroid_indices]
