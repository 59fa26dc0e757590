"""K-means over several values of k with restarts, and Euclidean metrics for model selection.

Four values of k with ten restarts make forty runs. MLlib would scan the data once per iteration of each run; here all
runs share one pass per iteration. They also share the passes of k-means|| initialisation (Bahmani et al., 2012), which
samples candidates from all points weighted by squared distance, so even very small outlying clusters are found.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.numbers import seeded_uniform, sql_double
from riskfusion.operators.blocks import Blocks
from riskfusion.presets import SEED

MAX_ITERATIONS = 300
# Thresholds on the sum of squared centre shifts, for standardised points. Runs are compared once they reach
# COMPARISON_TOLERANCE, and the best run for each k continues to CONVERGENCE_TOLERANCE.
COMPARISON_TOLERANCE = 1e-2
CONVERGENCE_TOLERANCE = 1e-5
SEEDING_PASSES = 2
CANDIDATES_PER_CENTRE = 16
TRIALS_PER_CENTRE = 6
# Minimum number of standard errors of a sampled silhouette that must fit within its tolerance.
STANDARD_ERRORS = 4
_DISTANCE_CELLS = 1 << 20

ClusterSums = Callable[[Sequence[np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class Clustering:
    """Cluster ``means``, ``sizes`` and ``inertia`` after assigning each point to its nearest centre in ``sites``."""

    sites: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float

    @property
    def k(self) -> int:
        return len(self.sites)

    def assign(self, points: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``cluster``, numbered by first appearance in ``key`` order, and the ``distance`` to the cluster mean."""
        distances_sql = _squared_distances_sql(self.sites)
        assigned_df = points.withColumn(
            "_site",
            F.expr(
                f"int(array_position({distances_sql}, array_min({distances_sql}))) - 1"
            ),
        )
        min_key_by_cluster = dict(
            assigned_df.groupBy("_site").agg(F.min(F.struct(*key))).collect()
        )
        cluster_order = F.lit(sorted(min_key_by_cluster, key=min_key_by_cluster.get))
        columns = {
            "cluster": F.array_position(cluster_order, F.col("_site")).cast("int") - 1,
            "distance": F.expr(f"sqrt({_squared_distances_sql(self.means)}[_site])"),
        }
        return assigned_df.withColumns(columns).drop("_site")


@dataclass(frozen=True)
class ScoredClustering:
    """A clustering and its metrics. ``silhouette_error`` is the silhouette's standard error, or 0 if it is exact."""

    clustering: Clustering
    silhouette: float
    silhouette_error: float
    davies_bouldin: float


def kmeans_sweep(
    points: DataFrame,
    key: Sequence[str],
    k_values: Sequence[int],
    restarts: int = 10,
    seed: int = SEED,
    silhouette_tolerance: float = 0.01,
) -> list[ScoredClustering]:
    """Return the lowest-inertia restart and its metrics for each k below the number of distinct ``point`` values.

    The silhouette is exact up to ``1 / silhouette_tolerance ** 2`` points. For larger inputs it is estimated from a
    sample's distances to all points, and the sample grows until the standard error is small enough for the tolerance.
    """
    n_points, n_features = points.select(F.count("*"), F.max(F.size("point"))).first()
    if not n_points:
        return []
    blocks = Blocks(
        points,
        F.array_append("point", seeded_uniform(key, seed, "lot")),
        n_features + 1,
    ).packed()

    def compute_sums(runs: Sequence[np.ndarray]) -> np.ndarray:
        return blocks.total(lambda block: _cluster_sums(block[:, :-1], runs))

    max_exact_points = round(silhouette_tolerance**-2)
    sample = _sample_points(
        blocks,
        n_features,
        n_points if n_points <= max_exact_points else max_exact_points // 10 + 2,
        turn=0,
    )
    candidates = _candidates(blocks, sample, max(k_values))
    if not (k_values := [k for k in k_values if k < len(candidates)]):
        return []
    (micro_clusters,) = _run_lloyd(compute_sums, [candidates], math.inf)
    runs = _run_lloyd(
        compute_sums,
        _starts(micro_clusters, k_values, restarts, seed),
        COMPARISON_TOLERANCE,
    )
    best_runs = [
        min(
            (run for run in runs if run.k == k),
            key=lambda run: (not run.sizes.all(), run.inertia),
        )
        for k in k_values
    ]
    best_runs = _run_lloyd(
        compute_sums, [run.means for run in best_runs], CONVERGENCE_TOLERANCE
    )

    while True:
        results = _score_clusterings(blocks, best_runs, sample, n_points)
        growth_factor = (
            STANDARD_ERRORS
            * max(result.silhouette_error for result in results)
            / silhouette_tolerance
        ) ** 2
        if not growth_factor > 1:
            return results
        sample = _sample_points(
            blocks, n_features, math.ceil(1.1 * growth_factor * len(sample)), turn=0
        )


def _sample_points(
    blocks: Blocks,
    n_features: int,
    sample_size: int,
    turn: int,
    centres: np.ndarray | None = None,
) -> np.ndarray:
    """Sample up to ``sample_size`` points in one pass, uniformly or by squared distance to the nearest of ``centres``.

    Each point gets an exponentially distributed sort key divided by its weight, and the smallest keys are selected.
    Keys derive from each row's seeded random value and the sampling round ``turn``, so the sample does not depend on
    partitioning.
    """

    def take_smallest(*arrays: np.ndarray) -> np.ndarray:
        rows = np.concatenate(arrays, axis=None).reshape(-1, n_features + 1)
        return rows[np.argsort(rows[:, 0])[:sample_size]].ravel()

    def sample_block(block: np.ndarray) -> np.ndarray:
        points = block[:, :-1]
        bits = (block[:, -1] * 2**53).astype(np.uint64)
        for _ in range(turn + 1):
            bits = (bits ^ bits >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        weights = (
            1.0
            if centres is None
            else ((points - centres[_assign_clusters(points, centres)]) ** 2).sum(
                axis=1
            )
        )
        with np.errstate(divide="ignore"):
            return take_smallest(
                np.column_stack([-np.log((bits + 0.5) / 2.0**64) / weights, points])
            )

    sampled = blocks.reduce(sample_block, take_smallest).reshape(-1, n_features + 1)
    return sampled[np.isfinite(sampled[:, 0]), 1:]


def _candidates(blocks: Blocks, random_points: np.ndarray, max_k: int) -> np.ndarray:
    """Sample distinct candidate centres with k-means||, returning more than ``max_k`` if that many exist."""
    sample_size = CANDIDATES_PER_CENTRE * max_k
    n_features = random_points.shape[1]
    candidates = np.unique(random_points[:sample_size], axis=0)
    n_passes = 0
    while n_passes < SEEDING_PASSES or len(candidates) <= max_k:
        n_before, n_passes = len(candidates), n_passes + 1
        candidates = np.unique(
            np.vstack(
                [
                    candidates,
                    _sample_points(
                        blocks, n_features, sample_size, n_passes, candidates
                    ),
                ]
            ),
            axis=0,
        )
        if len(candidates) == n_before:
            break
    return candidates


def _starts(
    micro_clusters: Clustering, k_values: Sequence[int], restarts: int, seed: int
) -> list[np.ndarray]:
    """Return the distinct initial centres for all restarts, using greedy k-means++ on weighted micro-cluster means."""
    rng = np.random.default_rng(seed)
    initial_centres = {}
    compute_sums = partial(
        _cluster_sums, micro_clusters.means, weights=micro_clusters.sizes
    )
    for _ in range(restarts):
        centres = rng.choice(
            micro_clusters.means, 1, p=micro_clusters.sizes / micro_clusters.sizes.sum()
        )
        while len(centres) < max(k_values):
            weights = micro_clusters.sizes.clip(1) * (
                (micro_clusters.means[:, None] - centres) ** 2
            ).sum(axis=2).min(axis=1)
            candidates = np.unique(
                rng.choice(
                    micro_clusters.means, TRIALS_PER_CENTRE, p=weights / weights.sum()
                ),
                axis=0,
            )
            trials = _run_lloyd(
                compute_sums,
                [np.vstack([centres, candidate]) for candidate in candidates],
                COMPARISON_TOLERANCE,
            )
            centres = min(trials, key=lambda trial: trial.inertia).means
            if len(centres) in k_values:
                initial_centres.setdefault(
                    np.unique(centres.round(9), axis=0).tobytes(), centres
                )
    return list(initial_centres.values())


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    ).clip(0)


def _squared_distances_sql(centres: np.ndarray) -> str:
    sums = (
        " + ".join(
            f"pow(point[{i}] - {sql_double(x)}, 2)" for i, x in enumerate(centre)
        )
        for centre in centres
    )
    return f"array({', '.join(sums)})"


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _membership_matrix(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """One-hot encode each point's nearest centre."""
    return np.eye(len(centres))[_assign_clusters(points, centres)]


def _run_lloyd(
    compute_sums: ClusterSums, initial_centres: Sequence[np.ndarray], tolerance: float
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres until convergence or ``MAX_ITERATIONS``."""
    runs, active = {}, dict(enumerate(initial_centres))
    for _ in range(MAX_ITERATIONS):
        active_centres = list(active.values())
        end_offsets = np.cumsum([len(centres) for centres in active_centres])
        for run_id, centres, run_sums in zip(
            active,
            active_centres,
            np.split(
                compute_sums(active_centres).reshape(end_offsets[-1], -1), end_offsets
            ),
        ):
            sizes = run_sums[:, 0]
            sum_squares = run_sums[:, 1]
            means = np.where(
                sizes[:, None] > 0, run_sums[:, 2:] / sizes[:, None].clip(1), centres
            )
            runs[run_id] = Clustering(
                centres,
                means,
                sizes,
                float(sum_squares.sum() - sizes @ (means**2).sum(axis=1)),
            )
        active = {
            i: runs[i].means
            for i in active
            if ((runs[i].means - runs[i].sites) ** 2).sum() > tolerance
        }
        if not active:
            break
    return list(runs.values())


def _cluster_sums(
    block: np.ndarray, runs: Sequence[np.ndarray], weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return one row per run and cluster, with its point count, sum of squared norms and coordinate sums."""
    terms = np.column_stack(
        [np.ones(len(block)), (block**2).sum(axis=1), block]
    ) * np.reshape(weights, (-1, 1))
    return np.vstack([_membership_matrix(block, centres).T @ terms for centres in runs])


def _score_clusterings(
    blocks: Blocks, clusterings: Sequence[Clustering], sample: np.ndarray, n_points: int
) -> list[ScoredClustering]:
    """Score all clusterings in one pass, summing each cluster's distances to its mean and to every sampled point."""

    def sum_distances(block: np.ndarray) -> np.ndarray:
        points = block[:, :-1]
        chunk_size = _DISTANCE_CELLS // len(sample) + 1
        membership = np.hstack(
            [_membership_matrix(points, clustering.sites) for clustering in clusterings]
        )
        means = np.vstack([clustering.means for clustering in clusterings])
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(points), chunk_size)
        )
        sample_sums = sum(
            membership[chunk].T @ np.sqrt(_squared_distances(points[chunk], sample))
            for chunk in chunks
        )
        return np.column_stack(
            [
                (membership * np.sqrt(_squared_distances(points, means))).sum(axis=0),
                sample_sums,
            ]
        )

    def compute_metrics(clustering: Clustering, sums: np.ndarray) -> ScoredClustering:
        silhouettes = _silhouettes(clustering, sample, sums[:, 1:].T)
        std_error = math.sqrt(
            silhouettes.var(ddof=1) * max(1 / len(sample) - 1 / n_points, 0)
        )
        return ScoredClustering(
            clustering,
            float(silhouettes.mean()),
            std_error,
            _davies_bouldin(clustering, sums[:, 0]),
        )

    all_sums = blocks.total(sum_distances).reshape(-1, 1 + len(sample))
    return list(
        map(
            compute_metrics,
            clusterings,
            np.split(all_sums, np.cumsum([clustering.k for clustering in clusterings])),
        )
    )


def _silhouettes(
    clustering: Clustering, sample: np.ndarray, distance_sums: np.ndarray
) -> np.ndarray:
    is_member = _membership_matrix(sample, clustering.sites).astype(bool)
    n_other_members = is_member @ clustering.sizes - 1
    intra_dist = distance_sums[is_member] / n_other_members.clip(1)
    inter_dist = np.where(is_member, np.inf, distance_sums / clustering.sizes).min(
        axis=1
    )
    return np.where(
        n_other_members > 0,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0.0,
    )


def _davies_bouldin(clustering: Clustering, distance_sums: np.ndarray) -> float:
    scatter = distance_sums / clustering.sizes
    separation = np.linalg.norm(clustering.means[:, None] - clustering.means, axis=2)
    np.fill_diagonal(separation, np.inf)
    return float(((scatter[:, None] + scatter) / separation).max(axis=1).mean())
