from datetime import date

import numpy as np
import pytest

from riskfusion.ml import clustering
from riskfusion.operators import blocks
from riskfusion.plans.models import regimes
from riskfusion.presets import MONTH_NAMES, REGIME_FEATURES
from riskfusion.session import create_local_dataframe
from tests import brute_force
from tests.helpers import write_input_file, run_statement


def silhouette(points, labels):
    membership = np.eye(labels.max() + 1)[labels]
    chunks = np.array_split(points, len(points) // 100 + 1)
    sums = np.vstack(
        [brute_force.pairwise_distances(chunk, points) @ membership for chunk in chunks]
    )
    sizes = np.bincount(labels)
    is_member = np.eye(labels.max() + 1, dtype=bool)[labels]
    within = sums[is_member] / (sizes[labels] - 1).clip(1)
    between = np.where(is_member, np.inf, sums / sizes).min(axis=1)
    return np.where(
        sizes[labels] > 1, (between - within) / np.maximum(within, between), 0
    ).mean()


def table(spark, points):
    return create_local_dataframe(
        spark,
        enumerate(np.asarray(points, dtype=float).tolist()),
        "id int, point array<double>",
    )


@pytest.fixture(scope="module")
def months(spark, history_dir):
    assignments = brute_force.to_sorted_pandas(
        regimes.monthly_regimes(spark, history_dir), regimes.AREA_MONTH
    )
    profiles = (
        run_statement("monthly_profiles", history_dir)
        .to_pandas()
        .drop(columns=["pct_alto", "pct_medio"])
    )
    return assignments.merge(profiles, how="outer", validate="one_to_one")


def test_regime_clustering_converges_and_matches_reported_metrics(
    spark, history_dir, months
):
    profiles = months[list(REGIME_FEATURES)].to_numpy()
    points = brute_force.standardised(profiles, profiles)
    labels = months.cluster.to_numpy()
    sweep = regimes.regime_k_sweep(spark, history_dir).toPandas()
    (best,) = sweep[sweep.chosen].itertuples()
    assert sorted(sweep.k) == [2, 3, 4, 5] and best.silhouette == sweep.silhouette.max()
    assert months.cluster.unique().tolist() == list(range(best.k))

    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(best.k)]
    )
    np.testing.assert_allclose(
        months.distance,
        brute_force.pairwise_distances(points, centroids).min(axis=1),
        atol=1e-8,
    )
    scatter = months.groupby("cluster").distance.mean().to_numpy()
    ratios = (scatter[:, None] + scatter) / (
        brute_force.pairwise_distances(centroids, centroids)
        + np.diag([np.inf] * best.k)
    )
    expected = (
        len(points),
        (months.distance**2).sum(),
        silhouette(points, labels),
        ratios.max(axis=1).mean(),
    )
    assert (
        best.n_points,
        best.inertia,
        best.silhouette,
        best.davies_bouldin,
    ) == pytest.approx(expected)


def test_regime_profiles_match_cluster_statistics(spark, history_dir, months):
    means = months.groupby("cluster")[list(REGIME_FEATURES)].mean()
    z_scores = (means - means.mean()) / (means.std() + 1e-9)
    profiles = regimes.regime_profiles(spark, history_dir).collect()
    assert len(profiles) == means.size
    for profile in profiles:
        members, key = months[months.cluster == profile.cluster], (
            profile.cluster,
            profile.feature,
        )
        assert profile[2:6] == pytest.approx(
            (means.loc[key], z_scores.loc[key], len(members), members.pct_alto.mean())
        )
        assert profile.months == ", ".join(
            name for name in MONTH_NAMES if name in set(members.mes_nombre)
        )


def test_kmeans_recovers_synthetic_clusters_with_silhouette_within_tolerance(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    labels = np.arange(12_000) % 3
    points = np.array([[0, 0], [12, 0], [0, 12]])[labels] + np.random.default_rng(
        0
    ).normal(size=(12_000, 2))
    result_k2, result_k3 = clustering.kmeans_sweep(
        table(spark, points).repartition(3), ["id"], [2, 3], restarts=3
    )
    assert result_k3.clustering.sizes.tolist() == [4000] * 3
    assert (
        result_k2.silhouette
        < result_k3.silhouette
        == pytest.approx(silhouette(points, labels), abs=0.01)
    )
    assert (
        0
        < result_k3.silhouette_error
        < result_k2.silhouette_error
        <= 0.01 / clustering.STANDARD_ERRORS
    )


def test_kmeans_assigns_outliers_to_separate_cluster(spark):
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(2000, 3)) * [1, 1, 0], [[0, 0, 40]] * 2]
    )
    (result,) = clustering.kmeans_sweep(table(spark, points), ["id"], [2])
    assert sorted(result.clustering.sizes) == [2, 2000]


def test_kmeans_recovers_two_small_clusters_in_large_dataset(spark):
    points = np.random.default_rng(0).normal(size=(300_000, 4)) * [1, 1, 0, 0]
    points[:100, 2] = points[100:210, 3] = 1
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    expected_inertia = sum(
        len(group) * group.var(axis=0).sum() for group in np.split(points, [100, 210])
    )
    (result,) = clustering.kmeans_sweep(
        table(spark, points), ["id"], [3], silhouette_tolerance=0.1
    )
    assert result.clustering.inertia <= 1.05 * expected_inertia
    assert sorted(result.clustering.sizes) == [100, 110, 299_790]


def test_kmeans_sweep_keeps_k_below_distinct_point_count(spark):
    points = np.array([[0.0]] * 20 + [[1.0], [9.0]])
    (result,) = clustering.kmeans_sweep(table(spark, points), ["id"], [2, 3, 4])
    assert sorted(result.clustering.sizes) == [1, 21]
    assert result.silhouette == pytest.approx(
        silhouette(points, (points[:, 0] > 5).astype(int))
    )


def test_regimes_are_empty_with_only_two_months(spark, tmp_path):
    records = [
        {
            "area_id": 1,
            "fecha": date(2024, n, 1),
            "gdelt_n_eventos": n,
            "nivel_riesgo": "BAJO",
        }
        for n in (1, 2)
    ]
    inputs = write_input_file(tmp_path, "area_days", records)
    assert (
        regimes.monthly_regimes(spark, inputs).isEmpty()
        and regimes.regime_profiles(spark, inputs).isEmpty()
    )
