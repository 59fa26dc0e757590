import io

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskfusion.ml import selection
from riskfusion.ml.features import Dataset
from riskfusion.ml.knn import predict_by_weighted_vote
from riskfusion.operators import neighbours
from riskfusion.operators.cells import pack_cell, search_cell
from riskfusion.operators.neighbours import (
    NeighbourIndex,
    SearchLimits,
    find_nearest_neighbours,
)
from riskfusion.operators.search import METRICS
from riskfusion.presets import MODEL_FEATURES
from riskfusion.session import create_local_dataframe
from riskfusion.sources.tables import read_history
from riskfusion.storage import checkpoint
from tests import brute_force
from tests.helpers import get_physical_plan, rows, run_statement

MANY_CELLS_LIMITS = SearchLimits(broadcast_points=0, task_points=100, task_queries=60)
DENSE_CELLS_LIMITS = SearchLimits(
    broadcast_points=0, task_points=100, task_queries=200, leaves=2
)


def generate_points(seed, n, dimensions=4):
    """Generate random points, rounded to produce many distance ties. A third of the points are identical."""
    points = np.random.default_rng(seed).normal(size=(n, dimensions)).round(1)
    points[::3] = 0.5
    return points


def table(spark, points):
    return create_local_dataframe(
        spark, list(enumerate(points.tolist()))[::-1], "id bigint, point array<double>"
    )


def make_cell(points, max_k):
    return pack_cell(
        pa.table({"id": range(len(points)), "point": points.tolist()}), max_k
    )


@pytest.fixture
def builds(monkeypatch):
    """Record each index build and force the per-leaf storage used for large indexes."""
    built_indexes = []
    original_build = NeighbourIndex._build

    def record_build(index):
        built_indexes.append(index)
        index._limits = MANY_CELLS_LIMITS
        return original_build(index)

    monkeypatch.setattr(NeighbourIndex, "_build", record_build)
    return built_indexes


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 1000),
    n=st.integers(1, 40) | st.integers(1000, 5000),
    dimensions=st.integers(1, 12),
    k=st.integers(1, 15),
    metric=st.sampled_from(list(METRICS)),
)
def test_cell_search_matches_brute_force(seed, n, dimensions, k, metric):
    points = generate_points(seed, n, dimensions)
    queries = generate_points(seed + 1, 30, dimensions)
    all_distances = brute_force.pairwise_distances(queries, points, metric)
    _, actual = search_cell(
        make_cell(points, k), queries, np.full(len(queries), np.inf), k, METRICS[metric]
    )
    assert (
        actual["id"].to_pylist()
        == all_distances.argsort(axis=1, kind="stable")[:, :k].ravel().tolist()
    )
    assert (
        actual["distance"].to_pylist()
        == np.sort(all_distances, axis=1)[:, :k].ravel().tolist()
    )


def test_cell_search_reads_only_blocks_within_search_radius():
    class CountingBytesIO(io.BytesIO):
        n_read = 0

        def read(self, size):
            self.n_read += size
            return super().read(size)

    points = np.random.default_rng(0).random((50_000, 3))
    cell = CountingBytesIO(make_cell(points, 5))
    _, actual = search_cell(
        cell, points[:1], np.array([np.inf]), 5, METRICS["euclidean"]
    )
    assert (
        actual["id"].to_pylist()
        == brute_force.pairwise_distances(points[:1], points)[0].argsort()[:5].tolist()
    )
    assert cell.n_read < len(cell.getvalue()) / 10


def test_index_is_reused_across_metrics_and_shuffles_each_query_once(spark, builds):
    points = generate_points(1, 900)
    queries = generate_points(2, 300) * 1.5
    index = NeighbourIndex(table(spark, points), max_k=6)
    for k, metric in zip((1, 4, 6), METRICS):
        result_df = index.search(table(spark, queries), k, metric)
        assert get_physical_plan(result_df).count(
            "Exchange"
        ) == 1 and "Generate" not in get_physical_plan(result_df)
        expected = brute_force.pairwise_distances(queries, points, metric).argsort(
            axis=1, kind="stable"
        )[:, :k]
        assert rows(result_df.selectExpr("id", "neighbours.id AS ids")) == list(
            enumerate(expected.tolist())
        )
    assert builds == [index]
    with pytest.raises(ValueError, match="too few"):
        index.search(table(spark, queries), 7)


def test_grid_search_candidates_and_best_model_share_one_index(
    spark, tiny_dir, request
):
    dataset = Dataset.base(read_history(spark, tiny_dir))
    broadcast_results = rows(
        selection.grid_search_knn(dataset.train, dataset.val).results(dataset.test)
    )
    builds = request.getfixturevalue("builds")
    assert (
        rows(
            selection.grid_search_knn(dataset.train, dataset.val).results(dataset.test)
        )
        == broadcast_results
    )
    assert len(builds) == 1


@pytest.mark.parametrize(
    ("metric", "limits"),
    [
        ("euclidean", SearchLimits()),
        ("manhattan", MANY_CELLS_LIMITS),
        ("chebyshev", DENSE_CELLS_LIMITS),
    ],
)
def test_knn_join_is_exact_regardless_of_partitioning(spark, metric, limits):
    points = generate_points(1, 900)
    queries = generate_points(2, 300) * 1.5
    result_df = find_nearest_neighbours(
        table(spark, queries), table(spark, points), 5, metric, limits=limits
    )
    expected = brute_force.pairwise_distances(queries, points, metric).argsort(
        axis=1, kind="stable"
    )[:, :5]
    assert rows(result_df.selectExpr("id", "neighbours.id AS ids")) == list(
        enumerate(expected.tolist())
    )


def test_knn_join_is_exact_with_task_retries_and_remote_cells(spark, rough_cluster):
    points = generate_points(1, 400)
    queries = generate_points(2, 100) * 1.5
    result_df = find_nearest_neighbours(
        table(spark, queries), table(spark, points), 5, limits=DENSE_CELLS_LIMITS
    )
    expected = brute_force.pairwise_distances(queries, points).argsort(
        axis=1, kind="stable"
    )[:, :5]
    assert rows(result_df.selectExpr("id", "neighbours.id AS ids")) == list(
        enumerate(expected.tolist())
    )


def test_only_oversized_leaves_are_shuffled_for_deduplication(spark, monkeypatch):
    dedupe_input_counts = []
    original_dedupe = neighbours.dedupe_first
    monkeypatch.setattr(
        neighbours,
        "dedupe_first",
        lambda *args: dedupe_input_counts.append(args[0].count())
        or original_dedupe(*args),
    )
    points = generate_points(1, 900)
    queries = generate_points(2, 30)
    result_df = find_nearest_neighbours(
        table(spark, queries), table(spark, points), 3, limits=MANY_CELLS_LIMITS
    )
    expected = brute_force.pairwise_distances(queries, points).argsort(
        axis=1, kind="stable"
    )[:, :3]
    assert rows(result_df.selectExpr("id", "neighbours.id AS ids")) == list(
        enumerate(expected.tolist())
    )
    assert 300 <= sum(dedupe_input_counts) < 600


def test_knn_self_join(spark):
    points = generate_points(1, 300)
    points_df = checkpoint(table(spark, points))
    result_df = find_nearest_neighbours(
        points_df, points_df, 2, limits=MANY_CELLS_LIMITS
    )
    expected = brute_force.pairwise_distances(points, points).argsort(
        axis=1, kind="stable"
    )[:, :2]
    assert rows(result_df.selectExpr("id", "neighbours.id AS ids")) == list(
        enumerate(expected.tolist())
    )


@pytest.mark.parametrize(
    ("n_points", "limits"),
    [(0, SearchLimits()), (2, SearchLimits()), (2, MANY_CELLS_LIMITS)],
)
def test_fewer_than_k_points(spark, n_points, limits):
    result_df = find_nearest_neighbours(
        table(spark, generate_points(1, 4)),
        table(spark, generate_points(2, n_points)),
        5,
        limits=limits,
    )
    assert rows(result_df.selectExpr("size(neighbours)")) == [(n_points,)] * 4


def test_approximate_search_has_bounded_error_and_is_independent_of_limits(spark):
    points = generate_points(1, 1500)
    queries = generate_points(2, 200) + 0.01

    def search(limits):
        result_df = find_nearest_neighbours(
            table(spark, queries),
            table(spark, points),
            7,
            "euclidean",
            2.0,
            300,
            limits,
        )
        return rows(
            result_df.selectExpr("id", "neighbours.id AS ids", "neighbours.distance")
        )

    actual = search(SearchLimits())
    assert actual == search(DENSE_CELLS_LIMITS)
    distances = np.array([neighbour_distances for *_, neighbour_distances in actual])
    exact_distances = np.sort(brute_force.pairwise_distances(queries, points), axis=1)[
        :, :7
    ]
    assert (distances <= 2 * exact_distances + 1e-9).all()
    assert 0.9 < (distances <= exact_distances[:, -1:]).mean() < 1


def test_partitioned_search_is_exact_on_model_features(spark, data_dir):
    features_pdf = (
        run_statement("model_features", data_dir)
        .to_pandas()
        .sort_values(["area_id", "fecha"])
    )
    values = features_pdf[list(MODEL_FEATURES)].to_numpy()
    values = (values - values.mean(axis=0)) / values.std(axis=0).clip(1e-9)
    points = values[features_pdf.split == "train"]
    queries = values[features_pdf.split != "train"][::4]
    limits = SearchLimits(broadcast_points=0, task_points=300)
    result_df = find_nearest_neighbours(
        table(spark, queries), table(spark, points), 3, "manhattan", limits=limits
    )
    expected = brute_force.pairwise_distances(queries, points, "manhattan").argsort(
        axis=1, kind="stable"
    )[:, :3]
    assert rows(result_df.selectExpr("id", "neighbours.id AS ids")) == list(
        enumerate(expected.tolist())
    )


def test_weighted_voting_rules(spark):
    neighbour_lists = [
        [(1.0, 2), (4.0, 0), (4.0, 0)],
        [(0.0, 2), (0.0, 1), (0.001, 2)],
        [(1.0, 2), (2.0, 1), (2.0, 1)],
        [(1e12, 2)],
    ]
    neighbours_df = create_local_dataframe(
        spark,
        enumerate(neighbour_lists),
        "id int, neighbours array<struct<distance double, target int>>",
    )
    assert rows(
        predict_by_weighted_vote(neighbours_df), "id", "predicted", "vote_share"
    ) == [(0, 2, 2 / 3), (1, 1, 0.5), (2, 1, 0.5), (3, 2, 1.0)]
