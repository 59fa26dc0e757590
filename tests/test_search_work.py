"""Test the efficiency and correctness of pruning in exact nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from riskfusion.operators.cells import pack_cell, search_cell
from riskfusion.operators.search import METRICS
from tests import brute_force


def assert_exact(points, queries, k, metric_name, metric):
    vectors = pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1]).cast(
        pa.list_(pa.float64())
    )
    cell = pack_cell(pa.table({"id": np.arange(len(points)), "point": vectors}), k)
    _, result = search_cell(cell, queries, np.full(len(queries), np.inf), k, metric)
    expected = brute_force.pairwise_distances(queries, points, metric_name).argsort(
        axis=1, kind="stable"
    )[:, :k]
    assert result["id"].to_pylist() == expected.ravel().tolist()


@pytest.mark.parametrize("name", METRICS)
def test_points_with_different_flags_are_pruned_before_prefilter(name):
    rng, pair_counts = np.random.default_rng(0), []
    features = np.column_stack(
        [rng.random((30_020, 3)) < 0.1, rng.normal(size=(30_020, 4))]
    )
    points = features[:-20]
    queries = features[-20:] / 4
    queries[:, :3] = (1, 0, 0)

    def spy_prefilter(query_block, point_block, radii):
        pair_counts.append(len(query_block) * len(point_block))
        return METRICS[name].screen(query_block, point_block, radii)

    assert_exact(points, queries, 1, name, METRICS[name]._replace(screen=spy_prefilter))
    assert sum(pair_counts) < len(queries) * len(points) / 15


def test_search_skips_most_distance_computations_for_equidistant_points():
    # The first dimension dominates, so all points are at the same Chebyshev distance from the queries.
    points, queries = np.split(np.random.default_rng(0).random((40_010, 4)), [40_000])
    points[:, 0], queries[:, 0] = 0, 2
    metric, pair_counts = METRICS["chebyshev"], []
    spy_metric = metric._replace(
        norm=lambda diffs: pair_counts.append(len(diffs)) or metric.norm(diffs)
    )
    assert_exact(points, queries, 15, "chebyshev", spy_metric)
    assert sum(pair_counts) < len(queries) * len(points) / 20


@pytest.mark.parametrize("name", METRICS)
@pytest.mark.parametrize("k", [1, 15])
def test_search_is_exact_with_unseen_months_sparse_counts_and_outliers(name, k):
    rng, n = np.random.default_rng(1), 6060
    counts = rng.poisson(0.1, (n, 6)) * 3.3
    heavy_tailed = rng.standard_t(2, (n, 8)).round(1) / 3
    points, queries = np.split(
        np.column_stack(
            [rng.integers(0, 3, n) * 0.48, np.ones(n), counts, heavy_tailed]
        ),
        [6000],
    )
    queries[:, 0] += 1.44
    assert_exact(points, queries, k, name, METRICS[name])


def test_manhattan_search_is_exact_when_distances_span_entire_block():
    corners = (
        np.random.default_rng(2).random((340, 60)) < np.linspace(0, 1, 340)[:, None]
    )
    assert_exact(
        corners[:300] * 1.0, corners[300:] * 1.0, 290, "manhattan", METRICS["manhattan"]
    )
