"""Test the cheap prefilters that select candidate pairs for exact distance computation in nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from riskfusion.operators.cells import pack_cell, search_cell
from riskfusion.operators.search import DISTANCE_DECIMALS, METRICS


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(
    ("offset", "scale"),
    [(0, 1), (1e6, 1e-2), (1, 1e-7), (0, 1e-30), (0, 1e12), (0, 1e30)],
)
def test_prefilter_keeps_nearest_neighbours_at_any_magnitude(metric, offset, scale):
    points, queries = np.split(
        offset + scale * np.random.default_rng(0).normal(size=(1540, 5)).round(1),
        [1500],
    )
    cell = pack_cell(pa.table({"id": range(len(points)), "point": points.tolist()}), 4)
    _, result = search_cell(
        cell, queries, np.full(len(queries), np.inf), 4, METRICS[metric]
    )
    distances = np.array(
        [
            METRICS[metric].norm(query - points).round(DISTANCE_DECIMALS)
            for query in queries
        ]
    )
    assert (
        result["id"].to_pylist()
        == distances.argsort(axis=1, kind="stable")[:, :4].ravel().tolist()
    )


def test_manhattan_prefilter_returns_only_pairs_within_radius():
    points, queries = np.split(
        np.random.default_rng(0).integers(0, 9, (400, 24)).astype(np.float32), [300]
    )
    candidate_pairs = METRICS["manhattan"].screen(
        queries, points, np.full(len(queries), 55, np.float32)
    )
    expected_pairs = np.nonzero(np.abs(queries[:, None] - points).sum(axis=2) <= 55)
    assert len(expected_pairs[0]) and np.array_equal(candidate_pairs, expected_pairs)
