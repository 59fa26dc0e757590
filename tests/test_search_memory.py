"""Test the per-task memory usage of nearest-neighbour search."""

import numpy as np
import pyarrow as pa

from riskfusion.operators import neighbours
from riskfusion.operators.cells import pack_cell, tie_breaking
from riskfusion.operators.search import METRICS, build_kd_tree


def test_batch_result_stays_under_32_mib_for_wide_neighbour_rows():
    points = np.random.default_rng(0).random((8, 15))
    cell = pack_cell(
        pa.table(
            {"id": range(8), "position": points.tolist(), "point": points.tolist()}
        ),
        6,
    )
    index = neighbours._Cells(
        build_kd_tree(points, 8)[0], lambda _leaf: [pa.BufferReader(cell)]
    )
    result = index.nearest(
        np.zeros((neighbours.SearchLimits().task_queries, 15)), 6, METRICS["euclidean"]
    )
    assert len(result.values) == 6 * len(result) and result.nbytes < 32 << 20


def test_candidate_buffer_stays_bounded_across_many_cells(monkeypatch):
    # Each cell is closer to the queries than the previous one, so every cell contributes candidates.
    cells = [
        pack_cell(pa.table({"id": [i, -i], "point": [[float(i)]] * 2}), 2)
        for i in range(40, 0, -1)
    ]
    queries, buffer_sizes = np.zeros((50, 1)), []
    monkeypatch.setattr(
        neighbours,
        "tie_breaking",
        lambda rows, by: buffer_sizes.append(len(rows)) or tie_breaking(rows, by),
    )
    index = neighbours._Cells(
        build_kd_tree(queries, 50)[0], lambda _leaf: map(pa.BufferReader, cells)
    )
    result = index.nearest(queries, 2, METRICS["euclidean"])
    assert (
        result.to_pylist()
        == [[{"distance": 1.0, "id": -1}, {"distance": 1.0, "id": 1}]] * 50
    )
    assert len(buffer_sizes) > 1 and max(buffer_sizes) <= 3 * len(result.values)
