"""Near-duplicate search over 64-bit fingerprints, pruned by Hamming distances to pivot fingerprints.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their
Hamming distance. A pair is pruned if that bound exceeds the threshold for any pivot, and the exact distance is computed
only for the remaining candidates.

The same bound determines partitioning. The bits are split into ``max_distance + 1`` bands, and pivot distances are
computed per band. A near-duplicate pair is identical in at least one band, so its pivot distances there are equal.
Each band's distance vector is therefore a shuffle key, a *cell*, and pairs that share no cell are never compared.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.llm.batches import iter_group_aligned_batches
from riskfusion.llm.components import EDGE_SCHEMA, compute_local_star_edges
from riskfusion.operators.lookup import Lookup
from riskfusion.storage import Scratch

N_BITS = 64
N_PIVOTS = 24
PIVOT_SEED = 42
CELL_ROWS = 512
ROWS_PER_BATCH = 10_000


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    max_cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return edges over distinct ``fingerprint`` values with the same connectivity as all pairs within ``max_distance`` bits.

    Each task emits a spanning forest of its matches, so large clusters do not produce a quadratic number of edges.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must be from 0 to {N_BITS - 1}")
    pivots = np.random.default_rng(PIVOT_SEED).integers(
        0, 1 << N_BITS, N_PIVOTS, np.uint64
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, hashes in iter_group_aligned_batches(batches, ROWS_PER_BATCH):
            yield compute_local_star_edges(
                *hashes[
                    _find_near_pairs(
                        cells, hashes.view(np.uint64), pivots, max_distance
                    )
                ]
            )

    assignments = reduce(
        DataFrame.union,
        _cells(fingerprints, pivots, max_distance + 1, max_cell_rows, scratch),
    )
    return (
        assignments.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_partition_edges, EDGE_SCHEMA)
    )


def _cells(
    fingerprints: DataFrame,
    pivots: np.ndarray,
    n_bands: int,
    max_cell_rows: int,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``cell`` and ``fingerprint`` in which every near-duplicate pair shares a cell of bounded size.

    The pairs a cell must cover differ only outside its band. Cells with more than ``max_cell_rows`` rows are therefore
    split recursively on the remaining (``free``) bits, until too few bits are left to split on.
    """
    rows = fingerprints.select(
        "fingerprint", F.lit(0).alias("cell"), F.col("fingerprint").alias("free")
    )
    n_free_bits = N_BITS
    while True:
        width = n_free_bits // n_bands
        bands = (
            _assign_cell(pivots, start, width)
            for start in range(0, n_bands * width, width)
        )
        rows = rows.select("fingerprint", F.inline(F.array(*bands)))
        n_free_bits = n_free_bits - width
        sizes = rows.groupBy(F.col("cell").alias("key")).agg(
            F.count("*").alias("value")
        )
        if (
            n_free_bits < n_bands
            or (
                oversized := scratch.store(sizes.filter(F.col("value") > max_cell_rows))
            ).isEmpty()
        ):
            yield rows.select("cell", "fingerprint")
            return
        flagged = scratch.store(
            Lookup(oversized).attach(rows, F.col("cell"), "crowd", F.col("fingerprint"))
        )
        yield flagged.filter("crowd IS NULL").select("cell", "fingerprint")
        rows = flagged.filter("crowd IS NOT NULL")


def _assign_cell(pivots: np.ndarray, start: int, width: int) -> Column:
    """Hash the pivot distances over ``width`` free bits from ``start`` into a cell, and return it with the remaining bits."""
    band_mask = np.uint64((1 << width) - 1 << start).view(np.int64)
    distances = ", ".join(
        f"bit_count((free ^ {pivot}L) & {band_mask}L)"
        for pivot in pivots.view(np.int64)
    )
    high_bits = (
        f"shiftleft(shiftrightunsigned(free, {start + width}), {start})"
        if start + width < N_BITS
        else "0L"
    )
    return F.struct(
        F.expr(f"xxhash64(cell, {start}, {distances})").alias("cell"),
        F.expr(f"{high_bits} | (free & {(1 << start) - 1}L)").alias("free"),
    )


def _find_near_pairs(
    cells: np.ndarray, hashes: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a (2, n) index array of the near-duplicate pairs within each run of equal ``cells``."""
    pivot_distances = np.bitwise_count(pivots[:, None] ^ hashes).astype(np.int8)
    pairs = [np.empty((2, 0), np.intp)]
    active = np.arange(len(cells))
    n_after = np.searchsorted(cells, cells, side="right") - active - 1
    for offset in range(1, n_after.max() + 1):
        left = active = active[n_after[active] >= offset]
        for distances in pivot_distances:
            left = left[
                np.abs(distances[left] - distances[left + offset]) <= max_distance
            ]
        left = left[
            np.bitwise_count(hashes[left] ^ hashes[left + offset]) <= max_distance
        ]
        pairs.append(np.stack([left, left + offset]))
    return np.hstack(pairs)
