"""Cells, the storage unit of a neighbour index: a bounded number of points in small blocks, indexed by a k-d tree.

A cell is an Arrow file with one record batch per block and the tree in its schema metadata. It is sorted and
partitioned once, and a search reads the tree and then only the blocks that can contain a neighbour.
"""

import io
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskfusion.operators.blocks import as_matrix
from riskfusion.operators.search import KdTree, DistanceMetric, PointSet, build_kd_tree

BLOCK_POINTS = 1024


def tie_breaking(table: pa.Table, leading_cols: Sequence[str] = ()) -> pa.Table:
    """Sort by ``leading_cols``, breaking ties by the remaining non-nested columns in schema order."""
    tiebreak_cols = [
        field.name
        for field in table.schema
        if not pa.types.is_nested(field.type) and field.name not in leading_cols
    ]
    return table.sort_by(
        [(name, "ascending") for name in (*leading_cols, *tiebreak_cols)]
    )


def pack_cell(points: pa.Table, max_k: int) -> pa.Buffer:
    """Serialize a non-empty table with ``point`` coordinates as a cell for searches of up to ``max_k`` neighbours."""
    (ranked_batch,) = (
        tie_breaking(points)
        .append_column("_rank", [np.arange(len(points))])
        .combine_chunks()
        .to_batches()
    )
    tree, blocks = build_kd_tree(as_matrix(ranked_batch["point"]), BLOCK_POINTS)
    np.savez(tree_buffer := io.BytesIO(), **tree._asdict())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(
        sink, ranked_batch.schema.with_metadata({"tree": tree_buffer.getvalue()})
    ) as writer:
        for indices in blocks:
            # An oversized block holds duplicates of one point, of which only the first max_k can be neighbours.
            writer.write_batch(
                ranked_batch.take(
                    indices if len(indices) <= BLOCK_POINTS else indices[:max_k]
                )
            )
    return sink.getvalue()


def search_cell(
    cell: pa.NativeFile,
    queries: np.ndarray,
    radius: np.ndarray,
    k: int,
    metric: DistanceMetric,
) -> tuple[np.ndarray, pa.Table]:
    """Find each query's k nearest points within its radius. Return query indices and neighbour rows, in rank order.

    Each neighbour row has the ``distance`` and all of the point's columns except its coordinates.
    """
    reader, block_cache = pa.ipc.open_file(cell), {}
    tree = KdTree(**np.load(io.BytesIO(reader.schema.metadata[b"tree"])))
    leaves = tree.leaves()

    def load_block(leaf: int) -> tuple[np.ndarray, np.ndarray]:
        if leaf not in block_cache:
            block_cache[leaf] = reader.get_batch(np.searchsorted(leaves, leaf))
        ranks = block_cache[leaf]["_rank"].to_numpy()
        return ranks, block_cache[leaf]["point"].values.to_numpy(
            zero_copy_only=False
        ).reshape(len(ranks), -1)

    query_indices, neighbour_ranks, distances = PointSet(
        tree, load_block, k, metric
    ).nearest(queries, radius)
    candidates = pa.Table.from_batches(
        block_cache.values(), reader.schema.remove_metadata()
    ).drop_columns("point")
    neighbours = candidates.drop_columns("_rank").take(
        pc.index_in(neighbour_ranks, candidates["_rank"])
    )
    return query_indices, neighbours.add_column(0, "distance", [distances])
