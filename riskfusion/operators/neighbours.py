"""A k-nearest-neighbour join backed by an index that is built once and reused across queries and distance metrics.

A small point set is broadcast as one cell, and the queries are not shuffled. Otherwise the points are partitioned by a
k-d tree, and each leaf's points are stored as cells in the shared directory. The queries are shuffled once to
co-locate nearby ones. Each task first searches the leaves containing its queries, which bounds the distance to each
query's k-th neighbour, and then reads only the blocks of other leaves that fall within a bound.
"""

import math
import threading
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.operators.blocks import as_matrix
from riskfusion.operators.cells import pack_cell, search_cell, tie_breaking
from riskfusion.operators.cleaning import dedupe_first
from riskfusion.operators.search import (
    METRICS,
    KdTree,
    DistanceMetric,
    clearest_axis,
    build_kd_tree,
    merge_k_smallest,
    pad_radius,
    widest_axis,
)
from riskfusion.operators.splits import bounded_sample
from riskfusion.session import repartition_for_parallelism
from riskfusion.storage import Scratch

SAMPLE_PER_LEAF = 50
MAX_LEAVES = 10_000


@dataclass(frozen=True)
class SearchLimits:
    """Size limits that control how the work is partitioned. They never affect the search results.

    A cell has about ``task_points`` points. A task holds about ``task_queries`` queries and parts of one cell at a
    time, and reads each block once for all those queries. Every executor core runs one task, so each task is kept to a
    few hundred megabytes.
    """

    broadcast_points: int = 250_000
    task_points: int = 100_000
    task_queries: int = 30_000
    leaves: int = MAX_LEAVES


class NeighbourIndex:
    """An index over the ``point`` coordinate arrays of ``points_df``, for searches of up to ``max_k`` neighbours.

    The first search builds the index, scanning ``points_df`` more than once. Later searches reuse it from any thread.

    Searches are exact unless ``slack`` is above 1. The points are then partitioned into leaves of about
    ``leaf_size``, and a query prunes every leaf that could improve on the k-th distance in its own leaf by no more
    than that factor. The same rule applies at any size: if all points fit in one leaf, nothing is pruned.
    """

    def __init__(
        self,
        points_df: DataFrame,
        max_k: int,
        slack: float = 1.0,
        leaf_size: int = 100_000,
        limits: SearchLimits = SearchLimits(),
    ) -> None:
        self.points, self.max_k = points_df, max_k
        self._slack = slack
        self._leaf_points = leaf_size
        self._limits = limits
        self._lock = threading.Lock()
        self._is_built = False
        self._cells = None

    def search(
        self, queries_df: DataFrame, k: int, metric: str = "euclidean"
    ) -> DataFrame:
        """Add ``neighbours`` to each query: the ``k`` points nearest to its ``point``, or all if there are fewer.

        Each neighbour is a struct of its ``distance``, rounded to nine decimals, and the point's other columns.
        Neighbours are sorted by distance, with ties broken by the non-nested columns in schema order.
        """
        if k > self.max_k:
            raise ValueError(
                f"this index keeps {self.max_k} copies of a point, too few for {k} neighbours"
            )
        result_type = f"array<struct<distance double, {self.points.drop('point').schema.toNullable().toDDL()}>>"
        if (cells := self._built()) is None:
            return queries_df.withColumn("neighbours", F.array().cast(result_type))
        distance_metric = METRICS[metric]
        batch_size = self._limits.task_queries

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch(batches, batch_size):
                yield batch.append_column(
                    "neighbours",
                    cells.nearest(as_matrix(batch["point"]), k, distance_metric),
                )
            pa.default_memory_pool().release_unused()

        partitioned_df = (
            repartition_for_parallelism(queries_df)
            if len(cells.tree.leaves()) == 1
            else _repartition_by_locality(queries_df, cells.tree, batch_size)
        )
        return partitioned_df.mapInArrow(
            search_partition,
            f"{queries_df.schema.toNullable().toDDL()}, neighbours {result_type}",
        )

    def _built(self) -> "_Cells | None":
        with self._lock:
            if not self._is_built:
                self._cells, self._is_built = self._build(), True
        return self._cells

    def _build(self) -> "_Cells | None":
        n_points = self.points.count()
        limits = self._limits
        if n_points == 0:
            return None
        if self._slack > 1 and n_points > self._leaf_points:
            n_leaves = min(MAX_LEAVES, n_points // self._leaf_points + 1)
            slack = self._slack
        elif n_points > limits.broadcast_points:
            n_leaves = min(limits.leaves, n_points // limits.task_points + 2)
            slack = 1.0
        else:
            return _broadcast_cell(self.points, self.max_k)
        sample_df = bounded_sample(
            self.points, self.points.columns, SAMPLE_PER_LEAF * n_leaves, n_points
        )
        # In approximate search, pruning depends on a query's own leaf, so no leaf should be far below the target size.
        axis_scorer = widest_axis if slack > 1 else clearest_axis
        tree, _ = build_kd_tree(
            as_matrix(sample_df.select("point").toArrow()["point"]),
            SAMPLE_PER_LEAF,
            axis_scorer,
        )
        return _Cells(
            tree, _store_cells(self.points, tree, self.max_k, limits.task_points), slack
        )


def find_nearest_neighbours(
    queries_df: DataFrame,
    points_df: DataFrame,
    k: int,
    metric: str = "euclidean",
    slack: float = 1.0,
    leaf_size: int = 100_000,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Build a single-use ``NeighbourIndex`` and search it."""
    return NeighbourIndex(points_df, k, slack, leaf_size, limits).search(
        queries_df, k, metric
    )


@dataclass(frozen=True)
class _Cells:
    """The executor-side view of an index: the k-d tree and a function that opens each leaf's cells."""

    tree: KdTree
    of_leaf: Callable[[int], Iterable[pa.NativeFile]]
    slack: float = 1.0

    def nearest(
        self, queries: np.ndarray, k: int, metric: DistanceMetric
    ) -> pa.ListArray:
        query_leaves = self.tree.leaf_of(queries)
        distances = np.full((len(queries), k), np.inf)
        candidates = []

        def search_leaf(leaf: int, query_indices: np.ndarray) -> None:
            for cell in self.of_leaf(leaf) if len(query_indices) else ():
                with cell:
                    local_indices, matches = search_cell(
                        cell,
                        queries[query_indices],
                        distances[query_indices, -1],
                        k,
                        metric,
                    )
                if len(local_indices):
                    merge_k_smallest(
                        distances,
                        query_indices[local_indices],
                        matches["distance"].to_numpy(),
                    )
                    candidates.append(
                        matches.append_column("_query", [query_indices[local_indices]])
                    )
                if sum(map(len, candidates)) > 2 * distances.size:
                    candidates[:] = [_take_nearest_per_query(candidates, distances)]

        for leaf in np.unique(query_leaves):
            search_leaf(leaf, np.flatnonzero(query_leaves == leaf))
        pruning_radius = distances[:, -1] / self.slack

        def get_search_radius(query_indices: np.ndarray) -> np.ndarray:
            return pad_radius(
                np.minimum(pruning_radius[query_indices], distances[query_indices, -1])
            )

        for leaf, query_indices in self.tree.leaves_near(
            queries, metric, get_search_radius
        ):
            search_leaf(leaf, query_indices[query_leaves[query_indices] != leaf])
        ranked = (
            candidates[0]
            if len(candidates) == 1
            else _take_nearest_per_query(candidates, distances)
        )
        offsets = np.searchsorted(
            ranked["_query"].to_numpy(), np.arange(len(queries) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, ranked.drop_columns("_query").to_struct_array().combine_chunks()
        )


def _take_nearest_per_query(found: list[pa.Table], distances: np.ndarray) -> pa.Table:
    """Return the k nearest rows of ``found`` per ``_query``, sorted, given each query's k smallest ``distances``."""
    n_queries, k = distances.shape
    candidates = [
        table.filter(
            table["distance"].to_numpy() <= distances[table["_query"].to_numpy(), -1]
        )
        for table in found
    ]
    ranked = tie_breaking(pa.concat_tables(candidates), ["_query"])
    query_indices = ranked["_query"].to_numpy()
    return ranked.filter(
        np.arange(len(query_indices))
        - np.searchsorted(query_indices, np.arange(n_queries))[query_indices]
        < k
    )


def _rebatch(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``n_rows`` rows. Larger batches amortize each block read over more queries.

    Partitions are sized from a sample, so many are slightly oversized. The last batch may be up to 25% larger, because
    a separate batch for those few rows would read most blocks again.
    """
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        while n_buffered > n_rows + n_rows // 4:
            combined = pa.concat_batches(buffered) if len(buffered) > 1 else buffered[0]
            yield combined[:n_rows]
            buffered = [combined[n_rows:]]
            n_buffered = n_buffered - n_rows
    if n_buffered:
        yield pa.concat_batches(buffered)


def _broadcast_cell(points_df: DataFrame, max_k: int) -> _Cells:
    points_table = points_df.toArrow()
    cell_broadcast = points_df.sparkSession.sparkContext.broadcast(
        pack_cell(points_table, max_k).to_pybytes()
    )
    single_leaf_tree, _ = build_kd_tree(
        as_matrix(points_table["point"]), len(points_table)
    )
    return _Cells(
        single_leaf_tree, lambda _leaf: [pa.BufferReader(cell_broadcast.value)]
    )


def _store_cells(
    points_df: DataFrame, tree: KdTree, max_k: int, points_per_cell: int
) -> Callable[[int], Iterable[pa.NativeFile]]:
    """Write each leaf's points, fit the tree's bounding boxes to them, and return a function that opens a leaf's cells.

    The tree is built from a sample, so a leaf can be too large for one task. It is then hash-partitioned into cells.
    """
    spark = points_df.sparkSession
    files = Scratch(points_df.sparkSession).files()

    def write_cell(key: tuple, cell: pa.Table) -> pa.Table:
        filename = "{}-{}.arrow".format(*key)
        files.write(filename, pack_cell(cell.drop_columns(["_leaf", "_cell"]), max_k))
        coords = as_matrix(cell["point"])
        metadata = pa.table(
            {
                "leaf": [key[0]],
                "name": [filename],
                "low": [coords.min(axis=0)],
                "high": [coords.max(axis=0)],
            }
        )
        pa.default_memory_pool().release_unused()
        return metadata

    with Scratch(spark) as scratch:
        with_leaf_df = points_df.withColumn("_leaf", _leaf_id_column(tree))
        leaf_counts = dict(with_leaf_df.groupBy("_leaf").count().collect())
        if oversized_leaves := [
            leaf for leaf, count in leaf_counts.items() if count > 2 * points_per_cell
        ]:
            # No split can separate duplicates of a point, but only the first max_k of them can be neighbours.
            is_oversized = F.col("_leaf").isin(oversized_leaves)
            deduped_df = dedupe_first(
                with_leaf_df.filter(is_oversized),
                ["point"],
                points_df.drop("point").columns,
                max_k,
            )
            materialized_df = scratch.store(deduped_df)
            leaf_counts.update(materialized_df.groupBy("_leaf").count().collect())
            with_leaf_df = with_leaf_df.filter(~is_oversized).unionByName(
                materialized_df
            )
        n_cells = {
            leaf: math.ceil(count / points_per_cell)
            for leaf, count in leaf_counts.items()
        }
        n_cells_sql = ", ".join(
            str(n_cells.get(node, 1)) for node in range(len(tree.lower))
        )
        with_cell_df = with_leaf_df.withColumn(
            "_cell",
            F.pmod(F.hash(*points_df.columns), F.expr(f"array({n_cells_sql})[_leaf]")),
        )
        cell_groups = with_cell_df.repartition(
            sum(n_cells.values()), "_leaf", "_cell"
        ).groupBy("_leaf", "_cell")
        manifest = cell_groups.applyInArrow(
            write_cell, "leaf int, name string, low array<double>, high array<double>"
        ).collect()
    filenames = {leaf: [] for leaf in leaf_counts}
    corners = {leaf: [] for leaf in leaf_counts}
    for leaf, filename, *box in sorted(manifest):
        filenames[leaf].append(filename)
        corners[leaf] += box
    tree.fit_boxes(
        {
            leaf: (np.min(leaf_corners, axis=0), np.max(leaf_corners, axis=0))
            for leaf, leaf_corners in corners.items()
        }
    )
    return lambda leaf: map(files.open, filenames[leaf])


def _repartition_by_locality(
    queries_df: DataFrame, tree: KdTree, queries_per_task: int
) -> DataFrame:
    """Range-partition the queries evenly by leaf and position. A hot leaf or position spans several partitions."""
    n_partitions = max(
        math.ceil(queries_df.count() / queries_per_task),
        queries_df.sparkSession.sparkContext.defaultParallelism,
    )
    with_leaf_df = queries_df.withColumn("_leaf", _leaf_id_column(tree))
    partitioned_df = with_leaf_df.repartitionByRange(
        n_partitions, "_leaf", "point", F.hash(*queries_df.columns)
    )
    return partitioned_df.sortWithinPartitions("_leaf").drop("_leaf")


def _leaf_id_column(tree: KdTree) -> Column:
    """Return a column with the ID of the leaf containing each row's ``point``."""

    @F.arrow_udf("int")
    def find_leaf_ids(points: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(as_matrix(points)), pa.int32())

    return find_leaf_ids("point")
