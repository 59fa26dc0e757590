"""Distributed connected components using alternating star operations (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfusion.llm.batches import iter_group_aligned_batches
from riskfusion.operators.lookup import Lookup
from riskfusion.storage import Scratch

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_BATCH = 500_000


def compute_local_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return edges from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``root``. Root nodes are omitted.

    ``edges`` point from a ``node`` to a smaller ``parent``. Each iteration contracts edges locally within a task, then
    points every edge at its parent's smallest parent, so even long chains converge in O(log n) iterations. High-degree
    nodes are parents, and edges are never grouped by parent, which avoids skew. Every iteration is materialized, so
    losing an executor recomputes at most one.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_local_star_edges(*batch)
            for batch in iter_group_aligned_batches(batches, EDGES_PER_BATCH)
        )

    while True:
        stars = scratch.store(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(contract, EDGE_SCHEMA)
        )
        parents = scratch.store(
            stars.groupBy(F.col("node").alias("key")).agg(
                F.min("parent").alias("value"), F.max("parent").alias("last")
            )
        )
        with_grandparents = Lookup(parents).attach(
            stars, F.col("parent"), "grandparent", F.col("node")
        )
        unconverged = with_grandparents.filter("grandparent IS NOT NULL").select("node")
        if unconverged.union(parents.filter("value != last").select("key")).isEmpty():
            return parents.select(
                F.col("key").alias("node"), F.col("value").alias("root")
            )
        edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
