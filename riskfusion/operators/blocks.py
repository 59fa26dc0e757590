"""Sums of array-valued functions over all rows of a DataFrame, as needed in each iteration of model fitting."""

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.storage import checkpoint

# Maximum number of task results to merge in one step. Beyond that, they are merged by tree aggregation.
FAN_IN = 64


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert a non-empty Arrow array column to a matrix, by default with one row per array."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(-1, width or len(values) // len(vectors))


class Blocks:
    """Vectors of a fixed ``width`` that tasks process as dense matrices. A DataFrame row may hold several vectors."""

    def __init__(self, df: DataFrame, vector_col: Column | str, width: int) -> None:
        self._vectors = df.select(vector_col).toDF("values")
        self._width = width
        self._n_tasks = self._vectors.rdd.getNumPartitions()

    def packed(self) -> "Blocks":
        """Pack each batch of vectors into one row and checkpoint, so that later passes avoid per-row overhead."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.record_batch(
                    {"values": [as_matrix(batch["values"], 1).ravel()]}
                )

        return Blocks(
            checkpoint(self._vectors.mapInArrow(pack_batches, "values array<double>")),
            "values",
            self._width,
        )

    def total(self, map_func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``map_func(matrix)`` over all blocks, or an empty array if there are none.

        The size of ``map_func``'s result must not depend on the number of rows.
        """
        return self.reduce(map_func, np.add)

    def reduce(
        self,
        map_func: Callable[[np.ndarray], np.ndarray],
        reduce_func: Callable[..., np.ndarray],
    ) -> np.ndarray:
        """Like ``total``, but merge flattened results with any associative and commutative ``reduce_func``."""
        width, schema = self._width, "total array<double>"

        def reduce_to_batch(results: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
            results = iter(results)
            if (first := next(results, None)) is not None:
                yield pa.record_batch(
                    {
                        "total": [
                            functools.reduce(reduce_func, results, first).astype(float)
                        ]
                    }
                )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_to_batch(
                map_func(as_matrix(batch["values"], width)).ravel()
                for batch in batches
                if len(batch)
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_to_batch(
                partial.values.to_numpy()
                for batch in batches
                for partial in batch["total"]
            )

        partials_df, n_tasks = (
            self._vectors.mapInArrow(aggregate_partition, schema),
            self._n_tasks,
        )
        while n_tasks > FAN_IN:
            n_tasks = -(-n_tasks // FAN_IN)
            repartitioned_df = partials_df.withColumn(
                "task", F.spark_partition_id()
            ).repartitionById(n_tasks, "task")
            partials_df = repartitioned_df.mapInArrow(merge_partials, schema)
        return functools.reduce(
            reduce_func,
            [np.array(row.total) for row in partials_df.collect()] or [np.empty(0)],
        )
