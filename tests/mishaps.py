"""Simulate cluster conditions that do not occur in local mode: task retries and unmounted storage."""

import inspect
from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import GroupedData, PandasCogroupedOps
from pyspark.sql.classic.dataframe import DataFrame

from riskfusion import storage
from riskfusion.shared_files import SharedFiles


def simulate_task_retries(monkeypatch: pytest.MonkeyPatch) -> None:
    """Simulate executor loss by running each partition or grouped Arrow UDF twice and discarding the first result.

    Files written by the first attempt are left in place. Both attempts on a partition must produce the same output,
    since downstream tasks may have read part of either. A group's rows are reversed on retry, because row order is not
    guaranteed when shuffle data is refetched.
    """

    def wrap_partition_udf(udf: Callable) -> Callable:
        def run_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffered_batches = list(batches)
            first_output, retry_output = (
                list(udf(iter(buffered_batches))) for _ in range(2)
            )
            if first_output != retry_output:
                raise AssertionError(f"two attempts of {udf} differ")
            yield from retry_output

        return run_twice

    def wrap_grouped_iterator_udf(udf: Callable) -> Callable:
        def run_twice(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            buffered_batches = list(batches)
            list(udf(key, iter(buffered_batches)))
            yield from udf(key, (batch[::-1] for batch in reversed(buffered_batches)))

        return run_twice

    def wrap_grouped_udf(udf: Callable) -> Callable:
        if inspect.isgeneratorfunction(udf):
            return wrap_grouped_iterator_udf(udf)

        def run_twice(*args: pa.Table | tuple) -> pa.Table:
            udf(*args)
            return udf(
                *(
                    arg[::-1] if isinstance(arg, pa.Table) and len(arg) else arg
                    for arg in args
                )
            )

        # Spark inspects the signature to decide whether to pass the grouping key.
        run_twice.__signature__ = inspect.signature(udf)
        return run_twice

    def patch_method(target_class: type, name: str, wrap_udf: Callable) -> None:
        original_method = getattr(target_class, name)
        monkeypatch.setattr(
            target_class,
            name,
            lambda self, udf, schema: original_method(self, wrap_udf(udf), schema),
        )

    patch_method(DataFrame, "mapInArrow", wrap_partition_udf)
    patch_method(GroupedData, "applyInArrow", wrap_grouped_udf)
    patch_method(PandasCogroupedOps, "applyInArrow", wrap_grouped_udf)


def simulate_object_store(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make tasks access index files through a file system without memory-mapping support, like an object store."""

    class UnmountedSharedFiles(SharedFiles):
        def _location(self) -> tuple[fs.FileSystem, str]:
            file_system, folder = SharedFiles._location(self)
            return fs.SubTreeFileSystem("/", file_system), folder.lstrip("/")

    monkeypatch.setattr(storage, "SharedFiles", UnmountedSharedFiles)
