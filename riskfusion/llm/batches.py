"""Helpers for passing Arrow batches to the Python kernels used by the corpus operators."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskfusion.llm.frames import text_or_empty

# When every step is materialized, its shuffle files can be cleaned up as soon as it finishes.
# Small Arrow batches suit megabyte-sized rows.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# glibc mallopt parameter ids.
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3


def configure_worker_memory() -> None:
    """Configure this worker to retain up to 256 MB of freed memory and disable NumPy's huge page requests.

    Otherwise, a kernel processing arrays of tens of megabytes allocates fresh pages for nearly every array. On a
    virtual machine, that can take longer than the computation itself.
    """
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).mallopt(_MMAP_THRESHOLD, 32 << 20)
        ctypes.CDLL(None).mallopt(_TRIM_THRESHOLD, 256 << 20)
        np._core.multiarray._set_madvise_hugepage(False)


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def apply_text_kernel(
    kernel_factory: Callable[[], Callable[[bytes], object]], return_type: str
) -> Column:
    """Apply a kernel to the UTF-8 bytes of each row's text. The kernel is created once per task."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield pa.array([kernel(text.as_py()) for text in batch], arrow_type)

    # Mark the UDF nondeterministic so a filter on its result does not make Spark run the kernel twice.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(text_bytes())


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one at a time, for tables whose rows are too large to convert a whole batch at once."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        for index in range(len(batch)):
            yield {name: column[index].as_py() for name, column in columns.items()}


def iter_bundles(
    rows: Iterable[dict], column: str, target_size: int
) -> Iterator[list[dict]]:
    """Group consecutive rows into bundles, yielding each once the total ``column`` length reaches ``target_size``."""
    bundle, bundle_size = [], 0
    for row in rows:
        bundle.append(row)
        bundle_size += len(row[column]) + 1
        if bundle_size >= target_size:
            yield bundle
            bundle, bundle_size = [], 0
    if bundle:
        yield bundle


def iter_group_aligned_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[np.ndarray]:
    """Rebatch key-sorted integer (key, value) columns into roughly 2 x ``n_rows`` arrays without splitting a key."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= n_rows and (
            last_group_start := np.searchsorted(buffer[0], buffer[0, -1])
        ):
            yield buffer[:, :last_group_start]
            buffer = buffer[:, last_group_start:]
    if buffer.size:
        yield buffer
