"""Storage for checkpoints, output tables and reports, on a shared file system that survives executor loss."""

import atexit
import gc
import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskfusion.session import map_concurrently
from riskfusion.shared_files import SharedFiles

CHECKPOINT_SETTING = "spark.checkpoint.dir"
REPORT_PREVIEW_ROWS = 40
# Below this row count, freeing shuffle files is not worth the GC pause.
MIN_ROWS_FOR_SHUFFLE_CLEANUP = 20_000

# Override session defaults so that an overwrite replaces all partitions and a successful write creates _SUCCESS.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Small row groups, with size checks from the first row, limit task memory even when a row is several megabytes.
SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Matches marker files, checksums and files that are still being copied.
_NON_DATA_FILE_PATTERN = re.compile(r"^\.|^_[^=]*$|\._COPYING_$")

log = logging.getLogger(__name__)
_folder_lock = threading.Lock()
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_scratch_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_scratch_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="riskfusion-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. PySpark has no public API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists, on any file system that Spark can read."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the folder ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_names_with_prefix(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the entry names starting with ``prefix`` in a small folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    names = (
        (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if exists(spark, folder)
        else ()
    )
    return [name for name in names if name.startswith(prefix)]


def list_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield the data files that Spark would read at ``path``, relative to its parent folder.

    The file system paginates the listing, so the full list is never held in memory.
    """
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)

    def walk(status: object, name: str) -> Iterator[str]:
        if not status.isDirectory():
            yield name
            return
        children = fs.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if not _NON_DATA_FILE_PATTERN.search(
                child_name := child.getPath().getName()
            ):
                yield from walk(child, f"{name}/{child_name}")

    if fs.exists(hadoop_path):
        yield from walk(fs.getFileStatus(hadoop_path), hadoop_path.getName())


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back, so that downstream steps do not recompute it."""
    df.write.options(**WRITE_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def get_shared_files(spark: SparkSession, folder: str) -> SharedFiles:
    """Create ``folder`` if needed and return a ``SharedFiles`` with the fully qualified URI that tasks use."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return SharedFiles(fs.makeQualified(hadoop_path).toUri().toASCIIString())


class Scratch:
    """A unique subfolder of the shared folder for one computation's intermediate tables.

    The folder is private to this instance. When used as a context manager, the instance deletes it on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = f"{_temporary_folder.get() or get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = _get_hadoop_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique, unused path in the scratch folder."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as a Parquet table in the scratch folder and read it back."""
        path = self.new_path()
        df.write.options(**SCRATCH_OPTIONS).parquet(
            path, partitionBy=list(partition_by)
        )
        return self._spark.read.schema(df.schema).parquet(path)

    def files(self) -> SharedFiles:
        """Create a subfolder for files that tasks write directly."""
        return get_shared_files(self._spark, self.new_path())


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as compressed Parquet for column pruning and cheap counts."""
    return Scratch(df.sparkSession).store(df)


@contextmanager
def temporary_storage(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables and index files created in the context, including by its concurrent steps.

    Data stored inside the context must not be read after it exits.
    """
    with Scratch(spark) as scratch:
        token = _temporary_folder.set(scratch.new_path())
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def clean_up_shuffle_files(spark: SparkSession, n_rows: int) -> None:
    """Trigger cleanup of unreferenced shuffle files after a step on ``n_rows`` rows, if it was large enough.

    Spark only detects them during driver garbage collection, which rarely runs on a mostly idle driver.
    """
    if n_rows >= MIN_ROWS_FOR_SHUFFLE_CLEANUP:
        gc.collect()
        spark._jvm.System.gc()


class JobOutput:
    """A job's output folder, with tables at the root, reports under ``reports`` and models under ``models``.

    If no folder is given, each run gets a unique one inside the shared folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def model_path(self, name: str) -> str:
        return self.path(f"models/{name}")

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table ``name`` and read it back."""
        log.info("writing %s", self.path(name))
        return write_table(df, self.path(name), partition_by)

    def report(self, **reports: DataFrame) -> None:
        """Overwrite the named report tables concurrently and log a preview of each."""

        def write_report(name: str) -> None:
            report_df = self.table(f"reports/{name}", reports[name])
            if log.isEnabledFor(logging.INFO):
                log.info(
                    "%s\n%s",
                    name,
                    report_df.limit(REPORT_PREVIEW_ROWS)
                    .toPandas()
                    .to_string(index=False),
                )

        map_concurrently(self.spark, write_report, reports)
