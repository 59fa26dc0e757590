"""Track a stream's input files in a ledger table instead of in driver memory.

Spark's built-in file source either keeps every file name it has seen in memory or skips files that look old. Here the
landing folder is listed page by page and anti-joined with the ledger. New files, regardless of modification time, are
split into file groups (the ``leg`` column), and each streaming query only tracks the files of one group.

Only the recent entries are rewritten when files are added. Once they reach a threshold, they are archived to an
immutable segment under ``volumes``, so the amount written per run does not grow with the stream's history.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.operators.ranking import add_row_numbers
from riskfusion.session import create_local_dataframe
from riskfusion.sources.tables import escape_glob
from riskfusion.sources.versioned import VersionedTable
from riskfusion.storage import (
    Scratch,
    exists,
    is_committed,
    list_files,
    touch,
    write_table,
)

FILES_PER_LEG = 10_000
VOLUME_ENTRIES = 100_000

_ENTRY_SCHEMA = "folder string, file string, leg bigint, lowest bigint, below bigint"


class FileGroup(NamedTuple):
    """A group of ``files`` under ``folder``. With an ordering column, it covers the range ``[lowest, below)``."""

    number: int
    folder: str
    files: list[str]
    lowest: int | None
    below: int | None


@dataclass(frozen=True)
class FileLedger:
    """The file ledger and per-group progress stored under ``path``. Its version equals the number of file groups."""

    spark: SparkSession
    path: str

    @property
    def _recent(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/ledger", _ENTRY_SCHEMA)

    @property
    def _volumes(self) -> str:
        return f"{self.path}/volumes"

    def admit(self, table_path: str, order: str | None = None) -> None:
        """Atomically register the table's new files as additional file groups.

        If ``order`` names an integer column, each group covers a range of it, so groups are ordered even if files are not.
        """
        parent, separator, _ = table_path.rstrip("/").rpartition("/")
        unarchived_entries = self._seal_if_full()
        with Scratch(self.spark) as scratch:
            pages = _paginate(
                (parent + separator, file)
                for file in list_files(self.spark, table_path)
            )
            listed_files = _union_pages(
                (
                    create_local_dataframe(
                        self.spark, page, "folder string, file string"
                    )
                    for page in pages
                ),
                scratch,
            )
            new_files = listed_files.join(
                self._entries(), ["folder", "file"], "left_anti"
            )
            if not (n_new := len(new_files.take(FILES_PER_LEG + 1))):
                return
            if n_new <= FILES_PER_LEG:
                assignments, n_groups = new_files.withColumn("leg", F.lit(0)), 1
            else:
                assignments, n_groups = _assign_file_groups(
                    _add_order_bounds(new_files, order, scratch)
                )
            new_entries = assignments.withColumn(
                "leg", F.col("leg") + self._recent.version()
            )
            self._recent.replace(
                unarchived_entries.unionByName(
                    new_entries, allowMissingColumns=True
                ).hint("rebalance"),
                n_groups,
            )

    def pending(self) -> Iterator[FileGroup]:
        """Yield the unfinished file groups in order, loading one at a time."""
        first_pending = n_groups = self._recent.version()
        while first_pending and not exists(
            self.spark, f"{self.progress_folder(first_pending - 1)}/_finished"
        ):
            first_pending -= 1
        for group_number in range(first_pending, n_groups):
            entries = self._entries().filter(F.col("leg") == group_number).collect()
            yield FileGroup(
                group_number,
                entries[0].folder,
                sorted({entry.file for entry in entries}),
                *entries[0][-2:],
            )

    def finish(self, file_group: FileGroup) -> None:
        touch(self.spark, f"{self.progress_folder(file_group.number)}/_finished")

    def progress_folder(self, group_number: int) -> str:
        return f"{self.path}/leg-{group_number}"

    def _entries(self) -> DataFrame:
        """Return all entries. Newly archived entries appear twice until more files are registered."""
        if not exists(self.spark, self._volumes):
            return self._recent.read()
        archived_entries = self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            self._volumes, recursiveFileLookup=True
        )
        return self._recent.read().union(archived_entries)

    def _seal_if_full(self) -> DataFrame:
        """Copy the recent entries to an archive segment if they reach the threshold, and return any not archived."""
        recent_entries = self._recent.read()
        version = self._recent.version()
        if not version or recent_entries.count() < VOLUME_ENTRIES:
            return recent_entries
        if not is_committed(self.spark, segment_path := f"{self._volumes}/{version}"):
            write_table(recent_entries, segment_path)
        return recent_entries.limit(0)


def _paginate(items: Iterable) -> Iterator[list]:
    """Yield pages of at most ``FILES_PER_LEG`` items. The first page is always yielded, even if empty."""
    items = iter(items)
    yield list(islice(items, FILES_PER_LEG))
    while page := list(islice(items, FILES_PER_LEG)):
        yield page


def _union_pages(pages: Iterator[DataFrame], scratch: Scratch) -> DataFrame:
    """Union all pages. Each page after the first is written to scratch storage before the next one is built."""
    first_page, path = next(pages), scratch.new_path()
    for page in pages:
        page.coalesce(1).write.parquet(path, mode="append")
    spark = first_page.sparkSession
    return (
        first_page.union(spark.read.schema(first_page.schema).parquet(path))
        if exists(spark, path)
        else first_page
    )


def _add_order_bounds(
    files: DataFrame, order: str | None, scratch: Scratch
) -> DataFrame:
    """Add each file's min and max of ``order`` as ``first`` and ``last``; null without ``order`` or for empty files."""
    if order is None:
        return files.withColumns(
            dict.fromkeys(["first", "last"], F.lit(None).cast("bigint"))
        )

    def compute_bounds(page: list) -> DataFrame:
        paths = (escape_glob(folder + file) for folder, file in page)
        order_values = files.sparkSession.read.schema(f"{order} bigint").parquet(*paths)
        bounds = order_values.groupBy(F.col("_metadata.file_name")).agg(
            F.min(order), F.max(order)
        )
        return bounds.toDF("name", "first", "last")

    # Same-named files in different folders share bounds. Wider bounds only cause more groups to open a file.
    file_bounds = _union_pages(
        map(compute_bounds, _paginate(files.toLocalIterator())), scratch
    )
    decoded_name = F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B"))).alias(
        "name"
    )
    merged_bounds = file_bounds.groupBy(decoded_name).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return files.withColumn("name", F.substring_index("file", "/", -1)).join(
        merged_bounds, "name", "left"
    )


def _assign_file_groups(files: DataFrame) -> tuple[DataFrame, int]:
    """Assign each file to every group (``leg``) its range overlaps, and return the assignments and group count."""
    numbered_files = add_row_numbers(files, [], ["first", "file"]).withColumn(
        "own", F.expr(f"(row_no - 1) div {FILES_PER_LEG}")
    )
    group_starts = [
        start
        for _, start in sorted(
            numbered_files.groupBy("own").agg(F.min_by("first", "row_no")).collect()
        )
    ]
    bounds = F.lit(group_starts).cast("array<bigint>")
    last_group = F.array_max(
        F.transform(
            bounds,
            lambda start, group_number: F.when(start <= F.col("last"), group_number),
        )
    )
    assignments = numbered_files.withColumn(
        "leg", F.explode(F.sequence("own", F.greatest("own", last_group)))
    )
    lower_bound, upper_bound = (
        F.get(bounds, (F.col("leg") + offset).cast("int")) for offset in (0, 1)
    )
    return assignments.select(
        "folder", "file", "leg", lower_bound.alias("lowest"), upper_bound.alias("below")
    ), len(group_starts)
