"""Parquet tables that jobs update across runs. Every operation is safe to retry after an interruption."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfusion.functions.dates import is_date_in
from riskfusion.functions.text import any_of
from riskfusion.operators.cleaning import dedupe_first
from riskfusion.operators.splits import get_distinct_dates
from riskfusion.session import create_local_dataframe
from riskfusion.sources.manifest import FULL_FILE_ROWS, Manifest
from riskfusion.sources.versioned import VersionedTable
from riskfusion.storage import cached, is_committed, write_table

SEED_GENERATION = 0
# Broadcast the keys of batches up to this size, so that the stored keys are filtered without a shuffle.
BROADCAST_KEYS = 1_000_000
# Keys sharing a prefix form a range filter. Above MAX_KEY_RANGES ranges, the scan uses one overall min/max range.
KEY_PREFIX = 4
MAX_KEY_RANGES = 64
COMPACT_EVERY = 8


@dataclass(frozen=True, eq=False)
class EventStore:
    """An append-only event table with first-write-wins semantics per ``key``.

    Each load is a directory partitioned by the month of ``day`` and sorted by key. A manifest tracks min/max statistics
    per file, so incremental reads, date filters and key lookups open only the files that can match, with no directory
    listing. A load is committed once the manifest references it. Only one job may write at a time.

    Every few loads, small files are compacted into a directory visible only through the manifest. The original loads
    are left unchanged, so the store can also be read as a plain Parquet table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    day: Column

    def manifest(self) -> Manifest:
        """Return the store's current manifest."""
        return Manifest(self._contents.read())

    def read(self) -> DataFrame:
        """Read all rows, including their ``day`` and the ``generation`` that added them."""
        return self._rows(self.manifest().files())

    def on_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days."""
        return self._rows(self.manifest().on_days(days).files()).filter(
            is_date_in("day", days)
        )

    def of_generation(self, generation: int) -> DataFrame:
        """Read the rows added by ``generation``."""
        files = self.manifest().spanning("generation", generation, generation).files()
        return self._rows(files).filter(F.col("generation") == generation)

    def days_of(self, generation: int) -> list[date]:
        """Return the distinct days of the rows added by ``generation``."""
        return get_distinct_dates(self.of_generation(generation), "day")

    def near_keys(
        self, rows: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read candidate matches for the keys in ``rows``, pruned by file, key range and optionally ``days``."""
        keys = rows.select(self.key).dropna()
        key_str = F.col(self.key).cast("string")
        bounds = F.min(self.key).alias("lowest"), F.max(self.key).alias("highest")
        ranges = (
            keys.groupBy(F.length(key_str), F.substring(key_str, 1, KEY_PREFIX))
            .agg(*bounds)
            .take(MAX_KEY_RANGES + 1)
        )
        if len(ranges) > MAX_KEY_RANGES:
            ranges = keys.agg(*bounds).collect()
        if not ranges:
            return self._rows([])
        manifest = self.manifest().spanning(
            "key", min(r.lowest for r in ranges), max(r.highest for r in ranges)
        )
        predicate = any_of(F.col(self.key).between(r.lowest, r.highest) for r in ranges)
        if days is not None:
            manifest = manifest.on_days(days)
            predicate = predicate & is_date_in("day", days)
        return self._rows(manifest.holding(keys).files()).filter(predicate)

    def seed(self, rows: DataFrame) -> None:
        """Initialize the store with ``rows``, without deduplication. No-op if it is already initialized."""
        if not self._contents.version():
            self._commit(
                "load=",
                self._dated(rows, SEED_GENERATION).repartitionByRange(
                    "month", self.key
                ),
            )

    def append_new(
        self,
        rows: DataFrame,
        order: Sequence[str],
        generation: int = 1,
        days: Collection[date] | None = None,
    ) -> None:
        """Deduplicate ``rows`` by key, keeping the first by ``order``, and append those whose key is not yet stored.

        If existing rows with these keys can only fall on certain days, pass ``days`` to prune all other files.
        """
        with cached(rows):
            new_rows = dedupe_first(rows.dropna(subset=self.key), [self.key], order)
            if (
                self._contents.version()
                and (existing_rows := self.near_keys(rows, days)).inputFiles()
            ):
                if rows.count() <= BROADCAST_KEYS:
                    existing_rows = existing_rows.join(
                        F.broadcast(rows.select(self.key)), self.key, "left_semi"
                    )
                new_rows = new_rows.join(
                    existing_rows.select(self.key).distinct(), self.key, "left_anti"
                )
            # Rebalance to write few files per month, while splitting any month that is too large for one task.
            self._commit(
                "load=", self._dated(new_rows, generation).hint("rebalance", "month")
            )
        if self._contents.version() % COMPACT_EVERY == 0:
            self.compact()

    def compact(self) -> None:
        """Compact accumulated small files into files with non-overlapping key ranges."""
        if files := self.manifest().mergeable().files():
            rows = self._rows(files).withColumn("month", F.trunc("day", "month"))
            n_files = math.ceil(rows.count() / FULL_FILE_ROWS)
            self._commit(
                "_merged/load=",
                rows.repartitionByRange(n_files, "month", self.key),
                replaced=files,
            )

    @property
    def _contents(self) -> VersionedTable:
        key_type = self.schema[self.key].dataType.simpleString()
        return VersionedTable(
            self.spark, f"{self.path}/_manifest", Manifest.schema(key_type)
        )

    def _rows(self, files: Sequence[str]) -> DataFrame:
        schema = f"{self.schema.toNullable().toDDL()}, day date, generation bigint"
        if not files:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{file}" for file in files)
        )

    def _dated(self, rows: DataFrame, generation: int) -> DataFrame:
        with_day = rows.select(*self.schema.names, self.day.alias("day"))
        return with_day.withColumns(
            {
                "generation": F.lit(generation).cast("bigint"),
                "month": F.trunc("day", "month"),
            }
        )

    def _commit(
        self, prefix: str, rows: DataFrame, replaced: Sequence[str] = ()
    ) -> None:
        """Commit ``rows`` to a directory named after the next version, so a retry overwrites any partial output."""
        directory = f"{prefix}{self._contents.version() + 1}"
        written = write_table(
            rows.sortWithinPartitions("month", self.key),
            f"{self.path}/{directory}",
            ["month"],
        )
        if written.inputFiles():
            new_manifest = self.manifest().replacing(
                replaced, Manifest.of(written, self.key, directory)
            )
            self._contents.replace(new_manifest.entries.hint("rebalance"))


@dataclass(frozen=True)
class Snapshot:
    """A small table that is fully overwritten on each update, possibly with rows derived from itself.

    New rows are written to a staging directory first, so a complete copy always exists.
    """

    spark: SparkSession
    path: str

    @property
    def _staging(self) -> str:
        return f"{self.path}_staging"

    def read(self) -> DataFrame | None:
        """Read the snapshot, or return None if there is none yet. Completes any interrupted overwrite first."""
        if is_committed(self.spark, self.path):
            return self.spark.read.parquet(self.path)
        if is_committed(self.spark, self._staging):
            return write_table(self.spark.read.parquet(self._staging), self.path)
        return None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the snapshot with ``rows`` and return the written table."""
        return write_table(write_table(rows, self._staging), self.path)
