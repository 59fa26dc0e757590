"""Manifest of a store's data files, with min/max key, day and generation statistics for file pruning."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfusion.operators.cleaning import union_sources
from riskfusion.operators.ranking import forward_fill

# Size-tiered compaction: both the minimum number of files per merge and the size ratio between tiers.
MERGE_FILES = 4
FULL_FILE_ROWS = 2_000_000


@dataclass(frozen=True)
class Manifest:
    """File statistics: one row per ``file`` with ``n_rows`` and the min/max ``key``, ``day`` and ``generation``.

    Each filter returns a pruned manifest. Only the names of the remaining files are collected to the driver.
    """

    entries: DataFrame

    @staticmethod
    def schema(key_type: str) -> str:
        dtypes = {"key": key_type, "day": "date", "generation": "bigint"}
        return "file string, n_rows bigint, " + ", ".join(
            f"min_{n} {t}, max_{n} {t}" for n, t in dtypes.items()
        )

    @classmethod
    def of(cls, df: DataFrame, key: str, directory: str) -> "Manifest":
        """Build the manifest for a month-partitioned table in ``directory``, relative to the store root."""
        min_max_exprs = (
            agg_func(column).alias(f"{agg_func.__name__}_{name}")
            for name, column in (
                ("key", key),
                ("day", "day"),
                ("generation", "generation"),
            )
            for agg_func in (F.min, F.max)
        )
        file_stats = df.groupBy("_metadata.file_path").agg(
            F.count("*").alias("n_rows"), *min_max_exprs
        )
        relative_path = F.concat(
            F.lit(f"{directory}/"), F.substring_index("file_path", "/", -2)
        )
        return cls(file_stats.withColumn("file", relative_path).drop("file_path"))

    def files(self) -> list[str]:
        return sorted(file for (file,) in self.entries.select("file").collect())

    def spanning(self, name: str, lower: object, upper: object) -> "Manifest":
        """Select files whose min/max range for ``name`` overlaps ``[lower, upper]``."""
        return Manifest(
            self.entries.filter(
                (F.col(f"max_{name}") >= lower) & (F.col(f"min_{name}") <= upper)
            )
        )

    def on_days(self, days: Collection[date]) -> "Manifest":
        """Select files whose date range contains any of ``days``."""
        day_array = F.expr(
            f"CAST(array({', '.join(repr(day.isoformat()) for day in days)}) AS array<date>)"
        )
        contains_any_day = F.exists(
            day_array, lambda day: day.between(F.col("min_day"), F.col("max_day"))
        )
        return Manifest(self.entries.filter(contains_any_day))

    def holding(self, keys: DataFrame) -> "Manifest":
        """Select exactly the files whose key range contains a value from the single-column DataFrame ``keys``.

        An as-of join finds the largest key at or below each file's ``max_key``, so neither side has to be small. An old
        outlier key selects only its own file, not every file between it and the other keys.
        """
        if self.entries.isEmpty():
            return self
        lookup_keys = (
            keys.toDF("max_key").distinct().withColumn("latest", F.col("max_key"))
        )
        combined = union_sources([self.entries, lookup_keys])
        filled = forward_fill(
            combined, [], ["max_key", F.asc_nulls_first("file")], "latest"
        )
        return Manifest(filled.filter("latest >= min_key").drop("latest"))

    def mergeable(self) -> "Manifest":
        """Select compaction candidates: small files whose month and size tier has at least ``MERGE_FILES`` of them.

        Each merge therefore multiplies the file size, so a row is rewritten only a logarithmic number of times.
        """
        tier_window = Window.partitionBy(
            F.trunc("min_day", "month"), F.floor(F.log(float(MERGE_FILES), "n_rows"))
        )
        small_files = self.entries.filter(
            F.col("n_rows") < FULL_FILE_ROWS // MERGE_FILES
        )
        candidates = small_files.withColumn(
            "n_alike", F.count("*").over(tier_window)
        ).filter(F.col("n_alike") >= MERGE_FILES)
        return Manifest(candidates.drop("n_alike"))

    def replacing(self, files: Sequence[str], added: "Manifest") -> "Manifest":
        """Return a manifest with ``files`` removed and the entries of ``added`` appended."""
        return Manifest(
            self.entries.filter(~F.col("file").isin(*files)).unionByName(added.entries)
        )
