"""Metadata tables with atomic updates that stay consistent if a job is interrupted."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskfusion.session import create_local_dataframe
from riskfusion.storage import list_names_with_prefix, touch, write_table

_SLOTS = ("even", "odd")
_VERSION_MARKER_PREFIX = "_version-"


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully overwritten, possibly with rows derived from itself. It starts empty, at version 0.

    Writes alternate between two directories, and a version is committed once its marker file exists. The current
    version is never modified, so an interrupted write has no effect. Only one job may write at a time.
    """

    spark: SparkSession
    path: str
    schema: str

    def version(self) -> int:
        return self._current()[0]

    def read(self) -> DataFrame:
        """Read the current version. The result survives one ``replace`` call and is invalidated by the second."""
        version, slot = self._current()
        if not version:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{slot}")

    def replace(self, rows: DataFrame, increment: int = 1) -> None:
        """Overwrite the table with ``rows`` and advance the version by ``increment``."""
        version, slot = self._current()
        directory = f"{self.path}/{_SLOTS[slot == _SLOTS[0]]}"
        write_table(rows, directory)
        touch(self.spark, f"{directory}/{_VERSION_MARKER_PREFIX}{version + increment}")

    def _current(self) -> tuple[int, str]:
        markers = (
            (name, slot)
            for slot in _SLOTS
            for name in list_names_with_prefix(
                self.spark, f"{self.path}/{slot}", _VERSION_MARKER_PREFIX
            )
        )
        return max(
            (
                (int(name.removeprefix(_VERSION_MARKER_PREFIX)), slot)
                for name, slot in markers
            ),
            default=(0, _SLOTS[0]),
        )
