"""Per-class feature moments, computed in one aggregation and reused for scaling, feature selection and naive Bayes."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STATISTICS = ("mean", "variance", "min", "max")


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no labelled rows."""


def compute_class_moments(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and per-feature mean, sample variance, min and max arrays by ``group_cols`` and ``target``."""
    vector = array_to_vector(F.expr(f"array({', '.join(features)})"))
    summary = Summarizer.metrics("count", *_STATISTICS).summary(vector).alias("summary")
    stat_cols = (
        vector_to_array(F.col(f"summary.{name}")).alias(name) for name in _STATISTICS
    )
    return (
        df.groupBy(*group_cols, "target")
        .agg(summary)
        .select(*group_cols, "target", "summary.count", *stat_cols)
    )


@dataclass(frozen=True)
class Moments:
    """Feature statistics as matrices, with a row per observed class and a column per feature. Variances use ddof=0."""

    features: tuple[str, ...]
    classes: tuple[int, ...]
    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    minima: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Moments":
        """Compute the per-class moments of ``df``."""
        return cls.from_records(features, compute_class_moments(df, features).collect())

    @classmethod
    def from_records(
        cls, features: Sequence[str], records: Iterable[Mapping]
    ) -> "Moments":
        """Build moments from ``compute_class_moments`` rows.

        Features that are constant within a class get an exact mean and zero variance, without floating-point error.
        """
        records = sorted(records, key=lambda record: record["target"])
        if not records:
            raise EmptyTrainingSetError("there are no labelled rows to fit on")
        counts = np.array([record["count"] for record in records])
        means, variances, minima, maxima = (
            np.array([record[name] for record in records]) for name in _STATISTICS
        )
        is_constant = minima == maxima
        variances = np.where(
            is_constant, 0.0, variances * ((counts - 1) / counts)[:, None]
        )
        classes = tuple(int(record["target"]) for record in records)
        return cls(
            tuple(features),
            classes,
            counts,
            np.where(is_constant, minima, means),
            variances,
            minima,
            maxima,
        )

    @property
    def n_rows(self) -> int:
        return int(self.counts.sum())

    @property
    def class_sizes(self) -> dict[int, int]:
        return dict(zip(self.classes, self.counts.tolist()))

    @property
    def minimum(self) -> np.ndarray:
        return self.minima.min(axis=0)

    @property
    def span(self) -> np.ndarray:
        return self.maxima.max(axis=0) - self.minimum

    @property
    def mean(self) -> np.ndarray:
        return np.where(
            self.span > 0, self.counts @ self.means / self.n_rows, self.minimum
        )

    @property
    def squares_within(self) -> np.ndarray:
        return self.counts @ self.variances

    @property
    def squares_between(self) -> np.ndarray:
        return self.counts @ (self.means - self.mean) ** 2

    @property
    def variance(self) -> np.ndarray:
        return (self.squares_within + self.squares_between) / self.n_rows

    def select(self, features: Sequence[str]) -> "Moments":
        """Return the moments for a subset of features, in the given order."""
        indices = [self.features.index(feature) for feature in features]
        matrices = (
            matrix[:, indices]
            for matrix in (self.means, self.variances, self.minima, self.maxima)
        )
        return Moments(tuple(features), self.classes, self.counts, *matrices)

    def scaled(self, offsets: Sequence[float], divisors: Sequence[float]) -> "Moments":
        """Return the moments after applying ``(x - offset) / divisor`` to each feature."""
        scaled_stats = {
            name: (getattr(self, name) - offsets) / divisors
            for name in ("means", "minima", "maxima")
        }
        return replace(
            self, variances=self.variances / np.square(divisors), **scaled_stats
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (key, ``target`` and feature columns) with their precomputed moments."""

    rows: DataFrame
    moments: Moments

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "TrainingSet":
        return cls(df, Moments.of(df, features))
