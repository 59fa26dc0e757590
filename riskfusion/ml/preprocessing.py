"""Scaling, feature selection and PCA. Each is fitted on training data and applied as a column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.numbers import sql_double
from riskfusion.ml.moments import Moments
from riskfusion.operators.blocks import Blocks
from riskfusion.session import create_local_dataframe

N_SELECTED_FEATURES = 15
N_COMPONENTS = 10
LOADING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Scaler:
    """Applies ``(x - offset) / divisor`` to each feature in an ordered list."""

    features: list[str]
    offsets: list[float]
    divisors: list[float]

    def point(self) -> Column:
        """Return the scaled features as an array column."""
        scaled = (
            f"({name} - {sql_double(offset)}) / {sql_double(divisor)}"
            for name, offset, divisor in self._steps()
        )
        return F.expr(f"array({', '.join(scaled)})")

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = ((position, *params) for position, params in enumerate(self._steps()))
        return create_local_dataframe(
            spark, rows, "position int, feature string, offset double, divisor double"
        )

    def _steps(self) -> zip:
        return zip(self.features, self.offsets, self.divisors)


def standard_scaler(moments: Moments) -> Scaler:
    """Fit a scaler to zero mean and unit population standard deviation. Constant features are only centred."""
    return _build_scaler(moments, moments.mean, np.sqrt(moments.variance))


def fit_minmax_scaler(moments: Moments) -> Scaler:
    """Fit a scaler that maps the training range to [0, 1] without clipping. Constant features are only shifted."""
    return _build_scaler(moments, moments.minimum, moments.span)


def _build_scaler(
    moments: Moments, offsets: np.ndarray, divisors: np.ndarray
) -> Scaler:
    return Scaler(
        list(moments.features),
        offsets.tolist(),
        np.where(divisors > 0, divisors, 1.0).tolist(),
    )


def rank_by_anova(moments: Moments) -> list[tuple[str, float | None]]:
    """Return features with their one-way ANOVA F scores, descending. Undefined scores sort last; ties sort by name."""
    n = moments.n_rows
    n_classes = len(moments.classes)
    scores = [
        (
            feature,
            (
                float(ss_between * (n - n_classes) / (ss_within * (n_classes - 1)))
                if n_classes > 1 and ss_within
                else None
            ),
        )
        for feature, ss_between, ss_within in zip(
            moments.features, moments.squares_between, moments.squares_within
        )
    ]
    return sorted(
        scores,
        key=lambda item: (item[1] is None, -float(f"{item[1] or 0:.9g}"), item[0]),
    )


def select_by_anova(moments: Moments, k: int = N_SELECTED_FEATURES) -> Scaler:
    """Return a standard scaler for the top ``k`` features by ANOVA F score, in rank order."""
    return standard_scaler(
        moments.select([feature for feature, _ in rank_by_anova(moments)[:k]])
    )


@dataclass(frozen=True)
class Projection:
    """Principal axes of standardised features and their explained variance ratios."""

    features: list[str]
    axes: list[list[float]]
    explained: list[float]

    def of(self, vector_col: str) -> Column:
        """Project the array column ``vector_col`` onto the principal axes."""
        components = (
            " + ".join(
                f"{vector_col}[{i}] * {sql_double(w)}" for i, w in enumerate(axis)
            )
            for axis in self.axes
        )
        return F.expr(f"array({', '.join(components)})")

    def loadings(self, spark: SparkSession) -> DataFrame:
        rows = (
            (component, feature, loading, explained_ratio)
            for component, (axis, explained_ratio) in enumerate(
                zip(self.axes, self.explained), 1
            )
            for feature, loading in zip(self.features, axis)
        )
        return create_local_dataframe(
            spark,
            rows,
            "component int, feature string, loading double, explained_ratio double",
        )


def fit_pca(df: DataFrame, scaler: Scaler, k: int = N_COMPONENTS) -> Projection:
    """Fit the first ``k`` principal axes in a single pass over ``df``. ``scaler`` must centre the features.

    Eigenvector signs are arbitrary, so each axis is oriented to make its largest absolute loading positive, with ties
    broken by feature name.
    """
    n_features = len(scaler.features)
    scatter = (
        Blocks(df, scaler.point(), n_features)
        .total(lambda block: block.T @ block)
        .reshape(n_features, n_features)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    eigenvalues = eigenvalues[::-1].clip(0)
    axes = eigenvectors.T[::-1][:k]
    loadings_by_name = axes[:, np.argsort(scaler.features)]
    is_largest = (
        np.abs(loadings_by_name)
        >= np.abs(loadings_by_name).max(axis=1, keepdims=True) - LOADING_TOLERANCE
    )
    axes = axes * np.sign(
        np.take_along_axis(
            loadings_by_name, is_largest.argmax(axis=1, keepdims=True), axis=1
        )
    )
    axes[np.abs(axes) <= LOADING_TOLERANCE] = 0.0
    return Projection(
        scaler.features,
        axes.tolist(),
        (eigenvalues[:k] / (eigenvalues.sum() or 1.0)).tolist(),
    )
