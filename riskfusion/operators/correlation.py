"""Pairwise Pearson correlations of many columns, computed in a single pass."""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfusion.functions.labels import decode_label
from riskfusion.operators.ranking import get_top_k_rows
from riskfusion.session import create_local_dataframe

COLLINEARITY_THRESHOLD = 0.94

_PARTIAL_STATS = (
    "n",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair, with the count ``n`` of pairwise-complete rows and ``r`` over them.

    ``r`` is null if either column is constant over those rows. Each task reduces its rows to a few matrix products,
    which is far cheaper than one aggregate function per pair, and emits one row of centred sums per pair.
    """

    def grand_mean_sql(side: str) -> str:
        return f"try_divide(sum(n * mean_{side}) OVER (PARTITION BY a, b), sum(n) OVER (PARTITION BY a, b))"

    schema = ", ".join(
        ["a int", "b int", *(f"{name} double" for name in _PARTIAL_STATS)]
    )
    # Add a zero-count partial aggregate per pair so that empty input still produces the full matrix.
    col_indices = range(len(columns))
    empty_stats_df = create_local_dataframe(
        df.sparkSession,
        product(col_indices, col_indices, [0.0]),
        "a int, b int, n double",
    ).coalesce(1)
    return (
        df.selectExpr(*(f"double({column}) AS {column}" for column in columns))
        .mapInArrow(_compute_partition_stats, schema)
        .unionByName(empty_stats_df, allowMissingColumns=True)
        .selectExpr(
            "*",
            *(f"mean_{side} - {grand_mean_sql(side)} AS off_{side}" for side in "ab"),
        )
        .groupBy("a", "b")
        .agg(
            F.expr("bigint(sum(n)) AS n"),
            F.expr("""CASE WHEN min(min_a) < max(max_a) AND min(min_b) < max(max_b) THEN
                       try_divide(sum(products + n * (off_a * off_b)),
                                  sqrt(sum(squares_a + n * (off_a * off_a)) * sum(squares_b + n * (off_b * off_b))))
                   END AS r"""),
        )
        .select(
            decode_label("a", columns).alias("feature_a"),
            decode_label("b", columns).alias("feature_b"),
            "n",
            "r",
        )
    )


def _compute_partition_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial statistics. Matrix entry ``[a, b]`` describes column a over rows where a and b are present."""
    shift, totals, minima, maxima = None, 0.0, np.inf, -np.inf
    for batch in filter(len, batches):
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        # Sums of squares lose precision far from zero, so shift each column by a value within its own range.
        shift = np.nan_to_num(np.fmin.reduce(values)) if shift is None else shift
        present = (~np.isnan(values)).astype(float)
        shifted = np.nan_to_num(values - shift)
        totals += np.array(
            [
                present.T @ present,
                shifted.T @ present,
                (shifted**2).T @ present,
                shifted.T @ shifted,
            ]
        )
        minima, maxima = np.minimum(
            minima, _compute_pairwise_minima(values)
        ), np.maximum(maxima, -_compute_pairwise_minima(-values))
    if shift is not None:
        n, sums, squares, products = totals
        means = sums / n.clip(1) + shift[:, None]
        squares = squares - sums**2 / n.clip(1)
        products = products - sums * sums.T / n.clip(1)
        np.fill_diagonal(products, squares.diagonal())
        matrices = (
            *np.indices(n.shape, np.int32),
            n,
            means,
            means.T,
            squares,
            squares.T,
            products,
        )
        flattened = [
            matrix.ravel() for matrix in (*matrices, minima, maxima, minima.T, maxima.T)
        ]
        yield pa.record_batch(flattened, names=["a", "b", *_PARTIAL_STATS])


def _compute_pairwise_minima(values: np.ndarray) -> np.ndarray:
    column_minima = np.fmin.reduce(values, initial=np.inf)
    pairwise_minima = (
        column_minima if mask.all() else np.fmin.reduce(values[mask], initial=np.inf)
        for mask in ~np.isnan(values.T)
    )
    return np.column_stack(list(pairwise_minima))


def rank_target_correlations(
    corr_df: DataFrame, target: str, n_features: int
) -> DataFrame:
    """Rank the other ``n_features`` columns of a correlation matrix by their signed ``r`` with ``target``."""
    target_corr_df = corr_df.filter(
        (F.col("feature_b") == target) & (F.col("feature_a") != target)
    )
    features_df = target_corr_df.select(F.col("feature_a").alias("feature"), "r")
    return get_top_k_rows(
        features_df, [F.round("r", 9).desc_nulls_last(), "feature"], n_features
    )


def find_collinear_pairs(
    corr_df: DataFrame, threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Return the unique feature pairs of a correlation matrix whose ``r`` exceeds the threshold."""
    return (
        corr_df.filter("feature_a < feature_b").filter(F.col("r") > threshold).drop("n")
    )
