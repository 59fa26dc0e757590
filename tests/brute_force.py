"""Brute-force reference implementations used to verify the distributed numeric jobs."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

NORMS = {"euclidean": 2, "manhattan": 1, "chebyshev": np.inf}


def to_sorted_pandas(
    df: DataFrame, sort_by: Sequence[str] = ("area_id", "fecha")
) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_by), ignore_index=True)


def standardised(train: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (rows - train.mean(axis=0)) / np.where(
        np.ptp(train, axis=0) > 0, train.std(axis=0), 1
    )


def minmax_scaled(train: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (rows - train.min(axis=0)) / np.where(
        np.ptp(train, axis=0) > 0, np.ptp(train, axis=0), 1
    )


def pairwise_distances(
    queries: np.ndarray, points: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    return np.array(
        [np.linalg.norm(points - query, NORMS[metric], axis=1) for query in queries]
    ).round(9)


def knn_votes(distances: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    nearest_indices = distances.argsort(axis=1, kind="stable")[:, :k]
    nearest_distances = np.take_along_axis(distances, nearest_indices, axis=1)
    weights = np.where(
        nearest_distances[:, :1] == 0,
        nearest_distances == 0,
        1 / np.where(nearest_distances == 0, 1, nearest_distances),
    )
    return np.column_stack(
        [
            (weights * (targets[nearest_indices] == label)).sum(axis=1)
            for label in range(3)
        ]
    )


def gaussian_nb(train: np.ndarray, targets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = np.full((len(rows), 3), -np.inf)
    for label in np.unique(targets):
        class_rows = train[targets == label]
        variance = class_rows.var(axis=0) + 1e-9 * train.var(axis=0).max()
        log_densities = (
            -(
                np.log(2 * np.pi * variance)
                + (rows - class_rows.mean(axis=0)) ** 2 / variance
            )
            / 2
        )
        scores[:, label] = log_densities.sum(axis=1) - np.log(len(class_rows))
    return scores


def complement_nb(
    train: np.ndarray, targets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    scores = np.full((len(rows), 3), -np.inf)
    for label in np.unique(targets):
        complement_counts = 1 + train[targets != label].sum(axis=0)
        scores[:, label] = rows @ -np.log(complement_counts / complement_counts.sum())
    return scores


def macro_f1(y_true: Sequence[int], y_pred: Sequence[int]) -> float:
    y_true, y_pred = np.asarray(y_true), np.asarray(y_pred)
    class_masks = [
        (y_true == label, y_pred == label) for label in np.union1d(y_true, y_pred)
    ]
    return float(
        np.mean(
            [
                2 * (true_mask & pred_mask).sum() / (true_mask.sum() + pred_mask.sum())
                for true_mask, pred_mask in class_masks
            ]
        )
    )


def f1_gain_over_baseline(
    y_train: pd.Series, y_true: pd.Series, y_pred: pd.Series
) -> float:
    """Return the macro F1 gain over a baseline that always predicts the most frequent training class."""
    return macro_f1(y_true, y_pred) - macro_f1(
        y_true, np.full(len(y_true), y_train.mode()[0])
    )
