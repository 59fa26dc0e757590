"""Classifiers whose class score is a sum of one term per feature: naive Bayes and logistic regression.

Scoring uses a generated SQL expression, so it runs inside whole-stage code generation and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.numbers import sql_double
from riskfusion.presets import CLASSES, RISK_LEVELS

SCORE_COLUMNS = tuple(f"score_{level.lower()}" for level in RISK_LEVELS)
PROBABILITY_COLUMNS = tuple(f"p_{level.lower()}" for level in RISK_LEVELS)
PROBABILITY_EPSILON = 1e-12


@dataclass(frozen=True)
class AdditiveClassifier:
    """Scores class c as ``bias[c] + sum(weights[c] * (point - centres[c]) ** power)``.

    A class absent from the training data has a bias of None and a null score.
    """

    power: int
    bias: list[float | None]
    centres: list[list[float]]
    weights: list[list[float]]

    @classmethod
    def for_classes(
        cls,
        classes: Sequence[int],
        weights: np.ndarray,
        bias: np.ndarray,
        centres: np.ndarray,
        power: int,
    ) -> "AdditiveClassifier":
        """Build a classifier from parameter arrays with one row for each of the observed ``classes``."""

        def align_to_classes(values: np.ndarray, default: list[float] | None) -> list:
            values_by_class = dict(zip(classes, values.tolist()))
            return [values_by_class.get(code, default) for code in CLASSES]

        zeros = [0.0] * weights.shape[1]
        return cls(
            power,
            align_to_classes(bias, None),
            align_to_classes(centres, zeros),
            align_to_classes(weights, zeros),
        )

    def predict(self, points: DataFrame) -> DataFrame:
        """Add each class's score and probability, and the ``predicted`` class."""
        scores = ["double(NULL)"] * len(CLASSES)
        for code, (bias, weights, centres) in enumerate(
            zip(self.bias, self.weights, self.centres)
        ):
            terms = (
                f"{sql_double(weight)} * pow(point[{i}] - {sql_double(centre)}, {self.power})"
                for i, (weight, centre) in enumerate(zip(weights, centres))
            )
            if bias is not None:
                scores[code] = f"{sql_double(bias)} + ({' + '.join(terms)})"
        max_score = f"greatest({', '.join(SCORE_COLUMNS)})"
        exp_scores = [
            f"coalesce(exp({name} - {max_score}), 0D)" for name in SCORE_COLUMNS
        ]
        probabilities = {
            name: f"{exp_score} / ({' + '.join(exp_scores)})"
            for name, exp_score in zip(PROBABILITY_COLUMNS, exp_scores)
        }
        return points.withColumns(
            {name: F.expr(score) for name, score in zip(SCORE_COLUMNS, scores)}
        ).selectExpr(
            "*",
            f"int(array_position(array({', '.join(SCORE_COLUMNS)}), {max_score})) - 1 AS predicted",
            *(
                f"if({prob} < {PROBABILITY_EPSILON}, 0D, {prob}) AS {name}"
                for name, prob in probabilities.items()
            ),
        )

    def confusion(self, points: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a block's flattened confusion matrix, for tasks that evaluate many classifiers at once."""
        terms = np.array(self.weights) * (points[:, None] - self.centres) ** self.power
        predicted = np.nanargmax(
            np.array(self.bias, dtype=float) + terms.sum(axis=2), axis=1
        )
        return np.bincount(
            targets.astype(int) * len(CLASSES) + predicted, minlength=len(CLASSES) ** 2
        )

    def save(self, _folder: str) -> dict:
        return asdict(self)

    @classmethod
    def load(
        cls, _spark: SparkSession, _folder: str, settings: dict
    ) -> "AdditiveClassifier":
        return cls(**settings)
