"""Ridge and lasso regression. Spark computes the Gram matrix once, and the driver reuses it for every penalty."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.numbers import sql_double
from riskfusion.ml.moments import Moments
from riskfusion.ml.preprocessing import Scaler, standard_scaler
from riskfusion.operators.blocks import Blocks
from riskfusion.session import create_local_dataframe

MAX_ITERATIONS = 20_000
# Lasso converges when no coefficient changes by more than this fraction of the largest absolute target covariance.
TOLERANCE = 1e-8

_MODEL_SCHEMA = """measure string, model string, alpha double, intercept double, coefficients array<double>,
             scaler struct<features array<string>, offsets array<double>, divisors array<double>>"""


@dataclass(frozen=True)
class CountModel:
    """A linear model that predicts ``measure`` from standardised features."""

    measure: str
    model: str
    alpha: float
    intercept: float
    coefficients: list[float]
    scaler: Scaler

    def forecast(self) -> Column:
        """Return the prediction as an expression over the feature columns, clipped to a minimum of 0."""
        params = zip(
            self.coefficients,
            self.scaler.features,
            self.scaler.offsets,
            self.scaler.divisors,
        )
        terms = (
            f"{sql_double(w / divisor)} * ({name} - {sql_double(mean)})"
            for w, name, mean, divisor in params
            if w
        )
        return F.expr(
            f"greatest({' + '.join([sql_double(self.intercept), *terms])}, 0D)"
        )


def fit_count_models(
    train_df: DataFrame,
    features: Sequence[str],
    target_col: str,
    measure: str,
    settings: Iterable[tuple[str, float]],
) -> list[CountModel]:
    """Fit one model per (``ridge`` or ``lasso``, alpha) setting, minimising half the mean squared error plus a penalty.

    The penalty is alpha times half the squared L2 norm of the coefficients (ridge), or times their L1 norm (lasso).
    """
    moments = Moments.of(
        train_df.withColumn("target", F.lit(0)), [*features, target_col]
    )
    scaler = standard_scaler(moments.select(features))
    target_mean = float(moments.mean[-1])
    n_columns = len(features) + 1
    centred_blocks = Blocks(
        train_df,
        F.array_append(scaler.point(), F.col(target_col) - target_mean),
        n_columns,
    )
    gram = (
        centred_blocks.total(lambda block: block.T @ block).reshape(
            n_columns, n_columns
        )
        / moments.n_rows
    )
    solvers = {"ridge": _solve_ridge, "lasso": _solve_lasso}
    return [
        CountModel(
            measure,
            model_type,
            alpha,
            target_mean,
            solvers[model_type](gram[:-1, :-1], gram[-1, :-1], alpha),
            scaler,
        )
        for model_type, alpha in settings
    ]


def as_table(spark: SparkSession, models: Iterable[CountModel]) -> DataFrame:
    """Return one row per model, with all the parameters needed to forecast."""
    return create_local_dataframe(spark, map(astuple, models), _MODEL_SCHEMA)


def load_count_models(models_df: DataFrame) -> list[CountModel]:
    return [
        CountModel(*row[:-1], Scaler(*row.scaler))
        for row in sorted(models_df.collect())
    ]


def _solve_ridge(
    gram: np.ndarray, covariances: np.ndarray, alpha: float
) -> list[float]:
    return np.linalg.solve(gram + alpha * np.eye(len(gram)), covariances).tolist()


def _solve_lasso(
    gram: np.ndarray, covariances: np.ndarray, alpha: float
) -> list[float]:
    """Solve the lasso by coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010)."""
    weights = np.zeros(len(gram))
    for _ in range(MAX_ITERATIONS):
        previous_weights = weights.copy()
        for j in np.flatnonzero(gram.diagonal()):
            residual_cov = covariances[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (residual_cov - min(max(residual_cov, -alpha), alpha)) / gram[
                j, j
            ]
        if (
            np.abs(weights - previous_weights).max()
            <= TOLERANCE * np.abs(covariances).max()
        ):
            break
    return weights.tolist()
