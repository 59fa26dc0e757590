"""Hyperparameter tuning on the validation set. The test set is only used to evaluate the best model."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.ml import metrics, recipes
from riskfusion.ml.knn import predict_by_weighted_vote
from riskfusion.ml.logistic import Penalty, confusion_of_each
from riskfusion.ml.model import RiskModel
from riskfusion.ml.moments import TrainingSet
from riskfusion.session import map_concurrently, create_local_dataframe

# Hyperparameter grids. Order matters: ties go to the earlier candidate.
KNN_METRICS = ("euclidean", "manhattan", "chebyshev")
KNN_K_VALUES = (3, 5, 7, 9, 11, 15)
PENALTIES = tuple(
    Penalty(kind, c) for kind in ("l2", "l1") for c in (0.01, 0.1, 0.5, 1.0, 5.0, 10.0)
)


@dataclass(frozen=True)
class GridSearchResult:
    """Each candidate's parameters and validation confusion ``counts``, plus the best model and its ``settings``."""

    counts: DataFrame
    settings: dict[str, object]
    winner: RiskModel

    def winning_counts(self) -> DataFrame:
        return self.counts.filter("chosen").drop("chosen")

    def results(self, test_df: DataFrame) -> DataFrame:
        """Return validation metrics for every candidate, plus test metrics for the best model only."""
        test_metrics = metrics.compute_summary_metrics(
            metrics.compute_confusion_counts(self.winner.score(test_df))
        ).first()
        test_cols = {
            f"test_{name}": F.when(
                F.col("chosen"), F.lit(test_metrics[name]).cast("double")
            )
            for name in ("f1_macro", "f1_alto", "kappa")
        }
        summary_df = metrics.compute_summary_metrics(self.counts)
        return summary_df.select(
            *self.settings, *metrics.SUMMARY_COLUMNS, "chosen"
        ).withColumns(test_cols)


def grid_search_knn(
    train: TrainingSet,
    val_df: DataFrame,
    distance_metrics: Sequence[str] = KNN_METRICS,
    k_values: Sequence[int] = KNN_K_VALUES,
) -> GridSearchResult:
    """Evaluate every combination of distance metric and k.

    All candidates, including the best model, share one index. One neighbour search per metric is reused for every k.
    """
    max_k_model = recipes.knn(train, max(k_values))

    def build_candidate(metric: str, k: int) -> RiskModel:
        return replace(
            max_k_model, classifier=replace(max_k_model.classifier, k=k, metric=metric)
        )

    def compute_confusion_per_k(metric: str) -> list[Sequence[int]]:
        neighbours_df = (
            build_candidate(metric, max(k_values))
            .score(val_df)
            .select("target", "neighbours")
        )
        per_k_df = neighbours_df.withColumn("k", F.explode(F.lit(list(k_values))))
        predictions_df = predict_by_weighted_vote(
            per_k_df.withColumn("neighbours", F.slice("neighbours", 1, F.col("k")))
        )
        counts_by_k = {
            k: counts
            for k, *counts in metrics.compute_confusion_counts(
                predictions_df, ["k"]
            ).collect()
        }
        return [
            counts_by_k.get(k, [0] * len(metrics.CONFUSION_COLUMNS)) for k in k_values
        ]

    candidates = list(product(distance_metrics, k_values))
    confusion_counts = chain.from_iterable(
        map_concurrently(val_df.sparkSession, compute_confusion_per_k, distance_metrics)
    )
    counts_df, best_idx = _select_best_candidate(
        val_df.sparkSession, candidates, "metric string, k int", confusion_counts
    )
    metric, k = candidates[best_idx]
    return GridSearchResult(
        counts_df, {"metric": metric, "k": k}, build_candidate(metric, k)
    )


def grid_search_logistic(
    train: TrainingSet, val_df: DataFrame, penalties: Sequence[Penalty] = PENALTIES
) -> GridSearchResult:
    """Evaluate each penalty. All models share the same passes over the data, and the best is not refitted."""
    models = recipes.fit_logistic_grid(train, penalties)
    confusion_counts = confusion_of_each(
        [model.classifier for model in models], models[0].encoder.encode(val_df)
    )
    counts_df, best_idx = _select_best_candidate(
        val_df.sparkSession, penalties, "penalty string, c double", confusion_counts
    )
    return GridSearchResult(
        counts_df,
        {"penalty": penalties[best_idx].kind, "c": penalties[best_idx].c},
        models[best_idx],
    )


def _select_best_candidate(
    spark: SparkSession,
    candidates: Sequence[tuple],
    settings: str,
    confusion_counts: Iterable[Sequence[int]],
) -> tuple[DataFrame, int]:
    """Return the candidates' confusion counts as a DataFrame and the index of the first with the highest macro F1."""
    rows = (
        (i, *candidate, *counts)
        for i, (candidate, counts) in enumerate(zip(candidates, confusion_counts))
    )
    counts_df = create_local_dataframe(
        spark, rows, f"number int, {settings}, {metrics.CONFUSION_SCHEMA}"
    )
    f1_scores = dict(
        metrics.compute_summary_metrics(counts_df)
        .select("number", F.round("f1_macro", 9))
        .collect()
    )
    best_idx = max(range(len(candidates)), key=lambda i: f1_scores[i] or 0.0)
    return (
        counts_df.withColumn("chosen", F.col("number") == best_idx).drop("number"),
        best_idx,
    )
