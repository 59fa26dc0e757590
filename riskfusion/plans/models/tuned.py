"""Jobs for the tuned k-NN and random forest classifiers, trained on selected and rebalanced shock features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskfusion.ml import explain, metrics, recipes
from riskfusion.ml.additive import PROBABILITY_COLUMNS
from riskfusion.ml.features import Dataset
from riskfusion.ml.model import RiskModel
from riskfusion.operators.splits import VAL, filter_splits
from riskfusion.presets import AREA_DAY_KEY
from riskfusion.session import run_concurrently
from riskfusion.sources.tables import Inputs, read_history
from riskfusion.storage import JobOutput


def reduced_knn_training(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Train the k-NN classifier on projected, rebalanced features, score the holdout days and save the model."""
    dataset = Dataset.shock(read_history(spark, inputs))
    return _save_and_report(
        JobOutput(spark, output_dir),
        "reduced_knn",
        recipes.reduced_knn(dataset.train),
        dataset,
    )


def forest_training(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Train the class-weighted random forest on rebalanced features, score the holdout days and save the model."""
    dataset = Dataset.shock(read_history(spark, inputs))
    model = recipes.forest(dataset.train)
    importance = explain.get_feature_importance(spark, model, k=8)
    return _save_and_report(
        JobOutput(spark, output_dir),
        "forest",
        model,
        dataset,
        PROBABILITY_COLUMNS,
        importance=importance,
    )


def forest_feature_importance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the random forest's ten most important features."""
    return explain.get_feature_importance(
        spark, recipes.forest(Dataset.shock(read_history(spark, inputs)).train)
    )


def _save_and_report(
    output: JobOutput,
    name: str,
    model: RiskModel,
    dataset: Dataset,
    extra_columns: Sequence[str] = (),
    **reports: DataFrame,
) -> DataFrame:
    """Save the model, write its holdout predictions, and report the training summary and validation metrics."""

    def score_and_report() -> DataFrame:
        predictions = model.score(dataset.later).select(
            *AREA_DAY_KEY, "split", "target", "predicted", *extra_columns
        )
        saved_predictions = output.table(f"{name}_scores", predictions)
        confusion_counts = metrics.compute_confusion_counts(
            filter_splits(saved_predictions, VAL)
        )
        reports.update(
            training=explain.summarize_training(output.spark, model),
            validation=metrics.compute_summary_metrics(confusion_counts),
            classes=metrics.build_classification_report(confusion_counts),
        )
        output.report(
            **{f"{name}_{title}": report for title, report in reports.items()}
        )
        return saved_predictions

    spark = output.spark
    scores, _ = run_concurrently(
        spark, score_and_report, lambda: model.save(spark, output.model_path(name))
    )
    return scores
