"""Training, evaluation and inference jobs for the naive Bayes classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.functions.labels import decode_label
from riskfusion.ml import bayes, features, metrics, recipes
from riskfusion.ml.additive import PROBABILITY_COLUMNS, SCORE_COLUMNS
from riskfusion.ml.features import Dataset
from riskfusion.ml.model import RiskModel
from riskfusion.operators.cleaning import dedupe_first, union_tagged
from riskfusion.operators.splits import TRAIN, filter_splits
from riskfusion.presets import AREA_DAY_KEY, ERROR_CONTEXT_COLUMNS
from riskfusion.session import run_concurrently
from riskfusion.sources.tables import Inputs, read_history
from riskfusion.storage import JobOutput, checkpoint

SAVED_MODEL = "complement_nb"


def gaussian_nb_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict holdout risk levels and probabilities with Gaussian naive Bayes, using priors that favour rare levels."""
    dataset = Dataset.base(read_history(spark, inputs))
    predictions = recipes.gaussian_nb(dataset.train).score(dataset.later)
    return predictions.select(
        *AREA_DAY_KEY, "split", "target", "predicted", *PROBABILITY_COLUMNS
    )


def complement_nb_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict holdout risk levels with complement naive Bayes on min-max scaled features."""
    dataset = Dataset.base(read_history(spark, inputs))
    predictions = recipes.complement_nb(dataset.train).score(dataset.later)
    return predictions.select(
        *AREA_DAY_KEY, "split", "target", "predicted", *SCORE_COLUMNS
    )


def class_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return confusion counts, precision, recall and F1 per risk level for both naive Bayes classifiers."""
    return metrics.build_classification_report(
        _evaluate_models(Dataset.base(read_history(spark, inputs)))
    )


def naive_bayes_confusion(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the full confusion matrices of both naive Bayes classifiers on the validation and test splits."""
    return metrics.build_confusion_matrix(
        _evaluate_models(Dataset.base(read_history(spark, inputs)))
    )


def misclassified_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the validation rows misclassified by complement naive Bayes, with selected features for context."""
    return _get_validation_errors(Dataset.base(read_history(spark, inputs)))


def naive_bayes_training(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Train both naive Bayes classifiers, evaluate them on holdout data and save the complement model."""
    return train_naive_bayes(
        Dataset.base(read_history(spark, inputs)), JobOutput(spark, output_dir)
    )


def train_naive_bayes(dataset: Dataset, output: JobOutput) -> DataFrame:
    confusion_counts = checkpoint(_evaluate_models(dataset))
    run_concurrently(
        output.spark,
        lambda: recipes.complement_nb(dataset.train).save(
            output.spark, output.model_path(SAVED_MODEL)
        ),
        lambda: output.report(
            naive_bayes_classes=metrics.build_classification_report(confusion_counts),
            misclassified=_get_validation_errors(dataset),
        ),
    )
    return metrics.compute_summary_metrics(confusion_counts)


def latest_area_scores(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict current risk by scoring each area's latest day, labelled or not, with the saved naive Bayes model.

    The model is loaded from ``model_dir`` if given. Otherwise it is first trained and saved under ``output_dir``.
    """
    history = read_history(spark, inputs)
    model_path = (
        f"{model_dir}/{SAVED_MODEL}"
        if model_dir
        else JobOutput(spark, output_dir).model_path(SAVED_MODEL)
    )
    if not model_dir:
        recipes.complement_nb(Dataset.base(history).train).save(spark, model_path)
    latest_per_area = dedupe_first(
        features.add_area_features(history), features.AREA_KEY, [F.desc("fecha")]
    )
    predictions = RiskModel.load(spark, model_path).score(
        features.prepare_features(latest_per_area, [*AREA_DAY_KEY, "nivel_riesgo"])
    )
    return predictions.select(
        *AREA_DAY_KEY,
        "nivel_riesgo",
        decode_label("predicted").alias("predicted_level"),
        *SCORE_COLUMNS,
    )


def per_area_model_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train and evaluate both naive Bayes classifiers per area, to show where an area-specific model performs well."""
    dataset = Dataset.base(read_history(spark, inputs))
    confusion_counts = bayes.confusion_per_series(
        filter_splits(dataset.rows, TRAIN), dataset.later, dataset.features, "area_id"
    )
    return metrics.compute_summary_metrics(confusion_counts)


def _evaluate_models(dataset: Dataset) -> DataFrame:
    models = {
        "gaussian_nb": recipes.gaussian_nb(dataset.train),
        "complement_nb": recipes.complement_nb(dataset.train),
    }
    predictions_by_model = {
        name: model.score(dataset.later).select("split", "target", "predicted")
        for name, model in models.items()
    }
    return metrics.compute_confusion_counts(
        union_tagged(predictions_by_model, "model"), ["model", "split"]
    )


def _get_validation_errors(dataset: Dataset) -> DataFrame:
    return metrics.get_misclassified_rows(
        recipes.complement_nb(dataset.train).score(dataset.val),
        AREA_DAY_KEY,
        ERROR_CONTEXT_COLUMNS,
    )
