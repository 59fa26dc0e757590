"""The class-balanced logistic risk classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.ml import explain, metrics, recipes, selection
from riskfusion.ml.additive import PROBABILITY_COLUMNS
from riskfusion.ml.features import Dataset
from riskfusion.presets import AREA_DAY_KEY
from riskfusion.session import run_concurrently
from riskfusion.sources.tables import Inputs, read_history
from riskfusion.storage import JobOutput

SAVED_MODEL = "logistic"


def logistic_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict risk levels and probabilities on holdout data with a sparse, class-balanced logistic regression."""
    dataset = Dataset.base(read_history(spark, inputs))
    predictions = recipes.logistic(dataset.train).score(dataset.later)
    return predictions.select(
        *AREA_DAY_KEY, "split", "target", "predicted", *PROBABILITY_COLUMNS
    )


def logistic_model_selection(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Grid-search the penalty type and strength on the validation split, then test and save the best model."""
    return tune_logistic(
        Dataset.base(read_history(spark, inputs)), JobOutput(spark, output_dir)
    )


def tune_logistic(dataset: Dataset, output: JobOutput) -> DataFrame:
    search = selection.grid_search_logistic(dataset.train, dataset.val)
    results, *_ = run_concurrently(
        output.spark,
        lambda: search.results(dataset.test),
        lambda: search.winner.save(output.spark, output.model_path(SAVED_MODEL)),
        lambda: output.report(
            logistic_classes=metrics.build_classification_report(
                search.winning_counts()
            ),
            logistic_coefficients=explain.top_coefficients(output.spark, search.winner),
        ),
    )
    return results


def logistic_top_coefficients(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top twelve feature coefficients for each risk level in the best logistic model."""
    dataset = Dataset.base(read_history(spark, inputs))
    search = selection.grid_search_logistic(dataset.train, dataset.val)
    param_columns = {name: F.lit(value) for name, value in search.settings.items()}
    return explain.top_coefficients(spark, search.winner).withColumns(param_columns)
