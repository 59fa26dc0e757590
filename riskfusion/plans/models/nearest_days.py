"""K-nearest-neighbour (k-NN) classification and similarity search over the training days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.ml import metrics, recipes, selection
from riskfusion.ml.features import Dataset
from riskfusion.operators.neighbours import find_nearest_neighbours
from riskfusion.presets import AREA_DAY_KEY
from riskfusion.session import run_concurrently
from riskfusion.sources.tables import Inputs, read_history
from riskfusion.storage import JobOutput

SAVED_MODEL = "knn"


def knn_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict holdout risk levels with exact k-NN, using the three nearest training rows."""
    dataset = Dataset.base(read_history(spark, inputs))
    predictions = recipes.knn(dataset.train).score(dataset.later)
    return predictions.selectExpr(
        *AREA_DAY_KEY,
        "split",
        "target",
        "predicted",
        "vote_share",
        "array_min(neighbours.distance) AS nearest_distance",
        "array_max(neighbours.distance) AS farthest_distance",
    )


def knn_model_selection(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Grid-search the distance metric and k on the validation split, then test and save the best model."""
    return tune_knn(
        Dataset.base(read_history(spark, inputs)), JobOutput(spark, output_dir)
    )


def tune_knn(dataset: Dataset, output: JobOutput) -> DataFrame:
    search = selection.grid_search_knn(dataset.train, dataset.val)
    results, *_ = run_concurrently(
        output.spark,
        lambda: search.results(dataset.test),
        lambda: search.winner.save(output.spark, output.model_path(SAVED_MODEL)),
        lambda: output.report(
            knn_classes=metrics.build_classification_report(search.winning_counts())
        ),
    )
    return results


def approximate_neighbours(
    spark: SparkSession, inputs: Inputs, k: int = 7, approximation_factor: float = 1.5
) -> DataFrame:
    """Find each holdout row's approximate nearest training neighbours in PCA space, trading some recall for speed.

    Reported distances are exact, and each is at most ``approximation_factor`` times the distance to the true neighbour
    of the same rank.
    """
    dataset = Dataset.shock(read_history(spark, inputs))
    encoder = recipes.fit_pca_encoder(dataset.train)
    holdout_df, train_df = (
        encoder.encode(df).select(*AREA_DAY_KEY, "point")
        for df in (dataset.later, dataset.train.rows)
    )
    neighbours = find_nearest_neighbours(
        holdout_df, train_df, k, "euclidean", approximation_factor
    )
    return neighbours.select(
        *AREA_DAY_KEY, F.posexplode("neighbours").alias("position", "neighbour")
    ).selectExpr(
        *AREA_DAY_KEY,
        "position + 1 AS rank",
        *(f"neighbour.{name} AS neighbour_{name}" for name in AREA_DAY_KEY),
        "neighbour.distance",
    )
