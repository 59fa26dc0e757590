"""Jobs that return the output of each preprocessing stage as a table. All stages are fitted on training data only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskfusion.ml import recipes
from riskfusion.ml.features import Dataset
from riskfusion.ml.model import Encoder
from riskfusion.ml.moments import EmptyTrainingSetError
from riskfusion.ml.preprocessing import (
    N_COMPONENTS,
    N_SELECTED_FEATURES,
    rank_by_anova,
    select_by_anova,
    standard_scaler,
)
from riskfusion.operators.splits import describe_splits
from riskfusion.presets import AREA_DAY_KEY
from riskfusion.session import run_concurrently, create_local_dataframe
from riskfusion.sources.tables import Inputs, read_history
from riskfusion.storage import JobOutput

COMPONENT_COLUMNS = tuple(f"pc{number}" for number in range(1, N_COMPONENTS + 1))
SELECTED_FEATURE_COLUMNS = tuple(
    f"f{rank}" for rank in range(1, N_SELECTED_FEATURES + 1)
)


def model_dataset_prepare(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Fit a standard scaler on the training set, apply it to all splits, and save it for later scoring.

    The ``scaler`` table lists the features in order, with the mean as offset and the standard deviation as divisor.
    """
    output = JobOutput(spark, output_dir)
    dataset = Dataset.base(read_history(spark, inputs))
    try:
        scaler = standard_scaler(dataset.train.moments)
    except EmptyTrainingSetError:
        return dataset.rows.filter("false")
    run_concurrently(
        spark,
        lambda: output.table("scaler", scaler.as_table(spark)),
        lambda: output.report(splits=describe_splits(dataset.rows)),
    )
    return _expand_point_column(
        Encoder(scaler)
        .encode(dataset.rows)
        .select(*AREA_DAY_KEY, "split", "target", "point"),
        scaler.features,
    )


def anova_feature_ranking(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank the shock features by ANOVA F-score on the training set, and mark the top 15 as selected."""
    ranking = rank_by_anova(Dataset.shock(read_history(spark, inputs)).train.moments)
    rows = (
        (feature, score, rank, rank <= N_SELECTED_FEATURES)
        for rank, (feature, score) in enumerate(ranking, 1)
    )
    return create_local_dataframe(
        spark, rows, "feature string, f_score double, rank int, selected boolean"
    )


def pca_loadings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the loadings and explained variance of the ten principal components of the selected features."""
    return recipes.fit_pca_encoder(
        Dataset.shock(read_history(spark, inputs)).train
    ).projection.loadings(spark)


def pca_projection(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Project the selected features of each area-day onto ten principal components fitted on the training set."""
    dataset = Dataset.shock(read_history(spark, inputs))
    projected_df = recipes.fit_pca_encoder(dataset.train).encode(dataset.rows)
    return _expand_point_column(
        projected_df.select(*AREA_DAY_KEY, "split", "target", "point"),
        COMPONENT_COLUMNS,
    )


def smote_oversample(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Oversample the minority risk levels in the PCA-projected training set with SMOTE."""
    train = Dataset.shock(read_history(spark, inputs)).train
    return _expand_point_column(
        recipes.apply_smote(train, recipes.fit_pca_encoder(train)), COMPONENT_COLUMNS
    )


def smote_tomek_clean(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Balance the training set with SMOTE on the selected features, then flag Tomek links."""
    train = Dataset.shock(read_history(spark, inputs)).train
    return _expand_point_column(
        recipes.apply_smote_tomek(train, Encoder(select_by_anova(train.moments))),
        SELECTED_FEATURE_COLUMNS,
    )


def _expand_point_column(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace the ``point`` array column with one named column per element."""
    element_exprs = [
        f"point[{index}] AS {name}" for index, name in enumerate(column_names)
    ]
    point_index = df.columns.index("point")
    return df.selectExpr(
        *df.columns[:point_index], *element_exprs, *df.columns[point_index + 1 :]
    )
