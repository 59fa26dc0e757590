"""Next-day risk level forecast. Unlike the classifiers, this model uses no features from the day it predicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.ml import features, metrics
from riskfusion.ml.additive import PROBABILITY_COLUMNS
from riskfusion.ml.logistic import Penalty, fit_logistic
from riskfusion.ml.model import Encoder, RiskModel
from riskfusion.ml.moments import Moments
from riskfusion.ml.preprocessing import standard_scaler
from riskfusion.operators import windows
from riskfusion.operators.cleaning import dedupe_first, union_tagged
from riskfusion.operators.splits import TEST, TRAIN, VAL, filter_splits
from riskfusion.presets import (
    ALTO,
    AREA_DAY_KEY,
    CALENDAR_FEATURES,
    RISK_LEVELS,
    MEDIO,
    MODEL_FEATURES,
)
from riskfusion.session import repartition_for_parallelism
from riskfusion.sources.tables import Inputs, read_history
from riskfusion.storage import JobOutput, checkpoint

SAVED_MODEL = "next_day"
PENALTY = Penalty("l2", 0.02)

# Share of days at each elevated risk level over trailing 1, 3, 7 and 28-day windows and the area's history to date.
LEVEL_SHARES = {
    f"{RISK_LEVELS[level].lower()}_share_{n_days or 'ever'}": (level, n_days)
    for level in (MEDIO, ALTO)
    for n_days in (1, 3, 7, 28, None)
}
# Exclude calendar features because later months fall outside the range of the training data.
FORECAST_FEATURES = (
    *(name for name in MODEL_FEATURES if name not in CALENDAR_FEATURES),
    *LEVEL_SHARES,
)
FORECAST_COLUMNS = (
    *AREA_DAY_KEY,
    "split",
    "current_level",
    "forecast_day",
    "actual",
    "predicted",
    *PROBABILITY_COLUMNS,
)


def next_day_risk_forecast(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Forecast each area's next-day risk level and class probabilities, and evaluate on holdout data.

    One logistic model is fit across all areas on training rows whose next day is also in the training split. It is
    compared with a baseline that uses only the current level, saved, and reloaded for each area's latest forecast.
    """
    output = JobOutput(spark, output_dir)
    dataset = checkpoint(_build_forecast_dataset(read_history(spark, inputs)))
    train_df = dataset.filter("is_example")
    moments = Moments.of(train_df, FORECAST_FEATURES)
    encoder = Encoder(standard_scaler(moments))
    model = RiskModel(
        encoder,
        *fit_logistic(encoder.encode(train_df), moments, [PENALTY], balanced=False),
    )
    model.save(spark, output.model_path(SAVED_MODEL))

    def predict(fitted_model: RiskModel, df: DataFrame) -> DataFrame:
        return (
            fitted_model.score(df)
            .withColumnRenamed("target", "actual")
            .select(*FORECAST_COLUMNS)
        )

    latest_per_area = dedupe_first(dataset, features.AREA_KEY, [F.desc("fecha")])
    output.table(
        "latest_forecasts",
        predict(RiskModel.load(spark, output.model_path(SAVED_MODEL)), latest_per_area),
    )
    holdout_df = filter_splits(dataset, VAL, TEST).filter("target IS NOT NULL")
    predictions_by_model = {
        "logistic": model.score(holdout_df),
        "baseline": _predict_baseline(train_df, holdout_df),
    }
    output.report(forecast_scores=_scores(predictions_by_model))
    return predict(model, dataset)


def _build_forecast_dataset(history: DataFrame) -> DataFrame:
    """Build the model dataset with the ``LEVEL_SHARES`` features and the next day's risk level as ``target``."""
    df = features.add_split_column(
        features.build_model_dataset(
            repartition_for_parallelism(history, *features.AREA_KEY)
        )
    )
    share_columns = {
        name: windows.running_mean(
            (F.col("target") == level).cast("int"), features.AREA_KEY, n_days
        )
        for name, (level, n_days) in LEVEL_SHARES.items()
    }
    next_day_columns = {
        "current_level": F.col("target"),
        "forecast_day": F.date_add("fecha", 1),
        "target": windows.next_day("target", features.AREA_KEY),
        "is_example": windows.next_day("split", features.AREA_KEY).eqNullSafe(TRAIN),
    }
    return df.withColumns(share_columns | next_day_columns)


def _predict_baseline(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Predict from the level transition probabilities in ``train_df``. Unseen levels get uniform probabilities."""
    transition_probs = (
        F.avg((F.col("target") == code).cast("int")).alias(name)
        for code, name in enumerate(PROBABILITY_COLUMNS)
    )
    # Safe to broadcast: one row per risk level.
    joined = df.join(
        F.broadcast(train_df.groupBy("current_level").agg(*transition_probs)),
        "current_level",
        "left",
    )
    predicted_level = (
        F.array_position(
            F.array(*PROBABILITY_COLUMNS), F.greatest(*PROBABILITY_COLUMNS)
        ).cast("int")
        - 1
    )
    return joined.fillna(1 / len(RISK_LEVELS), list(PROBABILITY_COLUMNS)).withColumn(
        "predicted", predicted_level
    )


def _scores(predictions_by_model: dict[str, DataFrame]) -> DataFrame:
    """Compute summary classification metrics and the Brier score per model and split."""
    columns = ("split", "target", "predicted", *PROBABILITY_COLUMNS)
    group_keys = ["model", "split"]
    predictions = union_tagged(
        {name: df.select(*columns) for name, df in predictions_by_model.items()},
        "model",
    )
    squared_errors = (
        (F.col(name) - (F.col("target") == code).cast("int")) ** 2
        for code, name in enumerate(PROBABILITY_COLUMNS)
    )
    brier = predictions.groupBy(*group_keys).agg(
        F.avg(sum(squared_errors)).alias("brier")
    )
    return metrics.compute_summary_metrics(
        metrics.compute_confusion_counts(predictions, group_keys)
    ).join(brier, group_keys)
