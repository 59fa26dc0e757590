"""Model explainability: coefficients, feature importances and training summaries."""

from pyspark.sql import DataFrame, SparkSession

from riskfusion.ml.model import RiskModel
from riskfusion.presets import RISK_LEVELS
from riskfusion.session import create_local_dataframe


def top_coefficients(spark: SparkSession, model: RiskModel, k: int = 12) -> DataFrame:
    """Return a logistic model's top ``k`` signed coefficients per risk level, ranked by absolute value."""
    rows = (
        (level, *ranked_feature)
        for level, bias, weights in zip(
            RISK_LEVELS, model.classifier.bias, model.classifier.weights
        )
        if bias is not None
        for ranked_feature in _rank_top_features(model, weights, k)
    )
    return create_local_dataframe(
        spark, rows, "nivel_riesgo string, rank int, feature string, coefficient double"
    )


def get_feature_importance(
    spark: SparkSession, model: RiskModel, k: int = 10
) -> DataFrame:
    """Return a random forest's top ``k`` features by importance."""
    rows = _rank_top_features(model, model.classifier.importances(), k)
    return create_local_dataframe(
        spark, rows, "rank int, feature string, importance double"
    )


def summarize_training(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return a one-row summary of a rebalanced model: features, explained variance, fallback flag and class sizes."""
    encoder, balance = model.encoder, model.balance
    explained_variance = encoder.projection and sum(encoder.projection.explained)
    class_sizes_ddl = ", ".join(f"n_{level.lower()} bigint" for level in RISK_LEVELS)
    row = (
        encoder.scaler.features,
        explained_variance,
        balance.fell_back,
        *balance.class_sizes,
    )
    return create_local_dataframe(
        spark,
        [row],
        f"features array<string>, explained_variance double, fell_back boolean, {class_sizes_ddl}",
    )


def _rank_top_features(
    model: RiskModel, weights: list[float], k: int
) -> list[tuple[int, str, float]]:
    sorted_features = sorted(
        zip(model.encoder.scaler.features, weights),
        key=lambda pair: (-abs(pair[1]), pair[0]),
    )
    return [
        (rank, feature, weight)
        for rank, (feature, weight) in enumerate(sorted_features[:k], 1)
    ]
