"""Jobs that build features, alert explanations and dataset splits from the watch areas' labelled daily history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.ml import features
from riskfusion.operators import rules, splits
from riskfusion.presets import AREA_DAY_KEY
from riskfusion.sources.tables import Inputs, read_history


def area_daily_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fill missing daily measures per area, and add calendar columns and trailing means excluding the current day."""
    return features.add_area_features(read_history(spark, inputs))


def area_risk_relabel(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Apply the risk rule to every area's current measures, and flag the days whose stored label differs."""
    return rules.label_risk(read_history(spark, inputs), "rule_level").select(
        *AREA_DAY_KEY,
        "rule_level",
        F.expr("nivel_riesgo IS DISTINCT FROM rule_level AS differs"),
        rules.is_active().alias("is_active"),
    )


def model_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build 24 transformed features, an encoded target and a chronological 60/20/20 split from the labelled days."""
    return features.add_split_column(
        features.build_model_dataset(read_history(spark, inputs))
    )


def split_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each split's date range and row count per risk level, to help detect missing classes."""
    return splits.describe_splits(model_features(spark, inputs))


def shock_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Add lethality, lethality shock and lag features to the model features, and recompute the splits."""
    return features.add_split_column(
        features.build_shock_dataset(read_history(spark, inputs))
    )


def alert_reasons(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive alert reasons per area-day from same-day lethality shock, news volume and the previous day's level."""
    return features.alert_reasons(read_history(spark, inputs))


def expanding_folds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign the labelled days to five expanding-window backtest folds, avoiding look-ahead bias."""
    labelled_df = features.filter_labelled_days(read_history(spark, inputs))
    return splits.assign_fold_roles(
        labelled_df, splits.build_expanding_folds(labelled_df)
    ).select("fold", *AREA_DAY_KEY, "role", "target")


def stratified_holdout(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign a reproducible random 20% of the shock dataset to a holdout set, stratified by risk level."""
    labels_df = features.build_shock_dataset(read_history(spark, inputs)).select(
        *AREA_DAY_KEY, "target"
    )
    return splits.stratified_split(labels_df, AREA_DAY_KEY)
