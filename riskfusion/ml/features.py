"""Feature engineering on a daily history: any table with ``area_id``, ``fecha``, the measures and ``nivel_riesgo``."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from riskfusion import presets
from riskfusion.functions.labels import encode_label
from riskfusion.ml.moments import TrainingSet
from riskfusion.operators import rules, windows
from riskfusion.operators.splits import TEST, TRAIN, VAL, filter_splits, temporal_split
from riskfusion.presets import AREA_DAY_KEY
from riskfusion.schemas import MEASURES
from riskfusion.session import repartition_for_parallelism
from riskfusion.storage import checkpoint

AREA_KEY = ("area_id",)


def add_area_features(history: DataFrame) -> DataFrame:
    """Fill missing measures with 0, then add calendar columns and per-area rolling means."""
    return windows.add_daily_features(history.fillna(0, list(MEASURES)), AREA_KEY)


def prepare_features(daily_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Select ``passthrough_cols`` and the model features, log-transforming skewed counts and binarising rare ones."""

    def build_feature_sql(feature: str) -> str:
        if feature in presets.LOGGED_FEATURES:
            return f"log1p({feature})"
        return (
            f"double({feature} > 0)"
            if feature in presets.BINARY_FLAG_FEATURES
            else f"double({feature})"
        )

    return daily_df.selectExpr(
        *passthrough_cols,
        *(
            f"{build_feature_sql(feature)} AS {feature}"
            for feature in presets.MODEL_FEATURES
        ),
    )


def filter_labelled_days(daily_df: DataFrame) -> DataFrame:
    """Keep the days with a valid risk level and add its class code as ``target``."""
    return daily_df.withColumn("target", encode_label("nivel_riesgo")).filter(
        "target IS NOT NULL"
    )


def build_model_dataset(history: DataFrame) -> DataFrame:
    """Return the key, ``target`` and model features of each labelled day. Rolling means include unlabelled days."""
    return prepare_features(
        filter_labelled_days(add_area_features(history)), [*AREA_DAY_KEY, "target"]
    )


def build_shock_dataset(history: DataFrame) -> DataFrame:
    """Return the model dataset with lethality features added, starting from each area's ninth labelled day."""
    return windows.add_lethality_shock(build_model_dataset(history), AREA_KEY)


def add_split_column(df: DataFrame) -> DataFrame:
    """Add the chronological ``split`` column directly after the key columns."""
    return temporal_split(df).select(
        *AREA_DAY_KEY,
        "split",
        *(name for name in df.columns if name not in AREA_DAY_KEY),
    )


def alert_reasons(history: DataFrame) -> DataFrame:
    """Derive each labelled day's alert reasons from its raw measures, starting from each area's eighth labelled day."""
    labelled_df = filter_labelled_days(history.fillna(0, list(MEASURES)))
    shock_df = windows.add_lethality_shock(
        labelled_df,
        AREA_KEY,
        lagged=False,
        lag_columns=[*presets.LAGGED_FEATURES, "target"],
    )
    columns = (
        *AREA_DAY_KEY,
        *presets.LETHALITY_FEATURES,
        "target_lag1",
        *rules.ALERT_COLUMNS,
    )
    return rules.explain_alerts(shock_df).select(*columns)


@dataclass(frozen=True)
class Dataset:
    """Feature rows with a train/validation/test split, checkpointed because every fit reads them several times."""

    rows: DataFrame
    features: Sequence[str]

    @classmethod
    def base(cls, history: DataFrame) -> "Dataset":
        return cls(
            add_split_column(
                checkpoint(
                    build_model_dataset(repartition_for_parallelism(history, *AREA_KEY))
                )
            ),
            presets.MODEL_FEATURES,
        )

    @classmethod
    def shock(cls, history: DataFrame) -> "Dataset":
        return cls(
            add_split_column(
                checkpoint(
                    build_shock_dataset(repartition_for_parallelism(history, *AREA_KEY))
                )
            ),
            presets.SHOCK_FEATURES,
        )

    @cached_property
    def train(self) -> TrainingSet:
        return TrainingSet.of(filter_splits(self.rows, TRAIN), self.features)

    @property
    def val(self) -> DataFrame:
        return filter_splits(self.rows, VAL)

    @property
    def test(self) -> DataFrame:
        return filter_splits(self.rows, TEST)

    @property
    def later(self) -> DataFrame:
        """The validation and test splits combined."""
        return filter_splits(self.rows, VAL, TEST)
